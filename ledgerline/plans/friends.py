"""Friend recommendation and the other friend-graph queries over ``friend_links``.

``friend_links`` has ``src``, ``dst`` (account ids as text) and ``added_at``.
A row links both people both ways; ids are compared exactly as stored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.keys import utc_day
from ledgerline.operators import graph
from ledgerline.operators.communities import communities
from ledgerline.operators.cores import core_numbers
from ledgerline.operators.graph import adjacency, degrees, per_pair
from ledgerline.operators.ordering import top_k, top_k_per_group
from ledgerline.operators.sketches import approx_distinct
from ledgerline.plans.sql_text import ADJ_CTE, PAIRS_CTE, utc_day_sql
from ledgerline.sources import attempts
from ledgerline.sources.sinks import write_lines
from ledgerline.sources.tables import read_table
from ledgerline.sources.text_files import scan_delimited


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_links")


def _adj(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjacency(_links(spark, tables_dir).select("src", "dst"))


# ------------------------------------------------------------ recommendation

def recommend(links: DataFrame, cap: int | None = None) -> DataFrame:
    """``(person, candidate)`` once per shared friend; existing friends stay.

    For every person x with at least two distinct friends, every ordered pair
    of different friends of x is one row, so a pair's multiplicity is its
    number of common friends. With ``cap``, people with more than ``cap``
    friends introduce no one.
    """
    return _introductions(adjacency(links), cap)


def _introductions(adj: DataFrame, cap: int | None) -> DataFrame:
    """``recommend`` from the distinct friends of everyone."""
    if cap is not None:
        hubs = degrees(adj).where(F.col("degree") > cap).select("person")
        adj = adj.join(hubs, "person", "left_anti")
    return graph.friend_pairs(adj, most_friends=cap)


def friend_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ordered pair of people who share a friend, once per shared friend."""
    return recommend(_links(spark, tables_dir).select("src", "dst"))


def friend_recommendation_hub_capped(spark: SparkSession, tables_dir: str,
                                     cap: int = 1000) -> DataFrame:
    """Friend recommendation in which people with more than ``cap`` friends introduce no one."""
    return recommend(_links(spark, tables_dir).select("src", "dst"), cap)


def recommend_friends_job(links: DataFrame, output: str, replace: bool = False,
                          cap: int | None = None, compression: str = "none") -> str:
    """Write ``person<TAB>candidate`` lines and return the folder holding them.

    ``compression`` is the codec of the text files; there are far more lines than links.

    Each run writes a fresh ``attempt=...`` folder below ``output``; with
    ``replace`` it supersedes earlier runs (``recommendations_folder`` finds
    the newest complete one, nothing is deleted). Without ``replace`` the job
    fails before writing anything when ``output`` already exists.
    """
    spark = links.sparkSession
    if not replace:
        attempts.require_absent(spark, output)
    target = attempts.fresh_attempt(output)
    # Friends are counted before they are paired: both take them from disk instead of reading the links twice.
    adj = adjacency(links).repartition("person").persist(StorageLevel.DISK_ONLY)
    try:
        # The fastest level of gzip takes no longer than writing plain text.
        write_lines(_introductions(adj, cap), ["person", "candidate"], target,
                    **{"compression": compression, "zlib.compress.level": "BEST_SPEED"})
    finally:
        adj.unpersist()
    return target


def recommend_friends_text_job(spark: SparkSession, source: str, output: str, replace: bool = False,
                               compression: str = "gzip") -> str:
    """``recommend_friends_job`` over tab-separated text files with two ids a line.

    Later fields are ignored, as are lines with fewer than two; ids are not trimmed.
    The output is compressed text, which Spark, Hadoop and ``zcat`` read as it is;
    ``compression="none"`` writes plain files.
    """
    links = scan_delimited(spark, source, [("src", "string"), ("dst", "string")], on_bad="drop")
    return recommend_friends_job(links, output, replace, compression=compression)


def recommendations_folder(spark: SparkSession, output: str) -> str | None:
    """The newest completely written run of ``recommend_friends_job`` below ``output``."""
    return attempts.latest_complete(spark, output)


# ------------------------------------------------------------ pair statistics

def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each ordered pair sharing a friend, how many friends they share."""
    return graph.mutual_friend_counts(_adj(spark, tables_dir))


def shared_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each ordered pair sharing a friend, the sorted list of shared friends."""
    common = F.sort_array(F.collect_list("via")).alias("common")
    return graph.mirrored(per_pair(_adj(spark, tables_dir), common, ordered=False))


def suggestions(adj: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` non-friends per person, by shared friends, then id."""
    fresh = per_pair(adj, F.count(F.lit(1)).alias("n_common"), new_only=True)
    ranked = top_k_per_group(fresh, ["person"], [F.desc("n_common"), F.asc("candidate")], k)
    return ranked.select("person", "rank", "candidate", "n_common")


def friend_suggestions_top_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each person, up to ten people they are not friends with, by shared friends."""
    return suggestions(_adj(spark, tables_dir), 10)


def suggestion_backtest(links: DataFrame, cut: str, k: int = 10) -> DataFrame:
    """``(rank, suggestions, hits, hit_rate)``: how often suggested people were linked later.

    Suggestions come only from rows added before ``cut`` (UTC); a hit is a
    suggestion whose two people a later row links, in either direction.
    """
    used = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("added_at").isNotNull())
    at = F.to_utc_timestamp(F.lit(cut).cast("timestamp_ntz"), "UTC")
    pair = ["person_a", "person_b"]
    later = graph.unordered_pairs(used.where(F.col("added_at") >= at)).select(*pair).distinct().withColumn("_hit", F.lit(1))
    ranked = suggestions(adjacency(used.where(F.col("added_at") < at)), k)
    suggested = graph.unordered_pairs(ranked, "person", "candidate").select(*pair, "rank")
    per_rank = suggested.join(later, pair, "left").groupBy("rank").agg(
        F.count(F.lit(1)).alias("suggestions"), F.count("_hit").alias("hits"))
    return per_rank.withColumn("hit_rate", F.col("hits") / F.col("suggestions"))


def friend_suggestion_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often suggested friends really became friends later, by rank of the suggestion."""
    return suggestion_backtest(_links(spark, tables_dir), TRAINING_CUTOFF)


def friend_suggestions_job(links: DataFrame, output: str, k: int = 10) -> None:
    """Write ``person<TAB>candidate`` suggestion lines in rank order per person."""
    ranked = suggestions(adjacency(links), k)
    write_lines(ranked.orderBy("person", "rank"), ["person", "candidate"], output)


def similar_people(adj: DataFrame, k: int = 10) -> DataFrame:
    """Per person, the ``k`` people whose friend sets overlap most (Jaccard)."""
    jac = graph.pair_jaccard(adj)
    ranked = top_k_per_group(jac, ["person"], [F.desc("jaccard"), F.asc("candidate")], k)
    return ranked.select("person", "rank", "candidate", "jaccard")


def similar_people_top_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each person, the ten people whose friend sets overlap theirs most."""
    return similar_people(_adj(spark, tables_dir), 10)


def approx_friend_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-set overlap (Jaccard) of every ordered pair sharing a friend.

    The shared count and both degrees are known once the pairs are
    enumerated, so the overlap is computed exactly at the cost of the count.
    """
    half = graph.pair_jaccard(_adj(spark, tables_dir), ordered=False)
    return graph.mirrored(half.select("person", "candidate", "jaccard"))


# ------------------------------------------------------------ link prediction

# Links added before this instant (UTC) form the training graph; later links are the future.
TRAINING_CUTOFF = "2026-03-22 00:00:00"


def pair_features(links: DataFrame) -> DataFrame:
    """Features of the not-yet-linked pairs sharing a friend in the graph of ``links``.

    ``(person, candidate, n_common, ra_mean, pa, jaccard)`` with ``person <
    candidate``: shared-friend count, mean of 1/degree over the shared friends,
    log-degree sum (preferential attachment) and Jaccard overlap.
    """
    adj = adjacency(links)
    deg = degrees(adj)
    weighted = adj.join(deg.select("person", (F.lit(1.0) / F.col("degree")).alias("via_weight")), "person")
    half = per_pair(weighted, F.count(F.lit(1)).alias("n_common"), F.sum("via_weight").alias("ra"),
                    F.max("person_degree").alias("dp"), F.max("candidate_degree").alias("dc"),
                    ordered=False, with_degrees=True, new_only=True, via_cols=("via_weight",))
    return half.select(
        "person", "candidate", "n_common",
        (F.col("ra") / F.col("n_common")).alias("ra_mean"),
        (F.log(F.col("dp")) + F.log(F.col("dc"))).alias("pa"),
        (F.col("n_common") / (F.col("dp") + F.col("dc") - F.col("n_common"))).alias("jaccard"))


FEATURES = ["n_common", "ra_mean", "pa", "jaccard"]


def _labelled(features: DataFrame, later: DataFrame) -> DataFrame:
    """Attach label 1 to feature rows whose pair is linked in ``later``."""
    truth = (graph.unordered_pairs(later).select("person_a", "person_b").distinct()
             .select(F.col("person_a").alias("person"), F.col("person_b").alias("candidate"),
                     F.lit(1.0).alias("label")))
    return features.join(truth, ["person", "candidate"], "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0.0)))


def _training_rows(links: DataFrame, inner_at: Column) -> DataFrame:
    """Each different ``(*FEATURES, label)`` of the pairs known at ``inner_at``, with the number of pairs as ``pairs``."""
    known = _labelled(pair_features(links.where(F.col("added_at") < inner_at)), links.where(F.col("added_at") >= inner_at))
    return known.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("pairs")).checkpoint()


def scored_pairs(links: DataFrame, cutoff: str = TRAINING_CUTOFF, inner_days: int = 7) -> DataFrame:
    """``(person, candidate, n_common, score)`` for pairs to predict.

    Pairs are the ordered pairs of different people who share a friend in the
    training graph (rows with ``added_at`` before ``cutoff``) and are not
    linked in it. The model is learned from the training graph alone: features
    from links before ``cutoff - inner_days``, labels from the links between
    that instant and ``cutoff``. A logistic regression over the pair features
    gives ``score`` (the probability of a link). It learns from all pairs; those that look
    alike are one row with their number as its weight. If the earlier links hold no pairs of
    both labels to learn from, ``score`` rises with the number of shared friends.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    used = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("added_at").isNotNull())
    at = F.to_utc_timestamp(F.lit(cutoff).cast("timestamp_ntz"), "UTC")
    train_rows = used.where(F.col("added_at") < at)
    inner = _training_rows(train_rows, at - F.make_interval(days=F.lit(inner_days)))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    current = pair_features(train_rows)
    if inner.select("label").distinct().count() < 2:
        shared = F.col("n_common") / (F.col("n_common") + 1)
        return graph.mirrored(current.select("person", "candidate", "n_common", shared.alias("score")))
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="pairs", maxIter=50).fit(assemble.transform(inner))
    return graph.mirrored(model.transform(assemble.transform(current)).select(
        "person", "candidate", "n_common", vector_to_array("probability")[1].alias("score")))


def link_scores(links: DataFrame, cutoff: str = TRAINING_CUTOFF, inner_days: int = 7) -> DataFrame:
    """``scored_pairs`` with ``label``: 1 when the pair is linked after ``cutoff``, attached only after scoring."""
    used = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("added_at").isNotNull())
    at = F.to_utc_timestamp(F.lit(cutoff).cast("timestamp_ntz"), "UTC")
    return _labelled(scored_pairs(links, cutoff, inner_days), used.where(F.col("added_at") >= at))


def friend_link_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for not-yet-linked pairs sharing a friend; higher means more likely to link."""
    return scored_pairs(_links(spark, tables_dir)).select("person", "candidate", "score")


def link_prediction_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ROC AUC of the score and of the plain shared-friend count against the label.

    Computed by Spark ML's evaluator over every distinct score (no binning),
    where tied scores count as half.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = link_scores(_links(spark, tables_dir)).select(
        "score", F.col("n_common").cast("double").alias("n_common"), F.col("label").cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC", numBins=0)
    model = evaluator.setRawPredictionCol("score").evaluate(scored)
    base = evaluator.setRawPredictionCol("n_common").evaluate(scored)
    return spark.createDataFrame([(float(model), float(base))], "model_auc double, shared_friend_auc double")


# ------------------------------------------------------------ degrees and sets

def friend_adjacency_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct friends of every person, ascending, with their number."""
    return graph.neighbor_sets(_adj(spark, tables_dir))


def people_with_two_plus_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with at least two distinct friends: the only ones who can introduce others."""
    deg = degrees(_adj(spark, tables_dir))
    return deg.where(F.col("degree") >= 2).select("person", F.col("degree").alias("n_friends"))


def friend_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people have each number of distinct friends."""
    deg = degrees(_adj(spark, tables_dir))
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("n_people"))


def top_100_connected_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 people with the most distinct friends (ties by id)."""
    deg = degrees(_adj(spark, tables_dir))
    return top_k(deg, [F.desc("degree"), F.asc("person")], 100).select("rank", "person", "degree")


def friend_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the graph and of the recommendation output, before running it."""
    adj = _adj(spark, tables_dir)
    per_person = adj.groupBy("person").agg(
        F.count(F.lit(1)).alias("d"),
        F.count(F.when(F.col("person") == F.col("friend"), 1)).alias("self"),
        F.count(F.when(F.col("person") < F.col("friend"), 1)).alias("up"))
    return per_person.agg(
        F.count(F.lit(1)).alias("n_people"),
        F.coalesce(F.sum("up"), F.lit(0)).cast("bigint").alias("n_friendships"),
        F.coalesce(F.sum("self"), F.lit(0)).cast("bigint").alias("n_self_links"),
        F.max("d").cast("bigint").alias("max_degree"),
        F.coalesce(F.sum(F.col("d") * (F.col("d") - 1)), F.lit(0)).cast("bigint").alias("candidate_rows"),
    )


def undirected_link_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable friendship row in both directions, repeats kept."""
    return graph.symmetrize(_links(spark, tables_dir))


def friend_triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each person, the number of friend triangles they belong to."""
    return graph.triangle_counts(_adj(spark, tables_dir))


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's connected group, named by its smallest id."""
    return graph.connected_components(_adj(spark, tables_dir))


def friend_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each person sits: the largest k with a group around them in which everyone has k friends."""
    return core_numbers(_adj(spark, tables_dir))


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone's community: a group with many friendships inside and few to others."""
    return communities(_adj(spark, tables_dir))


def hops_from_person(spark: SparkSession, tables_dir: str, source: str = "3141592") -> DataFrame:
    """Friendship distance from ``source`` to everyone reachable."""
    return graph.hops_from(_adj(spark, tables_dir), source)


# ------------------------------------------------------------ row checks and history

def link_problems(links: DataFrame) -> DataFrame:
    """Rows that are unusable or suspicious, with the first failing check."""
    digits = r"\A[0-9]+\z"
    reason = (
        F.when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("null_id"))
        .when(~F.col("src").rlike(digits) | ~F.col("dst").rlike(digits), F.lit("malformed_id"))
        .when(F.col("src") == F.col("dst"), F.lit("self_link"))
    )
    return (links.select("src", "dst", "added_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def friend_link_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friendship rows that are unusable or suspicious, with the reason."""
    return link_problems(_links(spark, tables_dir))


def new_friendships_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friendships counted by the UTC day on which they were first seen."""
    links = _links(spark, tables_dir).where(F.col("added_at").isNotNull())
    first = (graph.unordered_pairs(links).groupBy("person_a", "person_b")
             .agg(F.min("added_at").alias("first_seen")))
    return first.groupBy(utc_day("first_seen").alias("day")).agg(
        F.count(F.lit(1)).alias("new_friendships"))


def approx_distinct_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate of the distinct account ids over src and dst together."""
    links = _links(spark, tables_dir)
    ids = links.select(F.explode(F.array("src", "dst")).alias("id"))
    return approx_distinct(ids, "id", "distinct_people")


# ------------------------------------------------------------ DuckDB statements of the results

FRIEND_RECOMMENDATION_SQL = f"""WITH {PAIRS_CTE}
SELECT person, candidate FROM pairs"""

FRIEND_RECOMMENDATION_HUB_CAPPED_SQL = f"""WITH {PAIRS_CTE},
small AS (SELECT person FROM adj GROUP BY person HAVING count(*) <= 1000)
SELECT person, candidate FROM pairs WHERE via IN (SELECT person FROM small)"""

MUTUAL_FRIEND_COUNTS_SQL = f"""WITH {PAIRS_CTE}
SELECT person, candidate, count(*) AS n_common FROM pairs GROUP BY person, candidate"""

SHARED_FRIEND_LISTS_SQL = f"""WITH {PAIRS_CTE}
SELECT person, candidate, list_sort(list(via)) AS common FROM pairs GROUP BY person, candidate"""

FRIEND_SUGGESTIONS_TOP_10_SQL = f"""WITH {PAIRS_CTE},
m AS (SELECT person, candidate, count(*) AS n_common FROM pairs GROUP BY person, candidate),
f AS (SELECT m.* FROM m ANTI JOIN adj ON adj.person = m.person AND adj.friend = m.candidate),
r AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY n_common DESC, candidate) AS rn FROM f)
SELECT person, CAST(rn AS INTEGER) AS rank, candidate, n_common FROM r WHERE rn <= 10"""

SIMILAR_PEOPLE_TOP_10_SQL = f"""WITH {PAIRS_CTE},
d AS (SELECT person, count(*) AS d FROM adj GROUP BY person),
m AS (SELECT person, candidate, count(*) AS n FROM pairs GROUP BY person, candidate),
j AS (SELECT m.person, m.candidate, CAST(m.n AS DOUBLE) / (dp.d + dc.d - m.n) AS jaccard
      FROM m JOIN d dp ON dp.person = m.person JOIN d dc ON dc.person = m.candidate),
r AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY jaccard DESC, candidate) AS rn FROM j)
SELECT person, CAST(rn AS INTEGER) AS rank, candidate, jaccard FROM r WHERE rn <= 10"""

APPROX_FRIEND_SIMILARITY_SQL = f"""WITH {PAIRS_CTE},
d AS (SELECT person, count(*) AS d FROM adj GROUP BY person),
m AS (SELECT person, candidate, count(*) AS n FROM pairs GROUP BY person, candidate)
SELECT m.person, m.candidate, CAST(m.n AS DOUBLE) / (dp.d + dc.d - m.n) AS jaccard
FROM m JOIN d dp ON dp.person = m.person JOIN d dc ON dc.person = m.candidate"""

FRIEND_ADJACENCY_SETS_SQL = f"""WITH {ADJ_CTE}
SELECT person, list_sort(list(friend)) AS friends, CAST(count(*) AS INTEGER) AS n_friends
FROM adj GROUP BY person"""

PEOPLE_WITH_TWO_PLUS_FRIENDS_SQL = f"""WITH {ADJ_CTE}
SELECT person, CAST(count(*) AS INTEGER) AS n_friends FROM adj GROUP BY person HAVING count(*) >= 2"""

FRIEND_DEGREE_DISTRIBUTION_SQL = f"""WITH {ADJ_CTE},
d AS (SELECT person, CAST(count(*) AS INTEGER) AS degree FROM adj GROUP BY person)
SELECT degree, count(*) AS n_people FROM d GROUP BY degree"""

TOP_100_CONNECTED_PEOPLE_SQL = f"""WITH {ADJ_CTE},
d AS (SELECT person, CAST(count(*) AS INTEGER) AS degree FROM adj GROUP BY person)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, person) AS INTEGER) AS rank, person, degree
FROM d ORDER BY degree DESC, person LIMIT 100"""

FRIEND_GRAPH_SUMMARY_SQL = f"""WITH {ADJ_CTE},
d AS (SELECT person, count(*) AS d FROM adj GROUP BY person)
SELECT (SELECT count(*) FROM d) AS n_people,
       (SELECT count(*) FROM adj WHERE person < friend) AS n_friendships,
       (SELECT count(*) FROM adj WHERE person = friend) AS n_self_links,
       (SELECT max(d) FROM d) AS max_degree,
       (SELECT CAST(coalesce(sum(d * (d - 1)), 0) AS BIGINT) FROM d) AS candidate_rows"""

UNDIRECTED_LINK_LIST_SQL = """WITH used AS (SELECT src, dst FROM friend_links WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT src, dst FROM used UNION ALL SELECT dst, src FROM used"""

FRIEND_TRIANGLE_COUNTS_SQL = f"""WITH {ADJ_CTE},
e AS (SELECT person AS a, friend AS b FROM adj WHERE person < friend),
t AS (SELECT e1.a, e1.b, e2.b AS c FROM e e1
      JOIN e e2 ON e1.a = e2.a AND e1.b < e2.b
      JOIN e e3 ON e3.a = e1.b AND e3.b = e2.b)
SELECT person, count(*) AS triangles
FROM (SELECT a AS person FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t)
GROUP BY person"""

FRIEND_LINK_QUARANTINE_SQL = """SELECT * FROM (
  SELECT src, dst, added_at,
         CASE WHEN src IS NULL OR dst IS NULL THEN 'null_id'
              WHEN NOT regexp_full_match(src, '[0-9]+') OR NOT regexp_full_match(dst, '[0-9]+') THEN 'malformed_id'
              WHEN src = dst THEN 'self_link' END AS reason
  FROM friend_links) WHERE reason IS NOT NULL"""

NEW_FRIENDSHIPS_PER_DAY_SQL = f"""WITH u AS (
  SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(added_at) AS first_seen
  FROM friend_links WHERE src IS NOT NULL AND dst IS NOT NULL AND added_at IS NOT NULL
  GROUP BY 1, 2)
SELECT {utc_day_sql('first_seen')} AS day, count(*) AS new_friendships FROM u GROUP BY 1"""

FRIEND_SUGGESTION_BACKTEST_SQL = f"""WITH used AS (
  SELECT src, dst, epoch_us(added_at) < epoch_us(TIMESTAMP '{TRAINING_CUTOFF}') AS known
  FROM friend_links WHERE src IS NOT NULL AND dst IS NOT NULL AND added_at IS NOT NULL),
adj AS (SELECT src AS person, dst AS friend FROM used WHERE known UNION SELECT dst, src FROM used WHERE known),
later AS (SELECT src AS person, dst AS friend FROM used WHERE NOT known UNION SELECT dst, src FROM used WHERE NOT known),
common AS (SELECT a.friend AS person, b.friend AS candidate, count(*) AS n_common
           FROM adj a JOIN adj b USING (person) WHERE a.friend <> b.friend GROUP BY 1, 2),
ranked AS (SELECT person, candidate, row_number() OVER (PARTITION BY person ORDER BY n_common DESC, candidate) AS rank
           FROM common WHERE NOT EXISTS (FROM adj WHERE adj.person = common.person AND adj.friend = common.candidate))
SELECT CAST(rank AS INTEGER) AS rank, count(*) AS suggestions, count(later.person) AS hits,
       count(later.person) / count(*) AS hit_rate
FROM ranked LEFT JOIN later ON later.person = ranked.person AND later.friend = ranked.candidate
WHERE rank <= 10 GROUP BY rank"""
