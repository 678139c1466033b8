"""Streaming jobs over log, number, friendship and line streams.

Every ``*_stream`` function starts a query and returns it; the matching
``*_state`` function reads what the query has written so far. Restarting a
job with the same checkpoint folder resumes it without losing or
double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.graph import symmetrize
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.operators.ordering import top_k_per_group
from ledgerline.plans.departments import current_names
from ledgerline.plans.terms import late_arrivals
from ledgerline.sources.parsers import (
    parse_emp_lines,
    parse_number_lines,
    route_semi_join_lines,
    term_of,
)
from ledgerline.streaming.sinks import (
    last_batch,
    latest_per_key,
    read_batches,
    start,
    write_batch,
)


def _terms(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("value").isNotNull()).select(term_of("value").alias("term"))


# ------------------------------------------------------------ term counts

def term_counts_stream(lines: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running line count per term. Each batch writes the terms it changed."""
    counts = _terms(lines).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return start(counts, checkpoint, "update", lambda df, b: write_batch(df, output, b), **trigger)


def term_counts_state(spark: SparkSession, output: str) -> DataFrame:
    """``[term, n]``: the current count of every term."""
    rows = read_batches(spark, output, "term string, n bigint")
    return latest_per_key(rows, ["term"], ["n"])


def top_terms_stream(lines: DataFrame, output: str, checkpoint: str, k: int = 10,
                     **trigger) -> StreamingQuery:
    """A top ``k`` of terms recomputed after every batch from the running counts.

    Complete mode keeps the counts as state and emits only the ``k`` best rows.
    """
    counts = _terms(lines).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    best = counts.orderBy(F.desc("n"), F.asc("term")).limit(k)

    def handle(df: DataFrame, batch_id: int) -> None:
        ranked = df.withColumn("rank", F.row_number().over(
            Window.orderBy(F.desc("n"), F.asc("term"))).cast("int"))
        write_batch(ranked.select("rank", "term", "n"), output, batch_id)

    return start(best, checkpoint, "complete", handle, **trigger)


def top_terms_state(spark: SparkSession, output: str) -> DataFrame:
    """``[rank, term, n]`` as of the last batch."""
    return last_batch(read_batches(spark, output, "rank int, term string, n bigint"))


def hourly_term_counts_stream(lines: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Line count per UTC hour of ``logged_at`` and term, late rows counted in their hour.

    Every micro-batch writes its own counts and readers add them up, so no row is
    ever too late and the stream keeps no state.
    """
    rows = (lines.where(F.col("value").isNotNull() & F.col("logged_at").isNotNull())
            .select(F.window("logged_at", "1 hour")["start"].alias("window_start"), term_of("value").alias("term"))
            .where(F.col("term") != ""))

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df.groupBy("window_start", "term").agg(F.count(F.lit(1)).alias("n")), output, batch_id)

    return start(rows, checkpoint, "append", handle, **trigger)


def hourly_term_counts_state(spark: SparkSession, output: str) -> DataFrame:
    """``[window_start, term, n]``: current count per hour and term."""
    rows = read_batches(spark, output, "window_start timestamp, term string, n bigint")
    return rows.groupBy("window_start", "term").agg(F.sum("n").alias("n"))


def hourly_top_terms_stream(lines: DataFrame, output: str, checkpoint: str, k: int = 10,
                            lateness: str = "1 hour", **trigger) -> StreamingQuery:
    """Top ``k`` terms per UTC hour, emitted once the hour closes.

    An hour closes when the watermark (latest ``logged_at`` seen minus
    ``lateness``) passes its end; rows arriving later than that are dropped by
    the watermark. Append mode emits each hour's counts exactly once, and the
    ranking runs on that closed hour only.
    """
    rows = (lines.where(F.col("value").isNotNull() & F.col("logged_at").isNotNull())
            .withWatermark("logged_at", lateness)
            .select("logged_at", term_of("value").alias("term"))
            .where(F.col("term") != ""))
    counts = rows.groupBy(F.window("logged_at", "1 hour").alias("w"), "term").agg(
        F.count(F.lit(1)).alias("n"))

    def handle(df: DataFrame, batch_id: int) -> None:
        closed = df.select(F.col("w.start").alias("window_start"), "term", "n")
        ranked = top_k_per_group(closed, ["window_start"], [F.desc("n"), F.asc("term")], k)
        write_batch(ranked.select("window_start", "rank", "term", "n"), output, batch_id)

    return start(counts, checkpoint, "append", handle, **trigger)


def hourly_top_terms_state(spark: SparkSession, output: str) -> DataFrame:
    """``[window_start, rank, term, n]`` for every closed hour."""
    rows = read_batches(spark, output, "window_start timestamp, rank int, term string, n bigint")
    return rows.drop("batch")


def late_arrivals_stream(lines: DataFrame, output: str, checkpoint: str, behind_hours: int = 1,
                         **trigger) -> StreamingQuery:
    """Per UTC hour: lines, and lines more than ``behind_hours`` behind the
    largest ``logged_at`` of every earlier line, over a stream read in arrival order.

    Each micro-batch writes its per-hour counts and its own largest
    ``logged_at``; the next batch reads the largest of those as a scalar
    subquery and continues the running maximum from there.
    """
    spark = lines.sparkSession
    counts_out, highs_out = f"{output.rstrip('/')}/counts", f"{output.rstrip('/')}/highs"

    def handle(df: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, highs_out, "high timestamp").where(F.col("batch") < batch_id)
        earlier_high = earlier.agg(F.max("high")).scalar()
        write_batch(late_arrivals(df, behind_hours, earlier_high=earlier_high), counts_out, batch_id)
        write_batch(df.agg(F.max("logged_at").alias("high")), highs_out, batch_id)

    return start(lines, checkpoint, "append", handle, **trigger)


def late_arrivals_state(spark: SparkSession, output: str) -> DataFrame:
    """``[window_start, lines, late_lines]`` over every batch so far."""
    rows = read_batches(spark, f"{output.rstrip('/')}/counts",
                        "window_start timestamp, lines bigint, late_lines bigint")
    return rows.groupBy("window_start").agg(F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))


# ------------------------------------------------------------ numbers

def max_value_stream(lines: DataFrame, output: str, quarantine: str, checkpoint: str,
                     **trigger) -> StreamingQuery:
    """Running maximum of the valid values; invalid lines go to ``quarantine``.

    Each batch records its own maximum, so the running maximum is the maximum
    over the batches written, and no aggregation state is needed.
    """
    def handle(df: DataFrame, batch_id: int) -> None:
        parsed = parse_number_lines(df)
        write_batch(parsed.where(~F.col("valid")).select("line_id", "raw"), quarantine, batch_id)
        write_batch(parsed.agg(F.max("value").alias("max_value")), output, batch_id)

    return start(lines, checkpoint, "append", handle, **trigger)


def max_value_state(spark: SparkSession, output: str) -> DataFrame:
    """``[max_value]``: the largest valid value so far (null when none)."""
    return read_batches(spark, output, "max_value bigint").agg(F.max("max_value").alias("max_value"))


# ------------------------------------------------------------ friendships

def friend_degrees_stream(links: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Distinct-friend count per person, updated as rows arrive.

    Directed pairs are deduplicated in streaming state, so repeated and
    reversed rows add nothing.
    """
    pairs = (symmetrize(links).select(F.col("src").alias("person"), F.col("dst").alias("friend"))
             .dropDuplicates(["person", "friend"]))
    degree = pairs.groupBy("person").agg(F.count(F.lit(1)).cast("int").alias("degree"))
    return start(degree, checkpoint, "update", lambda df, b: write_batch(df, output, b), **trigger)


def friend_degrees_state(spark: SparkSession, output: str) -> DataFrame:
    rows = read_batches(spark, output, "person string, degree int")
    return latest_per_key(rows, ["person"], ["degree"])


def friendship_dedup_stream(links: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Emit each unordered friendship once, however many rows list it."""
    pairs = (links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
             .select(F.least("src", "dst").alias("person_a"), F.greatest("src", "dst").alias("person_b"))
             .dropDuplicates(["person_a", "person_b"]))
    return start(pairs, checkpoint, "append", lambda df, b: write_batch(df, output, b), **trigger)


def friendship_dedup_state(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, "person_a string, person_b string").drop("batch")


# ------------------------------------------------------------ stream-static joins

def semi_join_stream(big_lines: DataFrame, small_lines: DataFrame, output: str, quarantine: str,
                     checkpoint: str, **trigger) -> StreamingQuery:
    """Join streaming big-side comma lines to the static small side.

    Each batch is cut to the small side's key set first (a checked broadcast),
    then joined many to many; short big lines whose key is in the set go to
    ``quarantine``.
    """
    small = route_semi_join_lines(small_lines).where(F.col("side") == "small")
    usable_small = small.where(F.col("n_fields") >= 3).select(
        F.col("key").alias("k"), F.col("f2").alias("a1"), F.col("f3").alias("a2"))
    keys = usable_small.select("k").distinct()

    def handle(df: DataFrame, batch_id: int) -> None:
        big = (route_semi_join_lines(df).where(F.col("side") == "big")
               .withColumnRenamed("key", "k").join(bounded_broadcast(keys), "k", "left_semi"))
        write_batch(big.where(F.col("n_fields") < 3).select("path", "line_no", F.col("k").alias("key")),
                    quarantine, batch_id)
        usable = big.where(F.col("n_fields") >= 3).select("k", F.col("f2").alias("b1"), F.col("f3").alias("b2"))
        write_batch(usable_small.join(usable, "k").select("k", "a1", "a2", "b1", "b2"), output, batch_id)

    return start(big_lines, checkpoint, "append", handle, **trigger)


def semi_join_state(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, "k string, a1 string, a2 string, b1 string, b2 string").drop("batch")


def employee_lookup_stream(emp_lines: DataFrame, dept_lines: DataFrame, output: str, quarantine: str,
                           checkpoint: str, **trigger) -> StreamingQuery:
    """Enrich streaming employee lines with the static file's current department names."""
    names = current_names(dept_lines).select("dep_no", "dep_name")

    def handle(df: DataFrame, batch_id: int) -> None:
        parsed = parse_emp_lines(df)
        write_batch(parsed.where(~F.col("valid")).select("line_id", "raw"), quarantine, batch_id)
        valid = parsed.where(F.col("valid")).select("line_id", "name", "sex", "age", "dep_no")
        write_batch(valid.join(bounded_broadcast(names), "dep_no", "left").select(
            "line_id", "name", "sex", "age", "dep_no", "dep_name"), output, batch_id)

    return start(emp_lines, checkpoint, "append", handle, **trigger)


def employee_lookup_state(spark: SparkSession, output: str) -> DataFrame:
    schema = "line_id bigint, name string, sex string, age int, dep_no int, dep_name string"
    return read_batches(spark, output, schema).drop("batch")
