"""Friend-graph operators over an undirected edge list.

The graph is given as rows ``(src, dst)``; a row links both ways, rows with
a null end are ignored and ids are compared exactly as stored. Everything is
derived from ``adjacency``: the distinct directed pairs ``(person, friend)``,
in which a self-link makes a person their own friend.

The friend-of-friend expansion is quadratic in a person's degree, and a few
hub accounts can hold a large share of all links. ``common_friend_pairs``
therefore cuts a hub's friends into blocks (see ``skew``) and pairs block with
block, so that no task's work grows with the hub, and triangle counting orients edges from lower to higher degree,
which bounds every vertex's out-list by the square root of the edge count.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import component_stars
from ledgerline.operators.skew import BLOCKS, hot_keys, in_blocks, join_in_blocks

# Friends in each of the blocks a hub's friend pairs are built from.
DEFAULT_PAIR_ROWS_PER_BLOCK = 5_000
# Pairs of people that one task counts, in some 170 MB of memory, and how many times as many one task hands out.
PAIRS_PER_TASK = 500_000
PAIRS_HANDED_OUT = 4
# What stands between a packed name and its number of friends.
_DEGREE = "\x1b2"


def usable_links(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Rows with both ends present, as ``(src, dst)``."""
    return links.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.col(src).alias("src"), F.col(dst).alias("dst"))


def symmetrize(links: DataFrame, src: str = "src", dst: str = "dst", self_links_once: bool = False) -> DataFrame:
    """Every usable row in both directions, repeats kept (UNION ALL in one scan).

    With ``self_links_once`` a row that links someone to themselves isn't turned round.
    """
    used = usable_links(links, src, dst)
    there = F.struct(F.col("src").alias("src"), F.col("dst").alias("dst"))
    back = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = F.array(there, back)
    if self_links_once:
        both = F.when(F.col("src") == F.col("dst"), F.array(there)).otherwise(both)
    return used.select(F.inline(both))


def adjacency(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct directed pairs ``(person, friend)`` of the undirected graph.

    Repeated and reversed rows collapse; copies are removed inside each task
    before the shuffle. Each pair of people is shuffled once and turned round afterwards.
    """
    used = usable_links(links, src, dst)
    pairs = used.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    return symmetrize(pairs, self_links_once=True).select(F.col("src").alias("person"), F.col("dst").alias("friend"))


def degrees(adj: DataFrame) -> DataFrame:
    """``(person, degree)``: the number of distinct friends (a self-link counts)."""
    return adj.groupBy("person").agg(F.count(F.lit(1)).cast("int").alias("degree"))


def neighbor_sets(adj: DataFrame) -> DataFrame:
    """``(person, friends, n_friends)`` with friends ascending by UTF-8 bytes."""
    return adj.groupBy("person").agg(
        F.sort_array(F.collect_list("friend")).alias("friends"),
        F.count(F.lit(1)).cast("int").alias("n_friends"))


def common_friend_pairs(adj: DataFrame, rows_per_block: int = DEFAULT_PAIR_ROWS_PER_BLOCK,
                        ordered: bool = True, most_friends: int | None = None) -> DataFrame:
    """``(via, person, candidate)`` for pairs of different friends of ``via``.

    With ``ordered`` every ordered pair is a row, so a person ``via`` with
    ``d`` friends yields ``d * (d - 1)`` rows; otherwise only the pairs with
    ``person < candidate`` are built (half the rows), for callers that mirror afterwards.

    Friend lists longer than ``rows_per_block`` are cut into blocks of that size and
    every pair of blocks is a join group of its own. If nobody has more than
    ``most_friends`` friends and that many fit a block, the lists aren't counted first.
    """
    by_via = adj.select(F.col("person").alias("via"), F.col("friend"))
    sizes = by_via.groupBy("via").agg(F.count(F.lit(1)).alias("_left")).withColumn("_right", F.col("_left"))
    if most_friends is not None and most_friends <= rows_per_block:
        sizes = sizes.limit(0)
    pairs = join_in_blocks(by_via.select("via", F.col("friend").alias("person")),
                           by_via.select("via", F.col("friend").alias("candidate")), sizes, "via", rows_per_block)
    return pairs.where(F.col("person") != F.col("candidate") if ordered else F.col("person") < F.col("candidate"))


def _packed(name: Column) -> Column:
    """A name without line ends, so that names joined by them can be told apart again."""
    return F.replace(F.replace(name, F.lit("\x1b"), F.lit("\x1b0")), F.lit("\n"), F.lit("\x1b1"))


def _name(item: Column) -> Column:
    """The name in a packed item, which may end in a number of friends."""
    return F.replace(F.replace(F.substring_index(item, _DEGREE, 1), F.lit("\x1b1"), F.lit("\n")), F.lit("\x1b0"), F.lit("\x1b"))


def _degree(item: Column) -> Column:
    return F.when(F.contains(item, F.lit(_DEGREE)), F.substring_index(item, _DEGREE, -1).cast("int"))


def tasks_for(df: DataFrame, pairs: float, pairs_per_task: int = PAIRS_PER_TASK) -> int:
    """In how many tasks to count so many pairs: the session's shuffle partitions or more."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(pairs / pairs_per_task))


def per_pair(adj: DataFrame, *columns: Column, ordered: bool = True, with_degrees: bool = False, new_only: bool = False,
             via_cols: tuple[str, ...] = (), added: str | None = None, rows_per_block: int = DEFAULT_PAIR_ROWS_PER_BLOCK,
             pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """``(person, candidate, *columns)`` once for each pair of people with a friend in common.

    ``columns`` aggregate over the shared friends ``via``, with the columns ``via_cols`` of
    ``adj`` that describe them and, if asked for, ``person_degree`` and ``candidate_degree``.
    Without ``ordered`` only pairs with ``person < candidate`` are built; ``new_only`` leaves out friends.
    With ``added``, a boolean column of ``adj``, only shared friends count of whom at least one of the two is a friend by such a row.

    Pairs are not shuffled one by one. Each person gets the packed friend list of each friend,
    straight from the grouping that makes the list unless it must be split,
    and the task that unpacks a person's lists counts their pairs. The number of tasks grows with
    the pairs, so that a task needs no more memory for a larger graph. People with
    more than ``rows_per_block`` friends are split by candidate, as are their own lists.
    """
    sizes = degrees(adj)
    pairs, most = sizes.agg(F.sum(F.col("degree").cast("double") ** 2), F.max("degree")).first()
    pairs = (pairs or 0) / (1 if ordered else 2)
    tasks, list_tasks = (tasks_for(adj, pairs, n) for n in (pairs_per_task, pairs_per_task * PAIRS_HANDED_OUT))
    item, known = _packed(F.col("friend")), adj
    if with_degrees:
        known = adj.join(sizes.withColumnRenamed("person", "friend"), "friend")
        item = F.concat(item, F.lit(_DEGREE), F.col("degree").cast("string"))
    around = known.select(F.col("person").alias("via"), item.alias("item"), *via_cols,
                          (F.col(added) if added else F.lit(True)).alias("added"))
    lists = [F.sort_array(F.collect_list("item")).alias("items"),
             *([F.sort_array(F.collect_list(F.when(F.col("added"), F.col("item")))).alias("items_added")] if added else [])]
    own, hot = ["person"], None
    if (most or 0) > rows_per_block:
        hot = hot_keys(sizes.select(F.col("person").alias("via"), F.col("degree").alias("_left"), F.col("degree").alias("_right")),
                       "via", rows_per_block)
        left, right = in_blocks(around, around, hot, "via")
        keys, own = ["via", *BLOCKS], ["person", "part"]
        rows = left.repartition(list_tasks, *keys).join(right.repartition(list_tasks, *keys).groupBy(*keys).agg(*lists), keys)
        rows = rows.withColumn("friends", F.lit(False))
    else:
        # One grouping gives the list, those who get it and, to leave out friends, the list's owner.
        members = F.collect_list(F.struct("item", "added", *via_cols, F.lit(False).alias("friends")))
        if new_only:
            owner = F.struct(_packed(F.col("via")).alias("item"), F.lit(True).alias("added"),
                             *(F.first(name).alias(name) for name in via_cols), F.lit(True).alias("friends"))
            members = F.concat(members, F.array(owner))
        rows = (around.repartition(list_tasks, "via").groupBy("via").agg(*lists, members.alias("members"))
                .select("via", "items", *(["items_added"] if added else []), F.inline("members")))
    rows = rows.withColumn("person", _name(F.col("item")))
    if added:
        rows = rows.withColumn("items", F.when(F.col("added"), F.col("items")).otherwise(F.col("items_added")))
    if not ordered:
        rows = rows.withColumn("items", F.filter("items", lambda other: _name(other) > F.col("person")))
    about = {"via": F.col("via"), **{name: F.col(name) for name in via_cols}, "person_degree": _degree(F.col("item"))}
    rows = rows.select("person", "items", *(value.alias(name) for name, value in about.items()), "friends")
    if new_only and hot is not None:
        links = adj if ordered else adj.where("person < friend")
        rows = rows.unionByName(links.select("person", F.array(_packed(F.col("friend"))).alias("items"), F.lit(True).alias("friends")),
                                allowMissingColumns=True)
    if hot is not None:
        parts = hot.largest.select(F.col("via").alias("person"), F.col("_left_blocks").alias("parts"))
        rows = (rows.join(F.broadcast(parts), "person", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .withColumn("items", F.when(F.col("parts") == 1, F.col("items")).otherwise(F.filter(
                    "items", lambda other: F.pmod(F.xxhash64(_name(other)), F.col("parts")) == F.col("part")))).drop("parts"))
    found = (rows.where(F.size("items") > 0).withColumn("items", F.array_join("items", "\n")).repartition(tasks, *own)
             .withColumn("item", F.explode(F.split("items", "\n")))
             .withColumns({"candidate": _name(F.col("item")), "candidate_degree": _degree(F.col("item"))})
             .where("person != candidate").groupBy(*own, "candidate").agg(*columns, F.max("friends").alias("friends")))
    return (found.where("not friends") if new_only else found).drop("part", "friends")


def mirrored(pairs: DataFrame, a: str = "person", b: str = "candidate") -> DataFrame:
    """Rows ``(a, b, ...)`` together with the same rows as ``(b, a, ...)``."""
    swapped = {a: b, b: a}
    fwd = F.struct(*[F.col(c).alias(c) for c in pairs.columns])
    rev = F.struct(*[F.col(swapped.get(c, c)).alias(c) for c in pairs.columns])
    return pairs.select(F.inline(F.array(fwd, rev)))


def friend_pairs(adj: DataFrame, **kw) -> DataFrame:
    """``(person, candidate)`` once per shared friend, built half and mirrored."""
    return mirrored(common_friend_pairs(adj, ordered=False, **kw).select("person", "candidate"))


def mutual_friend_counts(adj: DataFrame, **kw) -> DataFrame:
    """``(person, candidate, n_common)`` for every pair with a friend in common.

    Counted once per unordered pair, then mirrored: the count is symmetric.
    """
    return mirrored(per_pair(adj, F.count(F.lit(1)).alias("n_common"), ordered=False, **kw))


def pair_jaccard(adj: DataFrame, ordered: bool = True, **kw) -> DataFrame:
    """``(person, candidate, n_common, jaccard)`` over pairs sharing a friend.

    The union size is ``|N(p)| + |N(c)| - n_common``, so the exact Jaccard
    index follows from the shared count and the two degrees without
    materialising any friend set.
    """
    pairs = per_pair(adj, F.count(F.lit(1)).alias("n_common"), F.max("person_degree").alias("dp"),
                     F.max("candidate_degree").alias("dc"), ordered=ordered, with_degrees=True, **kw)
    return pairs.select(
        "person", "candidate", "n_common",
        (F.col("n_common") / (F.col("dp") + F.col("dc") - F.col("n_common"))).alias("jaccard"))


def triangle_counts(adj: DataFrame) -> DataFrame:
    """``(person, triangles)`` for people in at least one triangle.

    Self-links are ignored. Each undirected edge is oriented from the end with
    the lower (degree, id) to the higher; every triangle then has exactly one
    vertex with both other vertices in its out-list, and out-lists are short
    even for hubs.
    """
    simple = adj.where(F.col("person") != F.col("friend"))
    deg = degrees(simple)
    du = deg.select(F.col("person").alias("u"), F.col("degree").alias("du"))
    dv = deg.select(F.col("person").alias("v"), F.col("degree").alias("dv"))
    edges = simple.where(F.col("person") < F.col("friend")).select(
        F.col("person").alias("u"), F.col("friend").alias("v"))
    edges = edges.join(du, "u").join(dv, "v")
    u_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    oriented = edges.select(
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("a"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("b"))
    wedges = (oriented.alias("x").join(oriented.alias("y"), "a")
              .where(F.col("x.b") < F.col("y.b"))
              .select("a", F.col("x.b").alias("b"), F.col("y.b").alias("c")))
    closing = simple.where(F.col("person") < F.col("friend")).select(
        F.col("person").alias("b"), F.col("friend").alias("c"))
    tri = wedges.join(closing, ["b", "c"], "left_semi")
    members = tri.select(F.explode(F.array("a", "b", "c")).alias("person"))
    return members.groupBy("person").agg(F.count(F.lit(1)).alias("triangles"))


def unordered_pairs(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each usable row as an unordered pair ``(person_a, person_b)``, smaller id first."""
    used = links.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    return used.withColumns({
        "person_a": F.least(F.col(src), F.col(dst)),
        "person_b": F.greatest(F.col(src), F.col(dst)),
    })


def connected_components(adj: DataFrame) -> DataFrame:
    """``(person, component)``: the smallest id in each person's connected group.

    The friend list is stored once; see ``component_stars`` for the rounds.
    """
    known = adj.checkpoint()
    people = known.select("person").distinct()
    stars = component_stars(known, "person", "friend").withColumnRenamed("node", "person")
    return people.join(stars, "person", "left").select(
        "person", F.coalesce("component", "person").alias("component"))


# Breadth-first levels that are kept apart before they are stored as one table.
_LEVELS_APART = 50


def hops_from(adj: DataFrame, source: str) -> DataFrame:
    """``(person, hops)``: breadth-first distance from ``source`` to everyone reachable.

    Empty when ``source`` is in no used row. The friend list is stored once and
    every level writes only the people it adds: friends of one level are in that
    level, the one before or the next.
    """
    known = adj.checkpoint()
    level = (known.where(F.col("person") == F.lit(source)).select("person").distinct()
             .withColumn("hops", F.lit(0))).checkpoint()
    before, levels, hops = level.limit(0), [level], 0
    while level.limit(1).count():
        hops += 1
        near = level.select("person").union(before.select("person"))
        before, level = level, (
            level.select("person").join(known, "person").select(F.col("friend").alias("person")).distinct()
            .join(near, "person", "left_anti").withColumn("hops", F.lit(hops))).checkpoint()
        levels.append(level)
        if len(levels) > _LEVELS_APART:
            levels = [reduce(DataFrame.union, levels).checkpoint()]
    return reduce(DataFrame.union, levels).select("person", F.col("hops").cast("int").alias("hops"))
