"""Nearest neighbours by inner product over low-dimensional stable projections.

Vectors get one more component that gives all the same length, after which the
largest inner product is the smallest distance. Distances are then projected to
a few Gaussian directions: a projected squared distance is the true one times a
chi-square variable. Each shard of vectors has a kd-tree over the projections.
A query takes its leaves from the nearest on and verifies the vectors in them
exactly, until the next leaf is so far that a vector nearer than the worst one
kept would hardly be projected there.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ordering import top_k_per_group
from ledgerline.sources.tables import read_table

NEIGHBOURS = 20
DIRECTIONS = 8
LEAF_ROWS = 128
# Vectors in a shard and queries that search it in one task, on average. Vectors are sent once for each
# QUERY_ROWS queries.
SHARD_ROWS = 16_384
QUERY_ROWS = 16_384
# Standard normal quantile of the chance (0.99) to have met a nearer vector before stopping.
STOP_QUANTILE = 2.326


def stop_ratio(directions: int = DIRECTIONS, quantile: float = STOP_QUANTILE) -> float:
    """The chi-square quantile (by Wilson and Hilferty) that projected over true squared distance rarely exceeds."""
    spread = 2 / (9 * directions)
    return directions * (1 - spread + quantile * sqrt(spread)) ** 3


def kd_leaves(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """The rows of each leaf of a kd-tree that halves its widest direction."""
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf_rows:
            leaves.append(np.sort(rows))
            continue
        widest = int(np.ptp(points[rows], axis=0).argmax())
        order = np.argpartition(points[rows, widest], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, length: float,
                 k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, scores)`` of each query's nearest vectors, ties to smaller ids; a score of -inf fills up.

    ``length`` is the length that all vectors get, at least that of the longest.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    directions = np.random.Generator(np.random.PCG64(11)).standard_normal((vectors.shape[1] + 1, DIRECTIONS))
    added = np.sqrt(np.maximum(length ** 2 - (vectors ** 2).sum(axis=1), 0))
    points, targets = np.column_stack((vectors, added)) @ directions, queries @ directions[:-1]
    leaves = kd_leaves(points)
    low, high = (np.stack([edge(points[rows], axis=0) for rows in leaves]) for edge in (np.min, np.max))
    far = np.stack([((np.maximum(low - t, 0) + np.maximum(t - high, 0)) ** 2).sum(axis=1) for t in targets])
    turns = np.argsort(far, axis=1)
    base, ratio = (queries ** 2).sum(axis=1) + length ** 2, stop_ratio()
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), -np.inf)
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        worst = np.maximum(base[active] - 2 * best[active, -1], 0)
        active = active[far[active, turns[active, turn]] <= ratio * worst]
        by_leaf = active[np.argsort(turns[active, turn], kind="stable")]
        for some in np.split(by_leaf, np.flatnonzero(np.diff(turns[by_leaf, turn])) + 1) if len(active) else ():
            rows = leaves[turns[some[0], turn]]
            # einsum adds up each pair alike, so that equal vectors tie exactly.
            scores = np.einsum("qd,vd->qv", queries[some], vectors[rows])
            scores[query_ids[some, None] == ids[rows]] = -np.inf
            near_ids = np.concatenate((best_ids[some], np.broadcast_to(ids[rows], scores.shape)), axis=1)
            scores = np.concatenate((best[some], scores), axis=1)
            ranked = np.lexsort((near_ids, -scores), axis=1)[:, :k]
            best_ids[some], best[some] = (np.take_along_axis(x, ranked, axis=1) for x in (near_ids, scores))
    return best_ids, best


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` vectors with the largest inner product.

    Both tables have ``vec_id`` and ``embedding``. Vectors with the query's own id are
    left out, as are null and zero vectors, those with null or non-finite components
    and rows without an id. Ties go to smaller ids; rows that repeat an id and
    vector count once. Vectors are compared with those of their own dimension.
    """
    def usable(rows: DataFrame) -> DataFrame:
        value = F.col("embedding").cast("array<double>")
        finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return rows.select(F.col("vec_id").cast("long"), value.alias("embedding")).where(
            F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0)).distinct()

    known, asked = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    size, length = known.agg(F.count(F.lit(1)), F.max(norm)).first()
    shards, blocks = ceil(size / SHARD_ROWS) or 1, ceil(asked.count() / QUERY_ROWS) or 1

    def spread(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return rows.select("*", F.size("embedding").alias("dimension"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    def search(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        ids, scores = np.zeros((0, k), np.int64), np.zeros((0, k))
        if len(shard) and len(block):
            ids, scores = search_shard(shard["vec_id"].to_numpy(), _matrix(shard["embedding"]),
                                       block["vec_id"].to_numpy(), _matrix(block["embedding"]), length, k)
        found = scores > -np.inf
        asked_ids = block["vec_id"].to_numpy()[:len(ids)]
        return pa.table({"query_id": np.repeat(asked_ids, found.sum(axis=1)), "vec_id": ids[found], "score": scores[found]})

    keys = ["shard", "block", "dimension"]
    found = (spread(known, "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(spread(asked, "block", blocks, "shard", shards).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double").distinct())
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours of every twentieth vector of the ``embeddings`` table among all its vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
