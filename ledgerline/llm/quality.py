"""Text quality from document statistics, judged by rules and boosted trees.

Counts over the words and lines of each whole text feed two fixed rules and a
small ensemble of gradient-boosted trees. The trees are learned from all labelled
documents: tasks add up what a split needs to know about their share of them. They are
flattened into arrays, so that a task scores all its documents at once. For features that can only speak against a text, such
as its share of symbols, a higher value never raises the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.packed import PART_BYTES, SPACES, count_bytes, flat_bytes, word_hashes
from ledgerline.sources.tables import read_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_digits"]
# The trees' features, and whether a higher value may raise (1), lower (-1) or do either to the score.
FEATURES = {"word length": 0, "symbols": -1, "repeated lines": -1, "repeated words": -1,
            "capitals": -1, "marks": -1, "digits": 0, "words": 0}


def _counts_of(texts: pa.Array) -> np.ndarray:
    """The columns ``COUNTS`` for each text."""
    data, at = flat_bytes(texts)

    def total(kind: np.ndarray) -> np.ndarray:
        return count_bytes(data, at, kind)

    hashes, words = word_hashes(data, at, SPACES)
    begins_char = ~SPACES & (np.arange(256) & 0xC0 != 0x80)
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in _each(data, at)]
    repeated = [len(own) - len(set(own)) for own in lines]
    byte = np.arange(256)
    return np.stack([
        words, total(begins_char), total(SYMBOLS), np.array(repeated, np.int64),
        _words_in_repeats(hashes, words),
        total((byte >= 65) & (byte <= 90)), total(np.isin(byte, list(b"!?"))), total((byte >= 48) & (byte <= 57))], axis=1)


def _each(data: np.ndarray, at: np.ndarray) -> list[bytes]:
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(at.tolist(), at[1:].tolist())]


def _words_in_repeats(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, how many words lie in a window of words that it has more than once."""
    owner = np.repeat(np.arange(len(counts)), counts)
    if len(words) < WINDOW_WORDS:
        return np.zeros(len(counts), np.int64)
    windows = np.zeros(len(words) - WINDOW_WORDS + 1, np.uint64)
    for step in range(WINDOW_WORDS):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[step:step + len(windows)]
    windows ^= windows >> np.uint64(29)
    windows += owner[:len(windows)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    own = np.flatnonzero(owner[:len(windows)] == owner[WINDOW_WORDS - 1:])
    order = own[np.argsort(windows[own])]
    same = windows[order][1:] == windows[order][:-1]
    twice = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    edge = np.zeros(len(words) + 1, np.int64)
    edge[twice] += 1
    edge[twice + WINDOW_WORDS] -= 1
    return np.bincount(owner, np.cumsum(edge[:-1]) > 0, len(counts)).astype(np.int64)


def text_counts(text: str = "text") -> Column:
    """A struct of the counts ``COUNTS`` for a text column; a null text has none of anything."""
    def count(texts: pa.Array) -> pa.Array:
        part = flat_bytes(texts)[1][:-1] // PART_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
        table = np.concatenate([_counts_of(texts.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])])
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in table.T], COUNTS)

    return F.arrow_udf(count, ", ".join(f"{name} long" for name in COUNTS))(F.col(text))


class Trees(NamedTuple):
    """Boosted trees of one depth as arrays: node ``i``'s children are ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray  # tree x inner node; larger values go right
    value: np.ndarray  # tree x leaf
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of a good text for each row."""
        total, rows = np.full(len(features), self.bias), np.arange(len(features))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(features), np.int64)
            for _ in range(int(np.log2(len(value)))):
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


class Growing(NamedTuple):
    """Trees while they are learned; the last one has no values yet. Splits are bins: larger ones go right."""

    feature: np.ndarray  # tree x inner node
    split: np.ndarray  # tree x inner node
    value: np.ndarray  # finished tree x leaf
    bias: float


def _reached(bins: np.ndarray, feature: np.ndarray, split: np.ndarray, inner: int) -> np.ndarray:
    """The node at which each row arrives after a tree's first ``inner`` nodes."""
    node = np.zeros(bins.shape[1], np.int16)
    for i in range(inner):
        node = np.where(node == i, (bins[feature[i]] > split[i]) + np.int16(2 * i + 1), node)
    return node


def _sums(bins: np.ndarray, good: np.ndarray, grown: Growing, level: int, n_bins: int) -> np.ndarray:
    """Slope and curve of the loss, added up for each feature, node of the last tree's ``level`` and bin."""
    total = np.full(len(good), grown.bias)
    for feature, split, value in zip(grown.feature, grown.split, grown.value):
        total += value[_reached(bins, feature, split, len(feature)) - len(feature)]
    chance = 1 / (1 + np.exp(-total))
    first = 2 ** level - 1
    place = (_reached(bins, grown.feature[-1], grown.split[-1], first).astype(np.int64) - first) * n_bins
    return np.array([[np.bincount(place + column, weight, (first + 1) * n_bins).reshape(-1, n_bins) for column in bins]
                     for weight in (good - chance, chance * (1 - chance))])


def _best_split(slope: np.ndarray, curve: np.ndarray, signs: list[int], calm: float) -> tuple[int, int] | None:
    """The feature and bin whose split lowers the loss most, among those that keep to the signs."""
    best, found = 1e-6, None
    for feature, sign in enumerate(signs):
        g, h = np.cumsum(slope[feature]), np.cumsum(curve[feature])
        left, right = g[:-1] / (h[:-1] + calm), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + calm)
        gain = g[:-1] * left + (g[-1] - g[:-1]) * right - g[-1] ** 2 / (h[-1] + calm)
        gain[(right - left) * sign < 0] = 0
        if gain.max(initial=0) > best:
            best, found = gain.max(), (feature, int(gain.argmax()))
    return found


def grow_trees(sums: Callable[[Growing, int, int], np.ndarray], cuts: list[np.ndarray], share: float, signs: list[int],
               trees: int = 40, depth: int = 3, rate: float = 0.2, calm: float = 1.0) -> Trees:
    """Trees for the chance that a row is good, monotone in each feature with a sign.

    ``sums`` gives ``_sums`` over all rows, ``cuts`` the values between each feature's bins and ``share``
    the share of good rows. Below a split on a feature with a sign, values stay on their side of the
    middle between its halves.
    """
    share = np.clip(share, 1e-3, 1 - 1e-3)
    inner, n_bins = 2 ** depth - 1, max(map(len, cuts)) + 1
    grown = Growing(np.zeros((0, inner), np.int64), np.zeros((0, inner), np.int64), np.zeros((0, inner + 1)),
                    float(np.log(share / (1 - share))))
    threshold = np.full((trees, inner), np.inf)
    for tree in range(trees):
        grown = grown._replace(feature=np.append(grown.feature, np.zeros((1, inner), np.int64), axis=0),
                               split=np.append(grown.split, np.full((1, inner), n_bins), axis=0))
        bounds, value = {0: (-np.inf, np.inf)}, np.zeros(inner + 1)
        for level in range(depth):
            slopes, curves = sums(grown, level, n_bins)
            for at in range(2 ** level):
                node, slope, curve = 2 ** level - 1 + at, slopes[:, at], curves[:, at]
                low, high = bounds[node]
                feature, last = _best_split(slope, curve, signs, calm) or (0, n_bins)
                halves = [np.clip(slope[feature, part].sum() / (curve[feature, part].sum() + calm), low, high)
                          for part in (slice(last + 1), slice(last + 1, None))]
                sides = [(low, high), (low, high)]
                if last < n_bins:
                    grown.feature[-1, node], grown.split[-1, node], threshold[tree, node] = feature, last, cuts[feature][last]
                    if signs[feature]:
                        middle = sum(halves) / 2
                        sides = [(low, middle), (middle, high)][::signs[feature]]
                for side in (0, 1):
                    child = 2 * node + 1 + side
                    bounds[child] = sides[side]
                    if child >= inner:
                        value[child - inner] = rate * np.clip(halves[side], *sides[side])
        grown = grown._replace(value=np.append(grown.value, [value], axis=0))
    return Trees(grown.feature, threshold, grown.value, grown.bias)


def _binned(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of each value, feature x row."""
    return np.stack([np.searchsorted(c, column) for c, column in zip(cuts, features.T)]).astype(np.uint8)


# Quantiles of a feature between which splits lie.
QUANTILES = np.linspace(0, 1, 64)[1:-1].tolist()


def fit_trees(features: np.ndarray, good: np.ndarray, signs: list[int], **settings) -> Trees:
    """``grow_trees`` for rows that are at hand as arrays."""
    cuts = [np.unique(np.quantile(column, QUANTILES)) for column in features.T]
    bins = _binned(features, cuts)
    return grow_trees(lambda *state: _sums(bins, good, *state), cuts, good.mean(), signs, **settings)


# Labelled documents, of 9 bytes each, that one task adds up.
ROWS_PER_TASK = 500_000
# The share of good labelled documents that the trees may reject at most.
GOOD_REJECTED = 0.002


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The columns ``FEATURES`` from the columns ``COUNTS``."""
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    return np.stack([counts["word_chars"] / words, counts["n_symbols"] / chars, counts["n_dup_lines"] / words,
                     counts["n_repeat_words"] / words, counts["n_capitals"] / chars, counts["n_marks"] / words,
                     counts["n_digits"] / chars, np.log1p(counts["n_words"])], axis=1)


def _from_counts(work: Callable[[np.ndarray], pa.Array], kind: str) -> Column:
    """A column made from the features of the rows' ``COUNTS``."""
    def make(*columns: pa.Array) -> pa.Array:
        return work(_features(dict(zip(COUNTS, (c.to_numpy() for c in columns)))))

    return F.arrow_udf(make, kind)(*COUNTS)


def _score(trees: Trees) -> Column:
    return _from_counts(lambda features: pa.array(trees.score(features)), "double")


def learn_quality(counted: DataFrame, labels: DataFrame) -> tuple[Trees, float] | None:
    """Trees and the lowest score to keep, from every labelled document.

    ``counted`` has ``doc_id`` and the columns ``COUNTS``, ``labels`` has ``doc_id``
    and ``quality`` (1 good, 0 bad). None if the labels don't hold both kinds.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") > 0).cast("double").alias("good"))
    names = [f"f{i}" for i in range(len(FEATURES))]
    features = _from_counts(lambda table: pa.StructArray.from_arrays([pa.array(c) for c in table.T], names),
                            ", ".join(f"{name} double" for name in names))
    rated = counted.join(known, "doc_id").select(*COUNTS, "good", features.alias("features")).checkpoint()
    n, share, *quantiles = rated.agg(F.count(F.lit(1)), F.avg("good"), *(
        F.percentile_approx(f"features.{name}", QUANTILES, 10_000) for name in names)).first()
    if not n or share in (0, 1):
        return None
    cuts = [np.unique(q) for q in quantiles]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = _binned(np.stack([column.to_numpy() for column in batch.column("features").flatten()], axis=1), cuts)
            good = batch.column("good").to_numpy().astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "good": [good.tobytes()]})

    packed = (rated.select("features", "good").coalesce(n // ROWS_PER_TASK + 1)
              .mapInArrow(pack, "bins binary, good binary").checkpoint().rdd)

    def sums(*state) -> np.ndarray:
        return packed.map(lambda rows: _sums(
            np.frombuffer(rows.bins, np.uint8).reshape(len(cuts), -1), np.frombuffer(rows.good, np.uint8), *state)).treeReduce(np.add)

    trees = grow_trees(sums, cuts, share, list(FEATURES.values()))
    least = rated.where("good > 0").agg(F.percentile_approx(_score(trees), GOOD_REJECTED, 100_000)).first()[0]
    return trees, min(0.5, least)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, score)``.

    Words lie between ASCII white space. A text fails the base rules with under
    ``MIN_WORDS`` words, or if over ``MAX_REPEAT_PERCENT`` percent of them lie in
    8-word windows that it has more than once. ``kept`` is false for those and for
    texts that the learned trees score too low; without labels of both kinds
    the base rules decide alone and ``score`` is null. Rows are kept one for one.
    """
    counted = docs.select("doc_id", text_counts().alias("counts")).select("doc_id", "counts.*").checkpoint()
    learned = learn_quality(counted, labels)
    score, least = F.lit(None).cast("double"), 0.0
    if learned:
        trees, least = learned
        score = _score(trees)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.withColumn("score", score).select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"),
        (~failed & (F.coalesce("score", F.lit(1.0)) >= least)).alias("kept"), "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every text of the ``documents`` table, learned from ``labels``."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
