"""Judging URLs by host rules and, where none fits, by how they are spelled.

URLs that a rule allows or blocks are examples for two character models: how
likely is each character after those before it, in accepted and in rejected
URLs? A URL without a rule gets the verdict of the model that explains it better,
by the difference of their log-likelihoods per character. The threshold is
calibrated with models of half of the examples on the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.packed import flat_bytes
from ledgerline.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)
# The longest context in characters, and the slots that contexts share by hash.
CONTEXT = 5
SLOTS = 1 << 18
# How much a context's own counts weigh against those of the next shorter one.
SMOOTHING = 2.0
# Steps in which scores are counted to find the threshold, for each unit.
STEPS = 4096


def split_url(url: str = "url") -> tuple[Column, Column]:
    """``(host, path)`` columns: what follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z
    lower-cased, and what follows that up to ``?`` or ``#``; both empty without a ``://``."""
    text, pattern = F.coalesce(F.col(url), F.lit("")), r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, pattern, 1), upper, upper.lower()), F.regexp_extract(text, pattern, 2)


def spelling(url: str = "url") -> Column:
    """What the models read: the whole URL behind its ``://``, the host lower-cased; without one, all of it."""
    text = F.coalesce(F.col(url), F.lit(""))
    after_host = F.regexp_extract(text, r"^(?s:.*?)://[^/?#]*((?s:.*))$", 1)
    return F.when(F.contains(text, F.lit("://")), F.concat(split_url(url)[0], after_host)).otherwise(text)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct ``(rule, verdict)`` of the longest rule that fits; null without one."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _contexts(data: np.ndarray, at: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For contexts of 0 to ``CONTEXT`` characters, the slots of each context and of it with its next character."""
    place = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
    code, seen, found = data.astype(np.uint64) + np.uint64(1), np.zeros(len(data), np.uint64), []
    for length in range(CONTEXT + 1):
        if length:
            before = np.zeros(len(data), np.uint64)
            before[length:] = code[:-length]
            before[place < length] = 0  # contexts don't reach into the URL before
            seen = (seen + before + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15)
        joint = (seen ^ code) * np.uint64(0xD6E8FEB86659FD93)
        found.append(tuple((x >> np.uint64(40)).astype(np.int64) % SLOTS for x in (seen ^ (seen << np.uint64(23)), joint)))
    return found


class CharacterModel:
    """How often each character follows the contexts before it, in some texts."""

    def __init__(self, counts: np.ndarray) -> None:
        """``counts``: for each context length, the slots of the contexts and of these with their next character."""
        self.counts = counts.reshape(CONTEXT + 1, 2, SLOTS).astype(np.float32)

    def log_likelihood(self, texts: pa.Array) -> np.ndarray:
        """The mean log-likelihood of each text's characters; 0 for an empty text."""
        data, at = flat_bytes(texts)
        chance = np.full(len(data), 1 / 256)
        for (context, joint), (seen, followed) in zip(_contexts(data, at), self.counts):
            chance = (np.minimum(followed[joint], seen[context]) + SMOOTHING * chance) / (seen[context] + SMOOTHING)
        upto = np.append(0, np.cumsum(np.log(chance)))
        return np.diff(upto[at]) / np.maximum(np.diff(at), 1)


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's ``(place, n)`` over its rows ``(spelled, allowed)``: both models' counts, one after the other."""
    counts = np.zeros((2, 2 * (CONTEXT + 1), SLOTS), np.int64)
    for batch in batches:
        for allowed in (False, True):
            texts = batch.column("spelled").filter(pc.equal(batch.column("allowed"), allowed))
            for row, slot in enumerate(slot for slots in _contexts(*flat_bytes(texts)) for slot in slots):
                counts[int(allowed), row] += np.bincount(slot, minlength=SLOTS)
    counts = counts.reshape(-1)
    places = np.flatnonzero(counts)
    for start in range(0, len(places), 100_000):
        some = places[start:start + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["place", "n"])


class UrlJudge(NamedTuple):
    """Models of accepted and rejected URLs."""

    accepted: CharacterModel
    rejected: CharacterModel

    def difference(self, texts: pa.Array) -> np.ndarray:
        return self.accepted.log_likelihood(texts) - self.rejected.log_likelihood(texts)

    def score(self, text: str = "spelled") -> Column:
        def rate(texts: pa.Array) -> pa.Array:
            return pa.array(self.difference(texts))

        return F.arrow_udf(rate, "double")(text)


def _fit_judge(examples: DataFrame) -> UrlJudge:
    """Models of all ``examples``, counted by tasks; the driver gets a table of bounded size."""
    found = (examples.select("spelled", "allowed").mapInArrow(_count_contexts, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((2, 2 * (CONTEXT + 1) * SLOTS), np.int64)
    counts.reshape(-1)[found.column("place").to_numpy()] = found.column("n").to_numpy()
    return UrlJudge(CharacterModel(counts[1]), CharacterModel(counts[0]))


def learn_judge(ruled: DataFrame) -> tuple[UrlJudge, float] | None:
    """Models of all URLs with a rule and the least score to allow; None without examples of both verdicts.

    Models of half of the different URLs set the threshold on the other half; a verdict with
    an empty half has all of its URLs in both. The models returned have learned every URL.
    """
    examples = (ruled.where("ruled is not null").select("spelled", (F.col("ruled.verdict") == ALLOW).alias("allowed")).distinct()
                .withColumn("learned", F.pmod(F.xxhash64("spelled"), F.lit(2)) == 0).checkpoint())
    halves = {(row.allowed, row.learned) for row in examples.select("allowed", "learned").distinct().collect()}
    if len({allowed for allowed, _ in halves}) < 2:
        return None
    whole = F.col("allowed").isin([allowed for allowed in (True, False) if len({(allowed, True), (allowed, False)} & halves) < 2])
    half = _fit_judge(examples.where(F.col("learned") | whole))
    steps = (examples.where(~F.col("learned") | whole).select("allowed", F.floor(half.score() * STEPS).alias("step"))
             .groupBy("step").agg(F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad"))
             .orderBy("step").toArrow())
    step, good, bad = (steps.column(name).to_numpy() for name in ("step", "good", "bad"))
    # The threshold that gets the largest share of both kinds right.
    right = 1 - (np.cumsum(good) - good) / good.sum() + (np.cumsum(bad) - bad) / bad.sum()
    best = int(right.argmax())
    before = step[best - 1] + 1 if best else step[best]
    return _fit_judge(examples), float(step[best] + before) / 2 / STEPS


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every page.

    The longest fitting rule decides. URLs without one are allowed if their
    ``score``, how much likelier each character is among accepted URLs, reaches the
    threshold. If no URL was allowed or none was blocked by rule there is nothing
    to compare with: ``score`` is null and they are allowed.
    """
    host, path = split_url()
    split = pages.select("page_id", host.alias("host"), path.alias("path"), spelling().alias("spelled"))
    ruled = split.withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
    learned = learn_judge(ruled)
    score, verdict = F.lit(None).cast("double"), F.lit(ALLOW)
    if learned:
        judge, least = learned
        score, verdict = judge.score(), F.when(F.col("score") >= least, ALLOW).otherwise(BLOCK)
    return ruled.withColumn("score", score).select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", verdict).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every URL of the ``pages`` table."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
