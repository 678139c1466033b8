"""Mixing sources to target weights by weighted fair queueing.

Every source gets a target number of words. Its documents are shuffled by a
hash and queue up one behind the other, each copy with a virtual finish time:
the words its source has sent up to and including it, divided by the source's
target. Taking copies in order of finish time serves all sources in proportion
to their targets at any moment, until the budget is used up.

The queue is ordered in slices, each with the sum of what stands before it, so
that no source and no stretch of the queue passes through one task. Because a
source's documents are served in hash order, the outcome is one hash per source
and pass up to which its documents are taken; applying it needs no shuffle of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Relative weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
# Words the mix holds for each word of the corpus, and times a document may occur in it.
BUDGET_SHARE = 1.5
MAX_COPIES = 2
# Slices of a queue: 2 ** SLICE_BITS in each source, and as many per unit of virtual time.
SLICE_BITS = 10


def _queued(docs: DataFrame) -> list:
    """What a document's place in the queue depends on, as columns of ``docs``."""
    ticket = F.xxhash64(docs["doc_id"], docs["text"])
    return [F.coalesce(F.concat(F.lit("="), docs["source"].cast("string")), F.lit("")).alias("queue"),
            F.shiftright(ticket, 64 - SLICE_BITS).alias("slice"), ticket.alias("ticket"),
            F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size")]


def _for_each_slice(sources: DataFrame) -> DataFrame:
    """A row for every slice of a source, so that joins deal a large source's documents to many tasks."""
    half = 1 << SLICE_BITS - 1
    return sources.withColumn("slice", F.explode(F.sequence(F.lit(-half).cast("long"), F.lit(half - 1).cast("long"))))


def _before_slice(rows: DataFrame, queue: list[str], place: str) -> DataFrame:
    """For every slice of every queue, the words in the slices before it."""
    sums = rows.groupBy(*queue, place).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy(*queue).orderBy(place))
    return sums.select(*queue, place, (upto - F.col("words")).alias("before"))


def _running_words(rows: DataFrame, queue: list[str], place: str, order: str) -> DataFrame:
    """``rows`` with ``upto``: the words in their queue up to them, rows with an equal ``order`` included."""
    inside = F.sum("size").over(Window.partitionBy(*queue, place).orderBy(order))
    return (rows.join(_before_slice(rows, queue, place), [*queue, place])
            .withColumn("upto", F.col("before") + inside).drop("before"))


def source_targets(queued: DataFrame, budget_share: float = BUDGET_SHARE, max_copies: int = MAX_COPIES,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(queue, source_size, target, budget)`` with one row per source.

    The budget is dealt out by weight; a source takes at most ``max_copies``
    times its words, and what it leaves goes to the others by weight.
    """
    sizes = queued.groupBy("queue").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("queue") == "", "queue")) - 1
    weighted = sizes.select(
        "queue", "source_size", (F.col("source_size") * max_copies).cast("double").alias("most"),
        (F.sum("source_size").over(everything) * budget_share).alias("budget"),
        F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")).alias("weight"))
    # Sources that fill up first come first. The others share what those leave.
    full_at = F.col("most") / F.col("weight")
    first = Window.orderBy(full_at, "queue").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = Window.orderBy(full_at.desc(), F.desc("queue")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("budget") - (F.sum("most").over(first) - F.col("most"))
    levels = weighted.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") < full_at, F.col("level"))).over(everything)
    return levels.withColumn("shared", level).select(
        "queue", "source_size", F.least("most", F.coalesce(F.col("shared") * F.col("weight"), "most")).alias("target"),
        "budget")


def source_cutoffs(queued: DataFrame, max_copies: int = MAX_COPIES, **targets) -> DataFrame:
    """``(queue, source_size, target, cutoffs)``: the last ticket that the mix takes in each pass.

    Pass ``i`` over a source takes the documents whose ticket is at most
    ``cutoffs[i]``; null takes none.
    """
    sources = source_targets(queued, max_copies=max_copies, **targets).checkpoint()
    served = _running_words(queued.where(F.col("size") > 0), ["queue"], "slice", "ticket")
    passes = F.explode(F.sequence(F.lit(0), F.lit(max_copies - 1)))
    copies = (served.join(_for_each_slice(sources.where(F.col("target") > 0)), ["queue", "slice"]).withColumn("pass", passes)
              .withColumn("finish", (F.col("upto") + F.col("pass") * F.col("source_size")) / F.col("target"))
              .select("queue", "pass", "ticket", "size", "finish", "budget",
                      F.floor(F.col("finish") * 2 ** SLICE_BITS).alias("moment")).checkpoint())
    within = _running_words(copies, [], "moment", "finish").where(F.col("upto") <= F.col("budget"))
    last = within.agg(F.max("finish").alias("closing"))
    taken = (copies.join(F.broadcast(last), F.col("finish") <= F.col("closing"))  # one row
             .groupBy("queue", "pass").agg(F.max("ticket").alias("cutoff")))
    cutoffs = taken.groupBy("queue").agg(F.map_from_entries(F.collect_list(F.struct("pass", "cutoff"))).alias("cutoffs"))
    return sources.join(cutoffs, "queue", "left").select("queue", "source_size", "target", "cutoffs")


def _copies(max_copies: int):
    """How many times the mix takes a row that has ``ticket`` and ``cutoffs``."""
    passes = [F.coalesce((F.col("ticket") <= F.col("cutoffs")[i]).cast("int"), F.lit(0)) for i in range(max_copies)]
    return sum(passes[1:], passes[0])


def mixture(docs: DataFrame, max_copies: int = MAX_COPIES, **targets) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every document.

    ``size`` counts words between ASCII white space (null text: none),
    ``source_size`` and ``target`` are the words of the document's source and
    its share of the mix, ``taken`` the document's words in the mix, repeats
    counted. Documents without a source form one that comes last. Rows that are
    equal in ``doc_id`` and ``text`` are taken or left together.
    """
    queued = docs.select("doc_id", *_queued(docs)).checkpoint()
    cutoffs = _for_each_slice(source_cutoffs(queued, max_copies, **targets))
    return queued.join(cutoffs, ["queue", "slice"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(max_copies)).alias("taken"))


def mixed_documents(docs: DataFrame, max_copies: int = MAX_COPIES, **targets) -> DataFrame:
    """The documents of the mix, all columns kept, each as often as the mix takes it.

    Documents without a word add nothing to a mix and are left out.
    """
    marked = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), *_queued(docs))
    cutoffs = _for_each_slice(source_cutoffs(marked.drop("document").checkpoint(), max_copies, **targets))
    return (marked.where(F.col("size") > 0).join(cutoffs, ["queue", "slice"])
            .select("document", F.explode(F.array_repeat(F.lit(0), _copies(max_copies).cast("int"))))
            .select("document.*"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixture of the ``documents`` table."""
    return mixture(read_table(spark, tables_dir, "documents"))
