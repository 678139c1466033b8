"""What a search box offers while someone types, learned from ``term_lines``.

Both queries read terms in their normal form, which ignores case, Unicode form and
spacing (see ``terms.normalized_counts``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.ordering import top_k_per_group, with_position
from ledgerline.operators.skew import join_in_blocks
from ledgerline.plans.terms import by_count, normalized_counts
from ledgerline.sources.tables import read_table

# Neighbouring terms that are compared in one window.
TERMS_PER_CHUNK = 100_000

# Words of one line, and lines of one word, that meet in one join group.
ROWS_PER_BLOCK = 5_000


# ------------------------------------------------------------ completion

def _shared_length(a: Column, b: Column) -> Column:
    """Code points at the start of two different texts that agree; 0 if one is null."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y))
    return F.coalesce(F.array_position(same, F.lit(False)) - 1, F.lit(0))


def _with_shared_prefix(counts: DataFrame, terms_per_chunk: int) -> DataFrame:
    """``(term, n, shared)``: the longest start, in code points, that a term has in common with any other.

    That other term is one of its two neighbours in sorted order. Sorted terms are cut into
    chunks, and the terms at a chunk's ends are copied to the chunks beside it.
    """
    place, size = F.col("place"), F.lit(terms_per_chunk)
    chunks = F.array_distinct(F.transform(F.array(place, place - 1, place + 1), lambda p: F.floor(p / size)))
    in_chunk = Window.partitionBy("chunk").orderBy("place")
    return (with_position(counts, [F.asc("term")], "place")
            .withColumn("chunk", F.explode(chunks))
            .withColumns({"before": F.lag("term").over(in_chunk), "after": F.lead("term").over(in_chunk)})
            .where(F.col("chunk") == F.floor(place / size))
            .select("term", "n", F.greatest(_shared_length(F.col("term"), F.col("before")),
                                            _shared_length(F.col("term"), F.col("after"))).alias("shared")))


def completions(counts: DataFrame, k: int = 10, terms_per_chunk: int = TERMS_PER_CHUNK) -> DataFrame:
    """``(typed, rank, term, n)``: the ``k`` most frequent terms that begin with ``typed``, ties by term.

    ``counts`` is ``(term, n)`` with distinct, non-empty terms. Every first code point is listed, and
    so is every text that is one code point longer than a start shared by two terms: once a single
    term is left, typing on changes nothing. A term is therefore only expanded to one code point
    beyond what it shares with its neighbours, however long it is.
    """
    listed = F.least(F.char_length("term"), F.col("shared") + 1).cast("int")
    typed = (_with_shared_prefix(counts, terms_per_chunk)
             .select("term", "n", F.explode(F.sequence(F.lit(1), listed)).alias("length"))
             .select(F.substring("term", F.lit(1), F.col("length")).alias("typed"), "term", "n"))
    return top_k_per_group(typed, ["typed"], by_count(), k).select("typed", "rank", "term", "n")


def term_autocomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For whatever has been typed so far, the ten most frequent terms that begin with it."""
    return completions(normalized_counts(read_table(spark, tables_dir, "term_lines")))


# ------------------------------------------------------------ related words

def _words_by_company(words: DataFrame, k: int) -> DataFrame:
    """One row per word with its lines and the words that stand in exactly the same lines.

    ``(word, n_word, n_rows, leader, twins)``: ``leader`` is the smallest of those words and ``twins``
    the ``k + 1`` smallest. Sets of lines are compared by their number and a 128-bit checksum.
    """
    lines = ["n_word", "n_rows", "_low", "_high"]
    per_word = words.groupBy("word").agg(
        F.sum("n").alias("n_word"), F.count(F.lit(1)).alias("n_rows"),
        F.bit_xor(F.xxhash64("line")).alias("_low"), F.bit_xor(F.xxhash64("line", F.lit(1))).alias("_high")).checkpoint()
    twins = (top_k_per_group(per_word, lines, [F.asc("word")], k + 1)
             .groupBy(*lines).agg(F.sort_array(F.collect_list("word")).alias("twins")))
    return per_word.join(twins, lines).select("word", "n_word", "n_rows", F.element_at("twins", 1).alias("leader"), "twins")


def related_words(counts: DataFrame, k: int = 10, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``(word, rank, related, n_both, overlap)``: the ``k`` words that most typically share a line with each word.

    ``counts`` is ``(term, n)``: distinct lines of words separated by spaces, and how often each
    occurs. ``overlap`` is the lines with both words over the lines with either; ties go to the
    smaller word. Words without company have no row.

    A long pasted text can bring thousands of words that occur nowhere else, and all their pairs.
    Words with exactly the same lines are therefore paired once, by their leader: they
    overlap others alike, and one another fully. The words of a line that still has many leaders
    are paired block by block in several tasks.
    """
    words = (counts.select(F.md5("term").alias("line"), "n", F.explode(F.array_distinct(F.split("term", " "))).alias("word"))
             .where(F.col("word") != "").checkpoint())
    known = _words_by_company(words, k).checkpoint()

    leaders = known.where(F.col("word") == F.col("leader")).select("word", "n_word", "n_rows")
    led = join_in_blocks(words, leaders.select("word", "n_word"),
                         leaders.select("word", F.col("n_rows").alias("_left"), F.lit(1).alias("_right")),
                         "word", rows_per_block).checkpoint()
    sizes = led.groupBy("line").agg(F.count(F.lit(1)).alias("_left")).withColumn("_right", F.col("_left"))
    pairs = (join_in_blocks(led, led.select("line", F.col("word").alias("other"), F.col("n_word").alias("n_other")),
                            sizes, "line", rows_per_block)
             .where(F.col("word") < F.col("other"))
             .groupBy("word", "other").agg(F.sum("n").alias("n_both"), F.first("n_word").alias("n_word"),
                                           F.first("n_other").alias("n_other")))
    either = F.col("n_word") + F.col("n_other") - F.col("n_both")
    # Doubles can't tell all fractions of large counts apart; 19 decimal places order them.
    measured = pairs.select("word", "other", "n_both", (F.col("n_both") / either).alias("overlap"),
                            (F.col("n_both").cast("decimal(19,0)") / either.cast("decimal(19,0)")).alias("exact"))
    both_ways = measured.select("n_both", "overlap", "exact", F.inline(F.array(
        F.struct(F.col("word").alias("leader"), F.col("other")), F.struct(F.col("other").alias("leader"), F.col("word").alias("other")))))

    # The k best leaders hold the k best words: each is the smallest of the words it stands for.
    best = top_k_per_group(both_ways, ["leader"], [F.desc("exact"), F.asc("other")], k).drop("rank")
    followers = known.where(F.col("word") == F.col("leader")).select(F.col("word").alias("other"), "twins")
    others = (top_k_per_group(best.join(followers, "other").withColumn("related", F.explode("twins")),
                              ["leader"], [F.desc("exact"), F.asc("related")], k)
              .groupBy("leader").agg(F.sort_array(F.collect_list(F.struct("rank", "related", "n_both", "overlap"))).alias("others")))

    def entry(related: Column, n_both: Column, overlap: Column) -> Column:
        return F.struct(related.alias("related"), n_both.alias("n_both"), overlap.alias("overlap"))

    same_lines = F.transform(F.array_remove("twins", F.col("word")), lambda w: entry(w, F.col("n_word"), F.lit(1.0)))
    further = F.transform(F.coalesce("others", F.array()), lambda o: entry(o["related"], o["n_both"], o["overlap"]))
    return (known.join(others, "leader", "left")
            .select("word", F.posexplode(F.slice(F.concat(same_lines, further), 1, k)).alias("place", "found"))
            .select("word", (F.col("place") + 1).cast("int").alias("rank"), "found.*"))


def related_search_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word of the search log, the ten words to widen or refine a search with."""
    return related_words(normalized_counts(read_table(spark, tables_dir, "term_lines")))
