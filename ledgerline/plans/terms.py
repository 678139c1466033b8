"""Search-term counts and rankings over ``term_lines``.

A term is a whole log line with U+0000..U+0020 trimmed from both ends: no
word splitting, case folding or Unicode normalisation, and a line that trims
to nothing is the empty term. Null lines are skipped.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.keys import utc_day, utc_hour
from ledgerline.operators.aggregates import term_counts
from ledgerline.operators.ordering import top_k, top_k_per_group, with_position
from ledgerline.operators.sketches import approx_distinct, frequent_items
from ledgerline.plans.sql_text import trim_sql, utc_day_sql
from ledgerline.session import run_folder
from ledgerline.sources.parsers import term_of
from ledgerline.sources import attempts
from ledgerline.sources.sinks import stage_table, write_lines
from ledgerline.sources.tables import read_table



def by_count() -> list:
    """Most lines first, ties by term in UTF-8 byte order."""
    return [F.desc("n"), F.asc("term")]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "term_lines")


def terms(lines: DataFrame) -> DataFrame:
    """``[term]``: one row per non-null line."""
    return lines.where(F.col("value").isNotNull()).select(term_of("value").alias("term"))


def counts(lines: DataFrame) -> DataFrame:
    """``[term, n]``: lines per distinct term."""
    return term_counts(terms(lines))


def trimmed_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-null line's term and whether it is blank."""
    lines = _lines(spark, tables_dir).where(F.col("value").isNotNull())
    term = term_of("value")
    return lines.select("line_id", term.alias("term"), (term == "").alias("blank"))


def term_frequency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct term with its count and its rank by count (ties by term)."""
    ranked = with_position(counts(_lines(spark, tables_dir)), by_count(), "rank")
    return ranked.select("rank", "term", "n")


def top_10_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent terms; the cut may fall inside a tie."""
    return top_k(counts(_lines(spark, tables_dir)), by_count(), 10)


def bottom_10_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten least frequent terms, ties by term."""
    return top_k(counts(_lines(spark, tables_dir)), [F.asc("n"), F.asc("term")], 10)


def daily_top_5_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent non-empty terms of each UTC day of ``logged_at``."""
    lines = _lines(spark, tables_dir).where(
        F.col("value").isNotNull() & F.col("logged_at").isNotNull())
    per_day = (lines.select(utc_day("logged_at").alias("day"), term_of("value").alias("term"))
               .where(F.col("term") != "")
               .groupBy("day", "term").agg(F.count(F.lit(1)).alias("n")))
    return top_k_per_group(per_day, ["day"], by_count(), 5).select("day", "rank", "term", "n")


def daily_rising_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` non-empty terms of each UTC day that gained the most lines over the day before.

    A term without lines on the day before counts as 0 there; only terms that
    gained are ranked, ties by term. The day before is found in the term's own
    days, so a term's rows meet once however many lines it has.
    """
    lines = _lines(spark, tables_dir).where(F.col("value").isNotNull() & F.col("logged_at").isNotNull())
    per_day = (lines.select(utc_day("logged_at").alias("day"), term_of("value").alias("term"))
               .where(F.col("term") != "")
               .groupBy("day", "term").agg(F.count(F.lit(1)).alias("n")))
    earlier = Window.partitionBy("term").orderBy("day")
    follows = F.lag("day").over(earlier) == F.date_sub("day", 1)
    rising = (per_day.withColumn("n_before", F.when(follows, F.lag("n").over(earlier)).otherwise(0))
              .where(F.col("n") > F.col("n_before")))
    ranked = top_k_per_group(rising, ["day"], [F.desc(F.col("n") - F.col("n_before")), F.asc("term")], k)
    return ranked.select("day", "rank", "term", "n", "n_before")


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate of the number of distinct terms (HyperLogLog++)."""
    return approx_distinct(terms(_lines(spark, tables_dir)), "term", "distinct_terms")


def approx_frequent_terms(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Terms making up at least ``share`` of the non-null lines, with their counts."""
    return frequent_items(terms(_lines(spark, tables_dir)), "term", share)


# ------------------------------------------------------------ normalised terms

# Runs of U+0000..U+0020 inside a term, collapsed to one space.
_INNER_SPACE = "[\\x00-\\x20]+"
_ASCII_ONLY = "\\A[\\x00-\\x7f]*\\z"


@F.pandas_udf(StringType())
def _nfkc_lower(texts: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation, then the default lower-case mapping."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t).lower())


def normalized_counts(lines: DataFrame) -> DataFrame:
    """``[term, n]`` where term ignores case, Unicode form and spacing.

    Lines are first counted per trimmed, space-collapsed text in the JVM; only
    the distinct non-ASCII texts then go through Python for NFKC, and the
    counts are summed again per normal form.
    """
    collapsed = F.regexp_replace(term_of("value"), _INNER_SPACE, " ")
    per_text = (lines.where(F.col("value").isNotNull()).select(collapsed.alias("text"))
                .groupBy("text").agg(F.count(F.lit(1)).alias("n")))
    ascii_part = per_text.where(F.col("text").rlike(_ASCII_ONLY)).select(
        F.lower("text").alias("term"), "n")
    other = per_text.where(~F.col("text").rlike(_ASCII_ONLY)).select(
        _nfkc_lower("text").alias("term"), "n")
    return (ascii_part.unionByName(other).where(F.col("term") != "")
            .groupBy("term").agg(F.sum("n").alias("n")))


def top_10_terms_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent terms when case, Unicode form and spacing are ignored."""
    return top_k(normalized_counts(_lines(spark, tables_dir)), by_count(), 10)


def _edit_keys(term: Column) -> Column:
    """What a term shares with every term one typing error away, as ``(edit, key)`` structs.

    Terms that differ in one replaced character have that character's place and
    the texts before and after it in common (``edit`` 0). A term with one character
    more has the shorter term among its texts with one character removed
    (``edit`` 1 for the term itself, 2 for those texts). Texts go by two 64-bit hashes.
    """
    def hashed(text: Column) -> list[Column]:
        return [F.xxhash64(text), F.xxhash64(text, F.lit(1))]

    def around(place: Column) -> Column:
        before, after = F.substring(term, F.lit(1), place - 1), F.substring(term, place + 1, F.char_length(term))
        return F.array(
            F.struct(F.lit(0).alias("edit"), F.array(*hashed(before), *hashed(after), place.cast("long")).alias("key")),
            F.struct(F.lit(2).alias("edit"), F.array(*hashed(F.concat(before, after))).alias("key")))

    itself = F.array(F.struct(F.lit(1).alias("edit"), F.array(*hashed(term)).alias("key")))
    return F.concat(itself, F.flatten(F.transform(F.sequence(F.lit(1), F.char_length(term)), around)))


def spelling_suggestions(counts: DataFrame) -> DataFrame:
    """``(term, n, suggestion, suggestion_n)``: the most frequent term one typing error away.

    ``counts`` is ``(term, n)``. A typing error is one inserted, removed or replaced
    code point. Only terms with more lines are suggested, ties go to the smallest
    term. Terms are ranked once, so the best of all terms that share an edit is
    their smallest rank, and no pairs are built.
    """
    ranked = with_position(counts, by_count(), "place").checkpoint()
    keyed = ranked.select("place", F.inline(_edit_keys(F.col("term"))))
    sharing = Window.partitionBy("key")
    best = {edit: F.min(F.when(F.col("edit") == edit, F.col("place"))).over(sharing) for edit in range(3)}
    other = F.when(F.col("edit") == 0, best[0]).when(F.col("edit") == 1, best[2]).otherwise(best[1])
    nearest = (keyed.select("place", other.alias("better")).where(F.col("better") < F.col("place"))
               .groupBy("place").agg(F.min("better").alias("better")))
    suggested = ranked.select(F.col("place").alias("better"), F.col("term").alias("suggestion"), F.col("n").alias("suggestion_n"))
    return (ranked.join(nearest, "place").join(suggested, "better").where(F.col("suggestion_n") > F.col("n"))
            .select("term", "n", "suggestion", "suggestion_n"))


def term_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A "did you mean" table over normalised terms."""
    return spelling_suggestions(normalized_counts(_lines(spark, tables_dir)))


# ------------------------------------------------------------ lateness

# Line ids per chunk when computing the running maximum of logged_at.
LATENESS_CHUNK = 1_000_000


def late_arrivals(lines: DataFrame, behind_hours: int = 1, chunk: int = LATENESS_CHUNK,
                  earlier_high: Column | None = None) -> DataFrame:
    """Per UTC hour of ``logged_at``: rows, and rows that arrived more than
    ``behind_hours`` behind the latest ``logged_at`` of all earlier lines.

    "Earlier" is line_id order (arrival order). The running maximum is a
    chunked prefix scan: a window inside each chunk of ``chunk`` line ids,
    plus the maximum of all earlier chunks taken from a table of one row per
    chunk. No step needs the whole log in one task. ``earlier_high`` is the
    largest ``logged_at`` of lines before these ones (for a stream, of the
    earlier micro-batches).
    """
    rows = (lines.where(F.col("logged_at").isNotNull())
            .select("line_id", "logged_at", F.floor(F.col("line_id") / F.lit(chunk)).alias("_chunk")))
    before = Window.partitionBy("_chunk").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("_high", F.max("logged_at").over(before))
    per_chunk = rows.groupBy("_chunk").agg(F.max("logged_at").alias("_cmax"))
    carry = per_chunk.select("_chunk", F.max("_cmax").over(
        Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    high = F.greatest("_high", "_carry", earlier_high) if earlier_high is not None else F.greatest("_high", "_carry")
    late = F.col("logged_at") < high - F.make_interval(hours=F.lit(behind_hours))
    flagged = inner.join(carry, "_chunk", "left").select(
        utc_hour("logged_at").alias("window_start"), F.coalesce(late, F.lit(False)).alias("_late"))
    return flagged.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("_late"), 1)).alias("late_lines"))


def streaming_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of logging time, lines and lines arriving over an hour behind the stream's progress."""
    return late_arrivals(_lines(spark, tables_dir))


# ------------------------------------------------------------ two-stage job

def top_terms_job(spark: SparkSession, lines: DataFrame, work_dir: str, k: int = 10) -> DataFrame:
    """Count terms, keep the count table, and write the top ``k`` as ``term<TAB>n`` lines.

    Layout under ``work_dir``: ``counts`` (the full count table, Parquet),
    ``counts_tsv`` (the same as ``term<TAB>count`` lines) and ``top`` (the
    ranked lines), each written as attempt folders. The job can be stopped at
    any point and rerun with the same arguments: a completely written count
    table is reused, a partial one is written again beside it, and the final
    output is a fresh complete attempt that supersedes partial ones; nothing
    is appended twice and nothing is deleted.
    Returns the final ranked rows, read back from the committed count table.
    """
    counts_path, tsv_path, top_path = (f"{work_dir}/counts", f"{work_dir}/counts_tsv",
                                       f"{work_dir}/top")
    saved = stage_table(spark, counts(lines), counts_path)
    if attempts.latest_complete(spark, tsv_path) is None:
        write_lines(saved, ["term", "n"], attempts.fresh_attempt(tsv_path))
    ranked = top_k(saved, by_count(), k)
    write_lines(ranked.orderBy("rank"), ["term", "n"], attempts.fresh_attempt(top_path))
    return ranked


def top_10_terms_resume(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The resumable two-stage top-ten job over ``term_lines``, run in ``work_dir``
    (by default a fresh folder under the session's checkpoint folder)."""
    return top_terms_job(spark, _lines(spark, tables_dir), work_dir or run_folder(spark, "top-terms"), 10)



# ------------------------------------------------------------ DuckDB statements of the results

_TERM_COUNTS_CTE = f"""t AS (SELECT {trim_sql('value')} AS term FROM term_lines WHERE value IS NOT NULL),
c AS (SELECT term, count(*) AS n FROM t GROUP BY term)"""

TOP_10_TERMS_SQL = f"""WITH {_TERM_COUNTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
FROM c ORDER BY n DESC, term LIMIT 10"""

BOTTOM_10_TERMS_SQL = f"""WITH {_TERM_COUNTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n, term) AS INTEGER) AS rank, term, n
FROM c ORDER BY n, term LIMIT 10"""

TERM_FREQUENCY_TABLE_SQL = f"""WITH {_TERM_COUNTS_CTE}
SELECT row_number() OVER (ORDER BY n DESC, term) AS rank, term, n FROM c"""

TRIMMED_TERMS_SQL = f"""SELECT line_id, {trim_sql('value')} AS term, {trim_sql('value')} = '' AS blank
FROM term_lines WHERE value IS NOT NULL"""

DAILY_TOP_5_TERMS_SQL = f"""WITH t AS (
  SELECT {utc_day_sql('logged_at')} AS day, {trim_sql('value')} AS term
  FROM term_lines WHERE value IS NOT NULL AND logged_at IS NOT NULL),
c AS (SELECT day, term, count(*) AS n FROM t WHERE term <> '' GROUP BY day, term),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, term) AS rn FROM c)
SELECT day, CAST(rn AS INTEGER) AS rank, term, n FROM r WHERE rn <= 5"""

DAILY_RISING_TERMS_SQL = f"""WITH t AS (
  SELECT {utc_day_sql('logged_at')} AS day, {trim_sql('value')} AS term
  FROM term_lines WHERE value IS NOT NULL AND logged_at IS NOT NULL),
c AS (SELECT day, term, count(*) AS n FROM t WHERE term <> '' GROUP BY day, term),
b AS (SELECT c.day, c.term, c.n, coalesce(p.n, 0) AS n_before
      FROM c LEFT JOIN c AS p ON p.term = c.term AND p.day = c.day - 1),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n - n_before DESC, term) AS rn FROM b WHERE n > n_before)
SELECT day, CAST(rn AS INTEGER) AS rank, term, n, n_before FROM r WHERE rn <= 10"""

STREAMING_LATE_ARRIVALS_SQL = """WITH r AS (
  SELECT logged_at, max(logged_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM term_lines WHERE logged_at IS NOT NULL)
SELECT make_timestamp(CAST(floor(epoch_us(logged_at) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
       count(*) AS lines, count(*) FILTER (WHERE logged_at < high - INTERVAL 1 HOUR) AS late_lines
FROM r GROUP BY 1"""

STREAMING_TERM_COUNTS_SQL = f"""WITH {_TERM_COUNTS_CTE} SELECT term, n FROM c"""

STREAMING_HOURLY_TERM_COUNTS_SQL = f"""WITH t AS (
  SELECT make_timestamp(CAST(floor(epoch_us(logged_at) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
         {trim_sql('value')} AS term
  FROM term_lines WHERE value IS NOT NULL AND logged_at IS NOT NULL)
SELECT window_start, term, count(*) AS n FROM t WHERE term <> '' GROUP BY window_start, term"""
