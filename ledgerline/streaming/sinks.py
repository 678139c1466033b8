"""Per-micro-batch output folders and readers of the state they record."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources import attempts


def batch_folder(output: str, batch_id: int | str) -> str:
    return f"{output.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a fresh attempt folder of that batch.

    A batch replayed after a failure writes another attempt; readers take the
    newest complete attempt of each batch, so its rows count once.
    """
    df.write.parquet(attempts.fresh_attempt(batch_folder(output, batch_id)))


def complete_batch_paths(spark: SparkSession, output: str) -> list[str]:
    """The newest complete attempt of every batch written below ``output``."""
    paths = []
    for name in attempts.subfolders(spark, output, "batch="):
        done = attempts.latest_complete(spark, f"{output.rstrip('/')}/{name}")
        if done is not None:
            paths.append(done)
    return paths


def start(df: DataFrame, checkpoint: str, output_mode: str,
          handler: Callable[[DataFrame, int], None], available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a streaming query whose micro-batches go to ``handler(batch_df, batch_id)``.

    ``available_now`` processes everything present and stops; otherwise the
    query runs on a ``processing_time`` trigger until stopped.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All rows of the complete micro-batches so far, with their ``batch`` number."""
    paths = complete_batch_paths(spark, output)
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch int")
    rows = spark.read.schema(schema).parquet(*paths)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)/", 1).cast("int")
    return rows.withColumn("batch", batch)


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For update-mode outputs: the values written by the last batch that touched each key."""
    won = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return won.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def last_batch(rows: DataFrame) -> DataFrame:
    """For complete-mode outputs: the rows of the last batch written."""
    top = rows.agg(F.max("batch").alias("_b"))
    return rows.join(F.broadcast(top), rows["batch"] == top["_b"]).drop("_b", "batch")
