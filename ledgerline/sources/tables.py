"""Reading the Parquet tables a job works on.

A folder of tables holds one ``<name>.parquet`` file or directory per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one table; later selects and filters prune and push down."""
    return spark.read.parquet(table_path(tables_dir, name))
