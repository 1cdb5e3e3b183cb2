"""Helpers for reading corpus tables and sizing their partitions."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake import storage
from meterlake.sources.tables import input_path

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def repartition_small_input(docs_df: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` if the input is a few small files whose scan would leave most cores idle."""
    spark = docs_df.sparkSession
    files = docs_df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    file_sizes = (storage.byte_count(spark, unquote(file)) for file in files)
    if 0 < len(files) < parallelism / 2 and all(
        size < _ROW_GROUP_BYTES for size in file_sizes
    ):
        return docs_df.repartition(parallelism, "doc_id")
    return docs_df


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def estimate_partition_count(df: DataFrame, column: str, partition_bytes: int) -> int:
    """Return the number of ``partition_bytes``-sized partitions a column needs, at least one per core."""
    return max(
        -(-total_bytes(df, column) // partition_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )
