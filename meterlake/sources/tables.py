"""Read Parquet tables whose files all share one declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake import schemas, storage

INPUT_TABLES = {
    "sensor_bronze": schemas.SENSOR_BRONZE_SCHEMA,
    "sensor_legacy": schemas.SENSOR_LEGACY_SCHEMA,
    "sensor_refetch": schemas.SENSOR_REFETCH_SCHEMA,
    "series_responses": schemas.SERIES_RESPONSES_SCHEMA,
    "price_responses": schemas.PRICE_RESPONSES_SCHEMA,
    "run_requests": schemas.RUN_REQUESTS_SCHEMA,
}

# The directory name that Spark reads as a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Metadata log of Spark's streaming file sink. Readers only see the files listed in it.
STREAM_LOG = "_spark_metadata"


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return storage.join(data_dir, f"{table_name}.parquet")


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def require_table(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError if the table is missing, so that it is not mistaken for an empty one."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")


def read_responses(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fetched_after: datetime | None = None,
) -> DataFrame:
    """Read raw responses, optionally filtered by ``fetched_after`` using Parquet predicate pushdown."""
    require_table(spark, path)
    responses_df = spark.read.schema(schema).parquet(path)
    return (
        responses_df
        if fetched_after is None
        else responses_df.where(F.col("fetched_at") > fetched_after)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid Python worker overhead."""
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table maintained by a job, or return an empty DataFrame if it does not exist yet."""
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).to(schemas.build_schema(schema))


def read_text_partitioned(
    spark: SparkSession, path: str, schema: StructType, column: str
) -> DataFrame:
    """Read a table partitioned by a string column, preserving partition values exactly as written.

    The explicit schema prevents ``007`` from being inferred as 7. Null keys are never written, so a
    key that reads as null is restored to the literal ``NULL_PARTITION`` string.
    """
    return read_table(spark, path, schema).fillna({column: NULL_PARTITION})


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    values: Iterable[object],
) -> DataFrame:
    """Read the given date or integer partitions without listing files in other partitions."""
    partition_names = {f"{column}={value}" for value in values}
    partition_paths = [
        storage.join(path, name)
        for name in storage.list_children(spark, path)
        if name in partition_names
    ]
    if not partition_paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*partition_paths).to(schemas.build_schema(schema))
