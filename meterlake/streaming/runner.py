"""Helpers for reading a landing directory as a stream and running streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int
) -> DataStreamReader:
    """Create a reader with bounded micro-batches that picks up every new file, regardless of its age.

    By default, Spark skips files modified more than a week before the newest one.
    """
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def read_landing(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    return (
        create_file_stream_reader(spark, schema, files_per_batch)
        .parquet(path)
        .select(*schema.names)
    )


def read_arrivals(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``path`` of each new file in a directory, for jobs that must inspect footers first."""
    binary_file_schema = StructType.fromDDL(
        "path string, modificationTime timestamp, length long, content binary"
    )
    reader = create_file_stream_reader(
        spark, binary_file_schema, files_per_batch
    ).format("binaryFile")
    return reader.option("recursiveFileLookup", True).load(path).select("path")


def run(
    writer: DataStreamWriter, checkpoint_path: str, interval_seconds: int | None = None
) -> None:
    """Run a job from its checkpoint, stopping once it has caught up unless given a trigger interval."""
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    writer.option("checkpointLocation", checkpoint_path).start().awaitTermination()
