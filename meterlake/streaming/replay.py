"""Replay of a stored table through a streaming job to simulate incoming data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlake import storage
from meterlake.sinks.partitions import PARQUET_OPTIONS, side_by_side
from meterlake.streaming.runner import read_arrivals, read_landing, run
from meterlake.workspace import make_unique_path

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def replay(
    df: DataFrame, job: StreamingJob, num_batches: int = 3, *, as_paths: bool = False
) -> None:
    """Stream all of ``df`` through ``job``, restarting the query after the first batch.

    Rows are assigned to batches round-robin. The restarted job therefore gets late rows for every
    date and duplicates of rows it has already processed, which is the worst-case arrival order.
    With ``as_paths``, the job receives file paths instead of rows.
    """
    spark = df.sparkSession
    root = make_unique_path(spark, "replay")
    staging = storage.ScratchFolder(spark, root, "waiting-")
    landing = storage.ScratchFolder(spark, root, "landing-")
    batched_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() % num_batches
    )
    with side_by_side(spark):
        batched_df.write.mode("append").options(**PARQUET_OPTIONS).partitionBy(
            "delivery"
        ).parquet(staging.path)

    read_stream = read_arrivals if as_paths else partial(read_landing, schema=df.schema)
    batch_dirs = storage.list_visible_children(spark, staging.path)
    for run_dirs in filter(None, (batch_dirs[:1], batch_dirs[1:])):
        files_by_batch = [
            storage.list_visible_children(spark, storage.join(staging.path, name))
            for name in run_dirs
        ]
        for name in run_dirs:
            staging.hand_over(name, landing)
        stream = read_stream(
            spark, landing.path, files_per_batch=max(map(len, files_by_batch))
        )
        run(job(stream), storage.join(root, "checkpoint"))
