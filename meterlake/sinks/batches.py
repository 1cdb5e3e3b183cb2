"""Adding a stream's batches to plain day folders, each exactly once.

Spark's file sink keeps a log that hides from readers whatever a batch job writes beside it. Here a
batch is written in full to a hidden folder, and its files then move into their days. A repeat of
the batch finds the finished folder and moves only what is left in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake import storage
from meterlake.sinks.partitions import append_to_partitions, require_plain_table

_BATCHES_DIR = "_batches"
_WRITTEN_MARKER = "_WRITTEN"


def append_batch(rows: DataFrame, path: str, batch_name: str) -> None:
    """Append rows to their date partitions, unless ``batch_name`` has already been appended."""
    spark = rows.sparkSession
    require_plain_table(spark, path)
    batch_dir = storage.join(path, f"{_BATCHES_DIR}/{batch_name}")
    attempts = (
        storage.join(batch_dir, name)
        for name in storage.list_children(spark, batch_dir)
    )
    staging_dir = next(
        (
            attempt
            for attempt in attempts
            if storage.exists(spark, storage.join(attempt, _WRITTEN_MARKER))
        ),
        None,
    )
    if staging_dir is None:
        staging_dir = storage.ScratchFolder(spark, batch_dir, "attempt-").path
        append_to_partitions(rows, staging_dir, "date")
        storage.touch(spark, storage.join(staging_dir, _WRITTEN_MARKER))
    for partition in storage.list_visible_children(spark, staging_dir):
        storage.move_data_files(
            spark, storage.join(staging_dir, partition), storage.join(path, partition)
        )
