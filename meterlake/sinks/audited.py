"""Write-audit-publish: validate staged rows before overwriting the target partitions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame

from meterlake import storage
from meterlake.sinks.partitions import (
    STAGING_PREFIX,
    WriteReport,
    append_to_partitions,
    has_partition_key,
    overwrite_partitions,
    report_leftover_staging,
)
from meterlake.sources.tables import read_table

# Validates the staged rows and raises on failure.
Audit = Callable[[DataFrame], None]


class AuditedWriter:
    """Overwrites a table's partitions only after the staged batch has passed an audit.

    A failed write leaves the table unchanged and keeps its staging directory for inspection.
    The directory is removed on the next successful write, or when the ``with`` block exits.
    """

    def __init__(self, path: str, column: str) -> None:
        self._path = path
        self._column = column
        self._staged: list[storage.ScratchFolder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._remove_staged()

    def replace(self, rows: DataFrame, audit: Audit | None = None) -> WriteReport:
        """Stage ``rows``, run ``audit`` on the staged data, then publish that same data."""
        spark = rows.sparkSession
        if rows.where(has_partition_key(rows, self._column)).isEmpty():
            return WriteReport(dropped_rows=rows.count())

        staging_dir = storage.ScratchFolder(spark, self._path, STAGING_PREFIX)
        self._staged.append(staging_dir)
        batch_path = storage.join(staging_dir.path, "batch")
        report = append_to_partitions(rows, batch_path, self._column)
        staged = read_table(spark, batch_path, rows.schema)
        if audit is not None:
            audit(staged)
        overwrite_partitions(staged, self._path, self._column)

        self._remove_staged()
        return report_leftover_staging(report, spark, self._path)

    def _remove_staged(self) -> None:
        while self._staged:
            self._staged.pop().remove()
