"""Overwrite date partitions of a table with concurrent writers and readers.

Swapping directories in place lets two commits interleave and deletes files that readers still need.
Instead, each run writes to its own ``run=<id>/date=<day>/`` and then commits with a single marker file,
which :mod:`meterlake.sources.versions` uses to resolve the current version. Existing partitions are
never locked, renamed or deleted, so this is also safe on object stores.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from meterlake import storage
from meterlake.sinks.partitions import (
    WriteDistribution,
    WriteReport,
    append_to_partitions,
    gathered,
)
from meterlake.sources.day_folders import stored_days
from meterlake.sources.versions import (
    RUN_PREFIX,
    load_current_manifest,
    get_published_marker_path,
)


def new_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"


def publish_days(
    rows: DataFrame,
    path: str,
    run_id: str | None = None,
    *,
    arrange: WriteDistribution = gathered,
) -> WriteReport:
    """Atomically replace the date partitions present in ``rows``.

    If runs write the same partition, the greater run ID takes precedence regardless of completion order.
    """
    spark = rows.sparkSession
    if stored_days(spark, path):
        raise ValueError(f"{path} holds plain day folders, which versions would hide")
    run = RUN_PREFIX + (run_id or new_run_id())
    run_path = storage.join(path, run)
    if storage.exists(spark, run_path):
        raise FileExistsError(
            f"{run_path} exists; every attempt needs a run id of its own"
        )
    report = append_to_partitions(rows, run_path, "date", arrange=arrange)
    storage.write_text(
        spark,
        get_published_marker_path(path, run),
        json.dumps(asdict(load_current_manifest(spark, path, run))),
    )
    return report
