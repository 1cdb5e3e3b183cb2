"""Read a versioned table, where each run's output is stored under ``run=<id>/date=<day>/``.

A run is published once its marker file exists, and each date partition is read from the latest
published run that contains it. The marker stores a manifest of all runs up to and including its own,
so readers only need to inspect a few runs regardless of the length of the history.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake import storage
from meterlake.periods import ALL_DAYS, Days
from meterlake.schemas import build_schema
from meterlake.sources.day_folders import day_folder, find_day_folders, stored_days
from meterlake.sources.tables import create_empty_df

RUN_PREFIX = "run="
PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Manifest:
    """The date-to-run mapping and unpublished runs for the set of runs identified by ``digest``."""

    days: dict[str, str]
    pending: list[str]
    digest: str


def has_versioned_runs(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` contains any run directories, published or not."""
    return bool(storage.list_children(spark, path, RUN_PREFIX))


def get_published_marker_path(path: str, run: str) -> str:
    """Return the path of the commit marker for the run directory named ``run``."""
    return storage.join(path, f"{run}/{PUBLISHED_MARKER}")


def load_current_manifest(
    spark: SparkSession, path: str, publishing_run: str | None = None
) -> Manifest:
    """Build the manifest for all runs, or for runs up to ``publishing_run``, which is treated as published."""
    runs = [
        run
        for run in storage.list_children(spark, path, RUN_PREFIX)
        if publishing_run is None or run <= publishing_run
    ]
    run_by_day, unresolved_runs = _load_latest_valid_manifest(spark, path, runs)
    pending_runs = []
    for run in unresolved_runs:
        if run != publishing_run and not storage.exists(
            spark, get_published_marker_path(path, run)
        ):
            pending_runs.append(run)
            continue
        for day in map(str, stored_days(spark, storage.join(path, run))):
            run_by_day[day] = max(run, run_by_day.get(day, run))
    return Manifest(run_by_day, pending_runs, _hash_runs(runs))


def get_current_partition_paths(
    spark: SparkSession, path: str, days: Days = ALL_DAYS
) -> dict[date, str]:
    """Map each published date in ``days`` to its current partition path."""
    run_by_day = {
        date.fromisoformat(day): run
        for day, run in load_current_manifest(spark, path).days.items()
    }
    return {
        day: day_folder(storage.join(path, run), day)
        for day, run in run_by_day.items()
        if day in days
    }


def list_superseded_partition_paths(spark: SparkSession, path: str) -> list[str]:
    """List partition paths that new readers no longer use, so a storage retention policy can expire them."""
    runs = [
        run
        for run in storage.list_children(spark, path, RUN_PREFIX)
        if storage.exists(spark, get_published_marker_path(path, run))
    ]
    published_paths = {
        directory
        for run in runs
        for directory in find_day_folders(spark, storage.join(path, run)).values()
    }
    return sorted(
        published_paths.difference(get_current_partition_paths(spark, path).values())
    )


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current snapshot of the table. Later writes do not affect the returned DataFrame."""
    partition_paths = get_current_partition_paths(spark, path)
    if not partition_paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*partition_paths.values()).to(build_schema(schema))


def _load_latest_valid_manifest(
    spark: SparkSession, path: str, runs: list[str]
) -> tuple[dict[str, str], list[str]]:
    """Return the latest valid manifest's date-to-run mapping and the runs that still need to be checked.

    A manifest is stale if a run with an earlier ID appeared after it was built.
    """
    for run_count in range(len(runs), 0, -1):
        if manifest_json := storage.read_text(
            spark, get_published_marker_path(path, runs[run_count - 1])
        ):
            manifest = Manifest(**json.loads(manifest_json))
            if manifest.digest == _hash_runs(runs[:run_count]):
                return manifest.days, manifest.pending + runs[run_count:]
    return {}, runs


def _hash_runs(runs: Sequence[str]) -> str:
    return hashlib.sha256("/".join(runs).encode()).hexdigest()
