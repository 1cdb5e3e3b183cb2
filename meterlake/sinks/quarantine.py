"""Rejected input handling: quarantine the records, or fail the job in strict mode."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.errors import RejectedInputError
from meterlake.sources.tables import read_table

logger = logging.getLogger(__name__)


def raise_if_rejected(rejected_df: DataFrame, description: str) -> None:
    """Raise :class:`RejectedInputError` with a sample row if ``rejected_df`` is not empty."""
    sample_row = rejected_df.first()
    if sample_row is not None:
        raise RejectedInputError(f"Found {description}, such as {sample_row.asDict()}")


def quarantine(rejected_df: DataFrame, path: str, key_columns: Sequence[str]) -> None:
    """Append rows whose keys are not yet in the quarantine table, preserving existing rows."""
    existing_df = read_table(rejected_df.sparkSession, path, rejected_df.schema)
    new_df = rejected_df.join(existing_df, list(key_columns), "left_anti")
    new_df.hint("rebalance").write.mode("append").parquet(path)


def body_if_rejected(rejected_statuses: Sequence[str]) -> Column:
    """Return ``body`` for rejected responses and null otherwise, to keep validation results small."""
    return F.when(F.col("status").isin(*rejected_statuses), F.col("body")).alias("body")


def handle_rejected_responses(
    status_df: DataFrame,
    rejected_statuses: Sequence[str],
    path: str | None,
    strict: bool,
    counts: Mapping | None = None,
) -> dict[str, int]:
    """Handle responses whose ``status`` is in ``rejected_statuses`` and return their counts by status.

    In strict mode, any rejected response raises an error. Otherwise they are quarantined at ``path``, if set.
    ``status_df`` is read twice, so it should be cached or materialized. Pass precomputed
    ``counts`` for all statuses to skip the first read.
    """
    rejected_df = status_df.where(F.col("status").isin(*rejected_statuses))
    if counts is None:
        counts = dict(rejected_df.groupBy("status").count().collect())
    counts = {
        status: counts[status]
        for status in sorted(rejected_statuses)
        if counts.get(status)
    }
    if not counts:
        return counts
    if strict:
        raise_if_rejected(
            rejected_df.select("response_id", "status"), f"unusable responses {counts}"
        )
    logger.info("Setting aside unusable responses: %s", counts)
    if path:
        quarantine(rejected_df, path, ["response_id"])
    return counts
