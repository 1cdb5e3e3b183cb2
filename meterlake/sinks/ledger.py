"""Persistent ledger of the responses that a job has processed.

Responses can arrive days late, so fetch time cannot serve as a high-water mark. Jobs write the
ledger last: a run that fails earlier is retried in full, which is safe because writes are idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from meterlake import settings, storage
from meterlake.operators.lookup import estimate_size_bytes
from meterlake.schemas import DATE, TIMESTAMP, INT, LONG, build_schema
from meterlake.sources.day_folders import conform_to_schema
from meterlake.sources.tables import read_table
from meterlake.workspace import materialize_with_metrics

# ``run`` increments on each run that finds new responses. ``days`` is for jobs that overwrite date partitions.
LEDGER_ENTRY_SCHEMA = build_schema(
    response_id=LONG, fetched_at=TIMESTAMP, days=ArrayType(DATE), run=INT
)


@dataclass(frozen=True)
class Ledger:
    """Ledger of processed responses for one job and target table, stored at ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def inside(cls, spark: SparkSession, table_path: str) -> Ledger:
        """Return the table's ledger, stored in a subdirectory hidden from the table's readers."""
        return cls(spark, storage.join(table_path, "_processed/responses"))

    def entries(self) -> DataFrame:
        """Return one row per processed response."""
        return read_table(self.spark, self.path, LEDGER_ENTRY_SCHEMA)

    def unprocessed(self, responses: DataFrame) -> DataFrame:
        """Return the responses not in the ledger, without reading bodies fetched before the oldest one.

        If the pending IDs fit under the broadcast threshold, response bodies are not shuffled.
        """
        pending = responses.select("response_id", "fetched_at").join(
            self.entries(), "response_id", "left_anti"
        )
        pending, metrics = materialize_with_metrics(
            pending,
            oldest=F.min(F.unix_micros("fetched_at")),
            size=estimate_size_bytes(pending.schema),
        )
        if metrics["size"] <= settings.broadcast_bytes(self.spark):
            pending = F.broadcast(pending)
        recent = responses.where(
            F.col("fetched_at")
            >= F.timestamp_micros(F.lit(metrics["oldest"]).cast(LONG))
        )
        return recent.join(pending, "response_id", "left_semi")

    def record(self, responses: DataFrame) -> None:
        """Append the responses, if any, to the ledger under the next run number."""
        if not responses.isEmpty():
            next_run = (self.entries().agg(F.max("run")).first()[0] or 0) + 1
            new_entries = conform_to_schema(
                responses.withColumn("run", F.lit(next_run)), LEDGER_ENTRY_SCHEMA
            )
            new_entries.hint("rebalance").write.mode("append").parquet(self.path)
