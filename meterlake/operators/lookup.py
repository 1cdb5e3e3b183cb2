"""Lookup joins that broadcast a table only when its measured size is small enough."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from meterlake import settings
from meterlake.functions.names import column_named
from meterlake.workspace import materialize_with_metrics

_SALT_BUCKETS = 4096

# Spark's row format uses a fixed-size slot per field, followed by string and nested data.
_FIELD_BYTES = 8
_VARIABLE_WIDTH_TYPES = (StringType, ArrayType, MapType, StructType)


def estimate_size_bytes(schema: StructType) -> Column:
    """Build an aggregate that estimates the in-memory size of the columns in ``schema``."""
    variable_width_sizes = (
        F.coalesce(F.octet_length(column_named(field.name).cast("string")), F.lit(0))
        for field in schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    return F.coalesce(
        F.sum(sum(variable_width_sizes, F.lit(_FIELD_BYTES * len(schema)))), F.lit(0)
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key and an upper bound on its size. Null keys never match."""

    rows: DataFrame
    keys: tuple[str, ...]
    max_bytes: int

    @classmethod
    def of(cls, lookup_df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Materialize the lookup table and measure its size in one pass."""
        materialized_df, metrics = materialize_with_metrics(
            lookup_df, size=estimate_size_bytes(lookup_df.schema)
        )
        return cls(materialized_df, tuple(keys), metrics["size"])

    @property
    def is_empty(self) -> bool:
        """Whether the table had no rows when it was materialized."""
        return self.max_bytes == 0

    def where(self, condition: Column) -> Lookup:
        """Return a lookup filtered by ``condition``, with the same size bound."""
        return replace(self, rows=self.rows.where(condition))

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``df`` without shuffling all rows of a key to one task.

        A small table is broadcast. Otherwise ``df`` is salted, and each lookup row is replicated
        once per salt value that occurs for its key.
        """
        keys = list(self.keys)
        if self.max_bytes <= settings.broadcast_bytes(df.sparkSession):
            return df.join(F.broadcast(self.rows), keys, how)
        salted_df = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        )
        salted_lookup_df = (
            salted_df.select(*keys, "_salt").distinct().join(self.rows, keys)
        )
        return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def attach(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a table with one row per key to ``df`` through a single-use :class:`Lookup`."""
    return Lookup.of(lookup_df, keys).attach(df, how)
