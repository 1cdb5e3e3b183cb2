"""Price jobs: load landed responses into a typed bronze table and a daily silver table."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.latest import latest_per_key_with_ties, latest_per_key
from meterlake.schemas import (
    ALL_PAIRS_SILVER_SCHEMA,
    PRICE_BRONZE_SCHEMA,
    PRICE_RESPONSES_SCHEMA,
    PRICE_SILVER_SCHEMA,
)
from meterlake.sinks.ledger import Ledger
from meterlake.sinks.merge import merge_into
from meterlake.sinks.partitions import WriteReport, dealt_out, replace_partitions
from meterlake.sinks.quarantine import body_if_rejected, handle_rejected_responses
from meterlake.sources.price_responses import (
    BAR_ORDER,
    PAIR_KEY,
    REJECTED_STATUSES,
    RESPONSE_ORDER,
    get_latest_bars,
    get_dated_bars,
    filter_by_pair,
    parse_price_responses,
)
from meterlake.sources.tables import read_responses
from meterlake.workspace import cached, materialize_with_metrics

# Maps a bar's close, high and low columns to their silver column names.
_SILVER_NAMES = {"close": "precio_cierre", "high": "maximo", "low": "minimo"}


@dataclass(frozen=True)
class PriceReport:
    """Result of a price run: rejected response counts by status and a write report per layer."""

    rejected: dict[str, int]
    bronze: WriteReport = WriteReport()
    silver: WriteReport = WriteReport()


def build_bronze_bars(bars: DataFrame) -> DataFrame:
    """Return a single pair's bars, keeping only those from the latest response for each date.

    Equivalent to processing the responses in order, with each one overwriting the dates it covers.
    """
    return latest_per_key_with_ties(bars, ["fecha"], RESPONSE_ORDER)


def build_daily_silver(bronze: DataFrame) -> DataFrame:
    """Build one row per date from its latest bar, breaking ties by highest array position."""
    closing_bars = latest_per_key(bronze, ["fecha"], BAR_ORDER)
    renamed_df = closing_bars.withColumnsRenamed(
        _SILVER_NAMES | {"volumefrom": "volumen_btc"}
    )
    return renamed_df.select(*PRICE_SILVER_SCHEMA.names)


def run_daily_prices(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    silver_path: str | None,
    *,
    coin: str = "BTC",
    currency: str = "USD",
    resume: bool = False,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> PriceReport:
    """Overwrite the bronze and silver date partitions covered by one pair's landed responses.

    Only bronze is written if ``silver_path`` is None, and neither layer is written if there are no bars.
    With ``resume``, the run is incremental: it skips responses recorded by earlier incremental runs,
    and a late-arriving response overwrites only the dates not covered by a newer fetch.
    """
    responses = filter_by_pair(
        read_responses(spark, source_path, PRICE_RESPONSES_SCHEMA), coin, currency
    )
    ledger = Ledger.inside(spark, bronze_path)
    pending_df = ledger.unprocessed(responses) if resume else responses
    with _parse_and_validate(pending_df, quarantine_path, strict) as (
        parsed_df,
        rejected_counts,
    ):
        bars = build_bronze_bars(get_dated_bars(parsed_df))
        if not resume:
            return PriceReport(
                rejected_counts, *_write_layers(bars, bronze_path, silver_path)
            )
        write_reports = _write_layers(
            _drop_superseded_bars(bars, ledger.entries()), bronze_path, silver_path
        )
        days_by_response = (
            get_dated_bars(parsed_df)
            .groupBy("response_id")
            .agg(F.collect_set("fecha").alias("days"))
        )
        ledger.record(parsed_df.join(days_by_response, "response_id", "left"))
    return PriceReport(rejected_counts, *write_reports)


def _drop_superseded_bars(bars: DataFrame, ledger_df: DataFrame) -> DataFrame:
    order_key = F.struct(*RESPONSE_ORDER)
    latest_df = (
        ledger_df.withColumn("fecha", F.explode("days"))
        .groupBy("fecha")
        .agg(F.max(order_key).alias("newest"))
    )
    return bars.join(latest_df, "fecha", "left").where(
        ~(F.col("newest") > order_key).eqNullSafe(True)
    )


def _write_layers(
    bars: DataFrame, bronze_path: str, silver_path: str | None
) -> list[WriteReport]:
    """Materialize the bars once, then write bronze and silver concurrently."""
    bars, metrics = materialize_with_metrics(bars, size=F.count("*"))
    if not metrics["size"]:
        return []
    tables = {bronze_path: bars.select(*PRICE_BRONZE_SCHEMA.names)}
    if silver_path:
        tables[silver_path] = build_daily_silver(bars)
    write = partial(
        replace_partitions, column="fecha", arrange=dealt_out, check_empty=False
    )
    with ThreadPoolExecutor(len(tables)) as pool:
        return list(pool.map(write, tables.values(), tables))


def run_all_pairs_prices(
    spark: SparkSession,
    source_path: str,
    silver_path: str,
    *,
    resume: bool = False,
    **options,
) -> PriceReport:
    """Run :func:`merge_all_pairs_silver` on all landed responses, or only unprocessed ones with ``resume``."""
    responses = read_responses(spark, source_path, PRICE_RESPONSES_SCHEMA)
    ledger = Ledger.inside(spark, silver_path)
    pending_df = ledger.unprocessed(responses) if resume else responses
    report = merge_all_pairs_silver(pending_df, silver_path, **options)
    if resume:
        ledger.record(pending_df)
    return report


def merge_all_pairs_silver(
    responses: DataFrame,
    silver_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> PriceReport:
    """Upsert a batch of responses into the silver table shared by all pairs.

    Each row tracks its source response, so the merge is idempotent and handles out-of-order batches:
    an older fetch never overwrites a newer one.
    """

    def merge_latest(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
        return latest_per_key(
            existing_df.unionByName(batch), [*PAIR_KEY, "fecha"], RESPONSE_ORDER
        )

    with _parse_and_validate(responses, quarantine_path, strict) as (
        parsed_df,
        rejected_counts,
    ):
        renamed_df = get_latest_bars(parsed_df).withColumnsRenamed(
            _SILVER_NAMES | {"volumefrom": "volumen"}
        )
        daily_prices = renamed_df.select(*ALL_PAIRS_SILVER_SCHEMA.names)
        silver_report = merge_into(
            daily_prices, silver_path, "fecha", merge_latest, arrange=dealt_out
        )
    return PriceReport(rejected_counts, silver=silver_report)


@contextmanager
def _parse_and_validate(
    responses: DataFrame, quarantine_path: str | None, strict: bool
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Parse and validate responses, caching the result for both the quarantine write and bar extraction."""
    body = body_if_rejected(REJECTED_STATUSES)
    parsed_df = parse_price_responses(responses).withColumn("body", body)
    with cached(parsed_df):
        rejected_counts = handle_rejected_responses(
            parsed_df.drop("bars"), REJECTED_STATUSES, quarantine_path, strict
        )
        yield parsed_df, rejected_counts
