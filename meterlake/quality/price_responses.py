"""Data quality checks for price API responses and their daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numbers import finite_or_null, is_finite
from meterlake.functions.times import utc_day
from meterlake.operators.latest import latest_per_key
from meterlake.operators.timeline import summarize_steps
from meterlake.sinks.quarantine import body_if_rejected, handle_rejected_responses
from meterlake.sources.price_responses import (
    AMOUNT_COLUMNS,
    BAR_ORDER,
    PAIR_KEY,
    REJECTED_STATUSES,
    RESPONSE_ORDER,
    get_latest_bars,
)
from meterlake.workspace import materialize


def audit_responses(
    parsed_df: DataFrame, quarantine_path: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Return the status, error message and bar count of each response.

    Responses that would fail a run are quarantined with their bodies. If ``strict``, raise instead.
    """
    bar_count = F.coalesce(F.array_size("bars"), F.lit(0)).cast("bigint")
    columns = {"body": body_if_rejected(REJECTED_STATUSES), "bar_count": bar_count}
    audit_df = materialize(parsed_df.withColumns(columns).drop("bars"))
    handle_rejected_responses(
        audit_df.drop("bar_count"), REJECTED_STATUSES, quarantine_path, strict
    )
    return audit_df.select("response_id", "status", "message", "bar_count")


def bar_problems(current: DataFrame, max_open_jump: float = 0.01) -> DataFrame:
    """Check current bars for missing or implausible values, returning one row per bar and failed check.

    A bar is flagged as ``open_jump`` if the relative difference between its open and the previous
    day's close exceeds ``max_open_jump``.
    """
    amounts = [F.col(name) for name in AMOUNT_COLUMNS]
    close, high, low, open_price = map(F.col, ("close", "high", "low", "open"))
    prev_day_window = (
        Window.partitionBy(*PAIR_KEY).orderBy(F.unix_date("fecha")).rangeBetween(-1, -1)
    )
    prev_close = F.col("last_close")
    checks = {
        "missing_amount": F.array_size(F.array_compact(F.array(*amounts)))
        < len(amounts),
        "negative_amount": F.least(*amounts) < 0,
        "zero_close": close == 0,
        "bad_range": (high < F.greatest(low, open_price, close))
        | (low > F.least(open_price, close)),
        "open_jump": (prev_close > 0)
        & (F.abs(open_price - prev_close) > max_open_jump * prev_close),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        current.withColumns(
            {name: finite_or_null(F.col(name)) for name in AMOUNT_COLUMNS}
        )
        .withColumn("last_close", F.max(close).over(prev_day_window))
        .select(
            *PAIR_KEY, "fecha", F.explode(failed_checks).alias("problem"), "response_id"
        )
    )


def close_revisions(bars: DataFrame) -> DataFrame:
    """Summarize revisions to each pair's daily close across fetches, including when it last changed."""
    keys = [*PAIR_KEY, "fecha"]
    deduplicated_df = latest_per_key(bars, ["response_id", "fecha"], BAR_ORDER)
    is_changed = F.col("close") != F.col("previous_value")
    slice_stats_df = summarize_steps(
        deduplicated_df.where(is_finite(F.col("close"))),
        keys,
        RESPONSE_ORDER,
        "close",
        changes=F.count_if(is_changed),
        changed_at=F.max(F.when(is_changed, F.col("fetched_at"))),
    )
    is_boundary_change = F.col("first_value") != F.col("previous_value")
    changed_at = F.coalesce("changed_at", F.when(is_boundary_change, F.col("first_at")))
    return slice_stats_df.groupBy(*keys).agg(
        F.sum("row_count").alias("version_count"),
        (F.sum("changes") + F.count_if(is_boundary_change)).alias("change_count"),
        F.min_by("first_value", "first_at").alias("first_close"),
        F.max_by("last_value", "last_at").alias("last_close"),
        F.coalesce(F.max(changed_at), F.min("first_at")).alias("settled_at"),
    )


def refetch_plan(parsed_df: DataFrame) -> DataFrame:
    """Return the date ranges with no final close, within the span of each pair's bars and fetch attempts.

    A bar is final if it was fetched after its day had ended and has a positive, finite close, or a
    close of zero before the coin's listing. ``unusable_days`` counts the days in a range that have
    a non-final bar; the remaining days have no bar.
    """
    bar_date = F.col("fecha")
    close = F.col("close")
    is_final = F.col("is_final")
    pair_window = Window.partitionBy(*PAIR_KEY)
    has_valid_close = is_finite(close) & (close > 0)
    is_unlisted = (close == 0) & (
        F.count_if(has_valid_close).over(pair_window.orderBy(bar_date)) == 0
    )
    final_expr = (has_valid_close | is_unlisted) & (utc_day("fetched_at") > bar_date)
    bars_df = get_latest_bars(parsed_df).select(
        *PAIR_KEY, bar_date, final_expr.eqNullSafe(True).alias("is_final")
    )
    attempts_df = parsed_df.select(
        *PAIR_KEY, utc_day("fetched_at").alias("fecha")
    ).distinct()
    next_final_day = F.lead("final_day").over(pair_window.orderBy("final_day"))
    return (
        bars_df.unionByName(attempts_df, allowMissingColumns=True)
        .withColumn(
            "final_day",
            F.max(F.when(is_final, bar_date)).over(pair_window.orderBy(bar_date)),
        )
        .groupBy(*PAIR_KEY, "final_day")
        .agg(
            F.min(bar_date).alias("first_seen"),
            F.max(bar_date).alias("last_seen"),
            F.count_if(~is_final).alias("unusable_days"),
        )
        .select(
            *PAIR_KEY,
            F.coalesce(F.date_add("final_day", 1), "first_seen").alias("first_day"),
            F.coalesce(F.date_sub(next_final_day, 1), "last_seen").alias("last_day"),
            "unusable_days",
        )
        .where(F.col("first_day") <= F.col("last_day"))
    )
