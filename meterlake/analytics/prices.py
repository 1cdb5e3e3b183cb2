"""Daily price series: gap filling, OHLCV resampling and technical indicators.

Inputs have one bar per trading pair and day. However often a pair was fetched, its row count is
bounded by the number of calendar days, so it is safe to sort in a single task.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.numbers import finite_or_null
from meterlake.functions.times import explode_periods
from meterlake.sources.price_responses import AMOUNT_COLUMNS, PAIR_KEY


def daily_window() -> WindowSpec:
    """Return a window partitioned by pair and ordered by date. Range frames are in calendar days."""
    return Window.partitionBy(*PAIR_KEY).orderBy(F.unix_date("fecha"))


def previous_day_value(column: str) -> Column:
    """Return the pair's value on the previous calendar day, or null if that day is missing."""
    is_consecutive_day = F.datediff("fecha", F.lag("fecha").over(daily_window())) == 1
    return F.when(is_consecutive_day, F.lag(column).over(daily_window()))


def get_valid_daily_bars(current_bars: DataFrame) -> DataFrame:
    """Replace non-finite amounts with null and keep the current bars with a positive close."""
    cleaned = current_bars.select(
        *PAIR_KEY,
        "fecha",
        *(finite_or_null(F.col(name)).alias(name) for name in AMOUNT_COLUMNS),
    )
    return cleaned.where(F.col("close") > 0)


def fill_calendar(days: DataFrame, until: Column | None = None) -> DataFrame:
    """Forward-fill each pair's daily close from its first date to its last, or to ``until`` if later."""
    end_date = F.col("fecha") if until is None else F.greatest("fecha", until)
    return (
        days.withColumn("next_day", F.lead("fecha").over(daily_window()))
        .withColumn("valid_to", F.coalesce(F.date_sub("next_day", 1), end_date))
        .withColumnRenamed("fecha", "source_day")
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.datediff("valid_to", "source_day")))
        )
        .select(
            *PAIR_KEY,
            F.date_add("source_day", F.col("age")).alias("fecha"),
            "close",
            "source_day",
            (F.col("age") > 0).alias("carried"),
        )
    )


def period_bars(days: DataFrame) -> DataFrame:
    """Resample daily bars into weekly and monthly OHLCV bars."""
    day_with_open = F.when(F.col("open").isNotNull(), F.col("fecha"))
    return (
        days.select("*", explode_periods("fecha", "week", "month"))
        .groupBy(*PAIR_KEY, "period", "period_start")
        .agg(
            F.count("*").alias("day_count"),
            F.min_by("open", day_with_open).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "fecha").alias("close"),
            F.sum("volumefrom").alias("volumefrom"),
            F.sum("volumeto").alias("volumeto"),
        )
    )


def with_log_return(days: DataFrame) -> DataFrame:
    """Add ``log_return``, the log of the ratio of the close to the previous calendar day's close."""
    return days.withColumn(
        "log_return", F.log(F.col("close") / previous_day_value("close"))
    )


def rolling_stats(days: DataFrame) -> DataFrame:
    """Compute daily return, 7-day mean, 30-day volatility and drawdown from the running maximum close."""
    close = F.col("close")
    return days.withColumn(
        "daily_return", close / previous_day_value("close") - 1
    ).select(
        *PAIR_KEY,
        "fecha",
        close,
        "daily_return",
        F.avg(close).over(daily_window().rangeBetween(-6, 0)).alias("mean_7d"),
        F.stddev_samp("daily_return")
        .over(daily_window().rangeBetween(-29, 0))
        .alias("volatility_30d"),
        (close / F.max(close).over(daily_window()) - 1).alias("drawdown"),
    )


def moving_averages(days: DataFrame, spans: Sequence[int] = (12, 26)) -> DataFrame:
    """Compute exponential moving averages (``ema_N``) of the close over each pair's full history.

    Uses a pandas UDF because no window function expresses the recurrence, and its closed form
    overflows on long histories.
    """

    @F.pandas_udf("array<double>")
    def compute_ema(histories: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            pd.Series(closes).ewm(span=span, adjust=False).mean().to_numpy()
            for closes, span in zip(histories, spans)
        )

    ema_columns = {f"ema_{span}": compute_ema("close", F.lit(span)) for span in spans}
    return (
        days.groupBy(*PAIR_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("fecha", "close"))).alias("history"))
        .select(*PAIR_KEY, "history.fecha", "history.close")
        .withColumns(ema_columns)
        .select(*PAIR_KEY, F.inline(F.arrays_zip("fecha", "close", *ema_columns)))
    )
