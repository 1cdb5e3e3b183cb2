"""Disaggregate a main feed's power by appliance kind.

Each kind's signature, its typical power for every weekday and weekend hour, is learned from metered
devices. A feed's load profile is then fitted as a non-negative linear combination of signatures.
Kinds with similar profiles are indistinguishable with this method, so the breakdown is an estimate.
The residual is reported as unexplained.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.analytics.power import hourly_power
from meterlake.functions.times import (
    HOUR,
    is_weekend,
    time_bucket_start,
    utc_day,
    utc_hour,
)
from meterlake.operators.lookup import attach
from meterlake.workspace import materialize

FEED_KIND = "feed"
OTHER_KIND = "other"
UNEXPLAINED = "(unexplained)"

SLOTS_PER_DAY = 48

# Minimum number of negative slots to classify a kind as a generator. Fewer are treated as meter error codes.
_GENERATING_SLOTS = 6

# Minimum relative reduction in squared error to add a kind. With many candidates, some would fit noise by chance.
_MIN_GAIN = 0.05


def extract_appliance_kind(entity_id: Column | str) -> Column:
    """Extract the last word of the device name, e.g. ``lamps`` from ``h00012_hall_lamps_2_power``."""
    word = F.regexp_extract(entity_id, r"(\p{L}+)[0-9_]*_power\z", 1)
    return F.coalesce(F.nullif(word, F.lit("")), F.lit(OTHER_KIND))


def learn_signatures(profiles: DataFrame) -> DataFrame:
    """Compute the ``signature`` of each ``appliance`` kind as the median load profile of its devices.

    Slots with no data are imputed with the mean of the observed slots. Signatures are clamped to be
    non-negative for consumers and non-positive for generators.
    """
    medians = profiles.groupBy("kind", "slot").agg(
        F.percentile_approx("watts", 0.5).alias("watts")
    )
    is_generator = (
        F.count_if(F.col("watts") < 0).over(Window.partitionBy("kind"))
        >= _GENERATING_SLOTS
    )
    watts = F.when(is_generator, F.least("watts", F.lit(0.0))).otherwise(
        F.greatest("watts", F.lit(0.0))
    )
    signature = F.array(
        *(F.coalesce(F.col("seen")[slot], "mean") for slot in range(SLOTS_PER_DAY))
    )
    return (
        medians.withColumn("watts", watts)
        .groupBy(F.col("kind").alias("appliance"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "watts"))).alias("seen"),
            F.avg("watts").alias("mean"),
        )
        .select("appliance", signature.alias("signature"))
    )


def fit_appliance_mixes(profiles: DataFrame, signatures: DataFrame) -> DataFrame:
    """Fit each feed's load profile, returning all ``kinds`` and the estimated number of typical ``devices`` of each."""

    @F.pandas_udf("array<double>")
    def fit(bases: pd.Series, slots: pd.Series, watts: pd.Series) -> pd.Series:
        designs = (
            np.array(list(basis)).reshape(-1, SLOTS_PER_DAY).T[indices]
            for basis, indices in zip(bases, slots)
        )
        return pd.Series(map(_solve_sparse_nnls, designs, watts))

    kinds = F.sort_array(F.collect_list(F.struct("appliance", "signature"))).alias(
        "kinds"
    )
    catalog = signatures.agg(kinds).withColumn("kind", F.lit(FEED_KIND))
    profile = F.sort_array(F.collect_list(F.struct("slot", "watts"))).alias("routine")
    feeds = attach(
        profiles.groupBy("kind", "entity_id").agg(profile), catalog, ["kind"]
    )
    return feeds.select(
        "entity_id",
        "kinds",
        fit("kinds.signature", "routine.slot", "routine.watts").alias("devices"),
    )


def _solve_sparse_nnls(design: np.ndarray, watts: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares using the Lawson-Hanson active-set method with early stopping."""
    coefs, residual = np.zeros(design.shape[1]), watts
    column_norms = np.maximum(np.linalg.norm(design, axis=0), 1e-12)
    for _ in range(3 * min(design.shape)):
        free = coefs > 0
        free[np.where(free, -np.inf, design.T @ residual / column_norms).argmax()] = (
            True
        )
        new_coefs = _refit_free_coefficients(design, watts, coefs, free)
        new_residual = watts - design @ new_coefs
        if new_residual @ new_residual >= (1 - _MIN_GAIN) * (residual @ residual):
            break
        coefs, residual = new_coefs, new_residual
    return coefs


def _refit_free_coefficients(
    design: np.ndarray, watts: np.ndarray, coefs: np.ndarray, free: np.ndarray
) -> np.ndarray:
    """Step toward the least-squares fit of the ``free`` coefficients, dropping any that would become negative."""
    while True:
        solution = np.zeros_like(coefs)
        solution[free] = np.linalg.lstsq(design[:, free], watts, rcond=None)[0]
        (negative_idx,) = np.nonzero(solution < 0)
        if not len(negative_idx):
            return solution
        step_sizes = coefs[negative_idx] / (
            coefs[negative_idx] - solution[negative_idx]
        )
        coefs = coefs + step_sizes.min() * (solution - coefs)
        free[negative_idx[step_sizes.argmin()]] = False


def disaggregate(bronze: DataFrame, train_end: date | None = None) -> DataFrame:
    """Break down each feed's hourly mean power by ``appliance``. Each hour's components sum to ``feed_watts``.

    If ``train_end`` is set, days on or after it are held out of training but still disaggregated, for evaluation.
    """
    hour_start = F.col("hour_start")
    hourly_df = materialize(
        hourly_power(bronze)
        .select(
            "entity_id",
            time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
            "mean_watts",
        )
        .withColumn(
            "slot",
            utc_hour(hour_start) + 24 * is_weekend(utc_day(hour_start)).cast("int"),
        )
        .withColumn("kind", extract_appliance_kind("entity_id"))
    )
    is_feed = F.col("kind") == FEED_KIND
    train_df = (
        hourly_df
        if train_end is None
        else hourly_df.where(utc_day(hour_start) < train_end)
    )
    profiles = train_df.groupBy("kind", "entity_id", "slot").agg(
        F.median("mean_watts").alias("watts")
    )
    mixes = fit_appliance_mixes(
        profiles.where(is_feed), learn_signatures(profiles.where(~is_feed))
    )

    def estimate_appliance_power(kind: Column, device_count: Column) -> Column:
        watts = kind["signature"][F.col("slot")] * device_count
        return F.struct(kind["appliance"].alias("appliance"), watts.alias("watts"))

    residual = F.aggregate(
        "parts", F.col("mean_watts"), lambda acc, part: acc - part["watts"]
    )
    unexplained = F.struct(
        F.lit(UNEXPLAINED).alias("appliance"), residual.alias("watts")
    )
    return (
        hourly_df.where(is_feed)
        .join(mixes, "entity_id", "left")
        .withColumn(
            "parts",
            F.coalesce(
                F.zip_with("kinds", "devices", estimate_appliance_power), F.array()
            ),
        )
        .select(
            "entity_id",
            hour_start,
            F.col("mean_watts").alias("feed_watts"),
            F.inline(F.array_append("parts", unexplained)),
        )
    )
