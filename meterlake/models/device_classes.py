"""Infer device classes to identify electrical sensors that do not report one.

The model is a naive Bayes classifier over unit, domain, state class and value magnitude. Its
statistics are sums over entities, so subtracting an entity's contribution gives exactly the model
trained without its label. Every entity is scored with this leave-one-out model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.names import is_electrical, tidy_class
from meterlake.functions.numbers import to_finite_number
from meterlake.operators.lookup import attach
from meterlake.schemas import ELECTRICAL_CLASSES
from meterlake.workspace import materialize

CLASSES = (*ELECTRICAL_CLASSES, "other")
FEATURES = ("measurement", "domain", "state_class_str", "magnitude")

# Additive smoothing: the pseudo-count per token and the assumed cardinality of each feature.
_SMOOTHING = 0.01
_VALUES_PER_FEATURE = 20


def _count_feature_combinations(bronze: DataFrame) -> DataFrame:
    magnitude = F.floor(F.log10(1 + F.abs(to_finite_number(F.col("value")))))
    return (
        bronze.where(F.col("entity_id").isNotNull())
        .withColumn("magnitude", magnitude)
        .groupBy("entity_id", "device_class_str", *FEATURES)
        .count()
    )


def _get_majority_labels(feature_counts: DataFrame) -> DataFrame:
    """Return the most frequent class for each entity that reports one."""
    majority_class = F.min(F.struct(-F.col("rows"), "stated"))["stated"]
    return (
        feature_counts.groupBy(
            "entity_id", tidy_class("device_class_str").alias("stated")
        )
        .agg(F.sum("count").alias("rows"))
        .where(F.col("stated") != "")
        .groupBy("entity_id")
        .agg(
            F.when(is_electrical(majority_class), majority_class)
            .otherwise("other")
            .alias("label")
        )
    )


def _compute_token_frequencies(feature_counts: DataFrame) -> DataFrame:
    """Compute the fraction of each entity's rows with each token, so that entities are weighted equally."""
    tokens = [F.concat_ws("=", F.lit(feature), feature) for feature in FEATURES]
    entity_row_count = F.sum("rows").over(Window.partitionBy("entity_id")) / len(
        FEATURES
    )
    return (
        feature_counts.withColumn("token", F.explode(F.array(*tokens)))
        .groupBy("entity_id", "token")
        .agg(F.sum("count").alias("rows"))
        .select("entity_id", "token", (F.col("rows") / entity_row_count).alias("share"))
    )


def infer_classes(bronze: DataFrame) -> DataFrame:
    """Return each entity's reported ``label`` (if any), ``predicted`` class and ``confidence``."""
    feature_counts = materialize(_count_feature_combinations(bronze))
    labels = _get_majority_labels(feature_counts)
    class_sizes = dict(labels.groupBy("label").count().collect())
    examples = materialize(
        _compute_token_frequencies(feature_counts).join(labels, "entity_id", "left")
    )
    token_freq = F.col("share")

    def label_indicator(name: str) -> Column:
        return F.col("label").eqNullSafe(name).cast("int")

    def log_score(name: str) -> Column:
        class_size = class_sizes.get(name, 0) - label_indicator(name)
        support = F.col(name) - label_indicator(name) * token_freq
        likelihood = (support + _SMOOTHING) / (
            class_size + _SMOOTHING * _VALUES_PER_FEATURE
        )
        return F.log(class_size + _SMOOTHING) + F.sum(token_freq * F.log(likelihood))

    model = examples.groupBy("token").agg(
        *(F.sum(label_indicator(name) * token_freq).alias(name) for name in CLASSES)
    )
    scores = (
        attach(examples, model, ["token"])
        .groupBy("entity_id", "label")
        .agg(*(log_score(name).alias(name) for name in CLASSES))
    )
    max_score = F.greatest(*CLASSES)
    return scores.select(
        "entity_id",
        "label",
        F.coalesce(*(F.when(F.col(name) == max_score, name) for name in CLASSES)).alias(
            "predicted"
        ),
        (1 / sum(F.exp(F.col(name) - max_score) for name in CLASSES)).alias(
            "confidence"
        ),
    )
