"""Document quality filtering with two fixed rules and a decision list trained on labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.decision_lists import DecisionList, learn_decision_list
from meterlake.llm.text_statistics import text_counts, text_features
from meterlake.operators.columns import with_computed_once

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 10_000, seed: int = 0
) -> DecisionList:
    """Fit rules that reject documents whose ``quality`` is 0, using at most ``max_rows`` labelled documents.

    Training excludes null ids, null labels and documents that fail the fixed rules. A document with
    conflicting labels counts as bad, and duplicate rows count once. The list is empty unless both
    classes are present. Other columns are ignored.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    sample = doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(max_rows)
    sample_counts = _with_counts(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    )
    features = text_features(F.col("counts"))
    examples = sample_counts.where(~_fails_fixed_rules(F.col("counts"))).select(
        "doc_id", "bad", *features.values()
    )
    training_data = np.array(sorted(examples.distinct().collect()), float).reshape(
        -1, 2 + len(features)
    )
    return learn_decision_list(
        dict(zip(features, training_data[:, 2:].T)), training_data[:, 1] > 0, seed=seed
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept``, and first matching learned ``rule``.

    The fixed rules reject texts with fewer than ten words, including null and empty texts, and texts
    with more than 20% of their words in repeated windows. Long texts are counted in full. Rows are
    evaluated independently, regardless of id. Empty input gives empty output. Other columns are ignored.
    """
    counts = F.col("counts")
    failed = _fails_fixed_rules(counts)
    rule = rules.first_match(text_features(counts))
    return _with_counts(docs.select("doc_id", "text")).select(
        "doc_id",
        "counts.*",
        failed.alias("base_failed"),
        (~failed & rule.isNull()).alias("kept"),
        rule.alias("rule"),
    )


def _with_counts(docs: DataFrame) -> DataFrame:
    return with_computed_once(docs, "counts", text_counts("text"))


def _fails_fixed_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )
