"""Language identification using kernel ridge regression with a string kernel.

A one-vs-rest regression is fitted for each language, using the kernel from
:mod:`meterlake.llm.spectrum`. The Nyström method restricts the solutions to the span of a set of
landmark texts, so model size is independent of both corpus size and sample size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import to_binary_array, byte_view, map_texts
from meterlake.llm.spectrum import NUM_FEATURES, ROW_BYTES, Landmarks, PresenceMatrix
from meterlake.workspace import materialize

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with landmark coefficients collapsed to one weight per n-gram feature and language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    max_gram: int

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely language (``lang``) and its probability (``score``).

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken alphabetically.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        return map_texts(
            text,
            self._classify,
            "struct<lang: string, score: double>",
            row_bytes=ROW_BYTES,
        )

    def _classify(self, texts: pa.Array) -> pa.Array:
        presence = PresenceMatrix.of(texts, self.max_gram)
        probabilities = _softmax(
            presence.matrix @ self.weights.take(presence.features, axis=0)
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        lang = pc.if_else(
            has_letter,
            pa.array(self.languages).take(probabilities.argmax(axis=1)),
            UNDETERMINED,
        )
        score = pc.if_else(has_letter, probabilities.max(axis=1).round(4), 0.0)
        return pa.StructArray.from_arrays([lang, score], ["lang", "score"])


def fit_language_model(
    labelled_df: DataFrame,
    *,
    max_rows: int = 4096,
    n_landmarks: int = 256,
    max_gram: int = 4,
    ridge: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using a language-balanced sample of at most ``max_rows`` rows.

    The first ``n_landmarks`` sampled rows are the landmarks; allow a few dozen per language. Rows
    with a null or ``und`` language or with no letters are ignored, and duplicates are dropped. No
    other columns are read. If there are no usable rows, the returned model has no languages.
    """
    sample_df = _balanced_sample(labelled_df, max_rows, seed)
    landmark_rows = _collect_feature_rows(
        sample_df.orderBy("turn").limit(n_landmarks), PresenceMatrix.bitmaps, max_gram
    )
    if not len(landmark_rows):
        return LanguageModel((), np.zeros((NUM_FEATURES, 0), np.float32), max_gram)
    landmarks = Landmarks(
        byte_view(landmark_rows["values"])[0].reshape(len(landmark_rows), -1)
    )
    kernel_rows = _collect_feature_rows(sample_df, landmarks.kernel, max_gram)
    kernel = (
        byte_view(kernel_rows["values"])[0]
        .view(np.float32)
        .reshape(len(kernel_rows), -1)
        .astype(np.float64)
    )
    languages, labels = np.unique(kernel_rows["lang"].to_pylist(), return_inverse=True)
    coefficients = _fit_one_vs_rest(kernel, np.eye(len(languages))[labels], ridge)
    return LanguageModel(
        tuple(languages.tolist()), landmarks.combine(coefficients), max_gram
    )


def filter_by_language(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores above ``min_score``, preserving all columns.

    Null ``lang`` values are filled with the predicted language.
    """
    scored_df = docs_df.select(
        F.struct("*").alias("row"), model.predict("text").alias("best")
    )
    filled_row = F.col("row").withField("lang", F.coalesce("row.lang", "best.lang"))
    return (
        scored_df.where(F.col("best.score") > min_score)
        .select(filled_row.alias("row"))
        .select("row.*")
    )


def _balanced_sample(labelled_df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample evenly across languages by lowest ``turn``, a row's expected rank in a seeded per-language shuffle."""
    valid_df = labelled_df.select("text", "lang").where(F.col("lang") != UNDETERMINED)
    counts = dict(
        valid_df.groupBy("lang").count().orderBy(F.desc("count"), "lang").take(max_rows)
    )
    count_map = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    ).cast("map<string,long>")
    rank = (F.xxhash64(F.lit(seed), "text", "lang") / 2.0**64 + 0.5) * count_map[
        F.col("lang")
    ]
    candidates_df = valid_df.withColumn("turn", rank).where(
        (F.col("turn") <= max_rows) & F.col("text").rlike(r"\p{L}")
    )
    sample_df = candidates_df.distinct().orderBy("turn").limit(max_rows)
    return materialize(
        sample_df.repartition(labelled_df.sparkSession.sparkContext.defaultParallelism)
    )


def _collect_feature_rows(
    sample_df: DataFrame,
    featurize: Callable[[PresenceMatrix], np.ndarray],
    max_gram: int,
) -> pa.Table:
    """Compute each text's feature vector on the executors and collect it as ``values``, along with ``lang``."""

    def encode_features(texts: pa.Array) -> pa.Array:
        matrix = featurize(PresenceMatrix.of(texts, max_gram))
        return to_binary_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    features_col = map_texts("text", encode_features, "binary", row_bytes=ROW_BYTES)
    return (
        sample_df.select("turn", "lang", features_col.alias("values"))
        .toArrow()
        .sort_by("turn")
    )


def _fit_one_vs_rest(
    kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit ridge coefficients per landmark and language. The first rows of ``kernel`` must be the landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[: kernel.shape[1]])
    above_tolerance = eigenvalues > 1e-5 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel @ whitening
    ridge_pinv = np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T
    )
    weights = ridge_pinv @ targets
    leverage = np.einsum("ij,ji->i", features, ridge_pinv)[:, None]
    leave_one_out_logits = (features @ weights - leverage * targets) / (1 - leverage)
    return whitening @ weights * _fit_softmax_scale(leave_one_out_logits, targets)


def _fit_softmax_scale(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the inverse temperature that best calibrates leave-one-out logits to the smoothed labels."""
    smoothed_targets = (len(targets) * targets + 1) / (len(targets) + targets.shape[1])
    scales = np.geomspace(1, 64, 25)
    return max(
        scales,
        key=lambda scale: (smoothed_targets * np.log(_softmax(scale * logits))).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits.astype(np.float64) - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
