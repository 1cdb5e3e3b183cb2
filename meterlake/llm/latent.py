"""Latent semantic analysis of TF-IDF passage vectors, using a distributed randomised SVD.

The matrix has one row per corpus or query passage, and one column per word in the query
vocabulary. Queries are upweighted so that the corpus does not dominate their directions. Fitting
takes two passes over all passages and collects only fixed-size aggregates to the driver. See Halko,
Martinsson and Tropp, "Finding Structure with Randomness" (2011).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import (
    to_binary_array,
    byte_view,
    mix64,
    counts_to_offsets,
    concat_ranges,
    text_slices,
)
from meterlake.llm.words import hash_words

PASSAGE_WORDS = 32

# Total weight of the queries relative to the corpus.
_QUERY_WEIGHT = 50
_OVERSAMPLING = 32
_STRIPES = 256
_ROWS_PER_STEP = 256


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to term ids (matrix columns). Out-of-vocabulary words and padding map to ``unknown``."""

    hashes: np.ndarray

    @property
    def unknown(self) -> int:
        """The out-of-vocabulary term id, which is the last id and has zero weight."""
        return len(self.hashes)

    def terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of term ids, one per word, and each text's offset into it."""
        word_hashes, offsets = hash_words(texts)
        return (
            pc.index_in(word_hashes, pa.array(self.hashes))
            .fill_null(self.unknown)
            .to_numpy(),
            offsets,
        )

    def rows(
        self, terms: np.ndarray, offsets: np.ndarray, row_counts: np.ndarray, width: int
    ) -> np.ndarray:
        """Reshape text ``i`` into ``row_counts[i]`` rows of ``width`` term ids, padded with ``unknown``."""
        rows = np.full((row_counts.sum(), width), self.unknown, np.int32)
        rows.ravel()[
            concat_ranges(counts_to_offsets(row_counts)[:-1] * width, np.diff(offsets))
        ] = terms
        return rows


@dataclass(frozen=True)
class LatentSpace:
    """The inverse document frequency (IDF) and IDF-weighted latent vector of each term."""

    idf: np.ndarray
    term_vectors: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Project the TF-IDF vector of each row of term ids into the latent space."""
        return _sparse_dense_matmul(rows, self.term_vectors)

    def norms(self, rows: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each row's TF-IDF vector before projection."""
        return np.sqrt(_squared_norms(rows, self.idf))


def fit_latent_space(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    queries: np.ndarray,
    rank: int,
    seed: int,
) -> LatentSpace:
    """Fit the top ``rank`` right singular vectors of the documents and ``queries`` (rows of term ids)."""
    n_terms = vocabulary.unknown + 1
    width = min(rank + _OVERSAMPLING, vocabulary.unknown)
    texts_df = docs_df.select(
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.make_valid_utf8("text").alias("text"),
    )

    def accumulate_sketch(
        acc: np.ndarray, passages: np.ndarray, hashes: np.ndarray
    ) -> None:
        """Update a CountSketch by adding each passage to one random column with a random sign.

        The last column counts the passages containing each term, with the total count in its last row.
        """
        signs = (hashes >> np.uint64(63)).astype(np.float32) * 2 - 1
        flat_indices = (
            passages * np.int64(width + 1)
            + (hashes % np.uint64(width)).astype(np.int64)[:, None]
        )
        np.add.at(acc.ravel(), flat_indices.ravel(), np.repeat(signs, PASSAGE_WORDS))
        sorted_terms = np.sort(passages, axis=1)
        counts = np.bincount(
            sorted_terms[np.diff(sorted_terms, axis=1, prepend=-1) != 0],
            minlength=n_terms,
        )
        acc[:, width] += np.append(counts[:-1], len(passages))

    sums = _sum_over_passages(
        texts_df, vocabulary, (n_terms, width + 1), accumulate_sketch
    )
    doc_frequencies = sums[:, width]
    n_passages = sums[-1, width]
    idf = np.append(
        1 + np.log((1 + n_passages) / (1 + doc_frequencies[:-1])), 0
    ).astype(np.float32)

    target_squared_norm = (
        _QUERY_WEIGHT * max(doc_frequencies @ idf**2, 1) / len(queries)
    )
    query_weights = np.sqrt(target_squared_norm / _squared_norms(queries, idf))[:, None]
    random_projection = query_weights * np.random.default_rng(seed).normal(
        0, width**-0.5, (len(queries), width)
    )
    sketch = sums[:, :width]
    for terms in queries.T:
        np.add.at(sketch, terms, random_projection)
    basis = (idf[:, None] * np.linalg.qr(idf[:, None] * sketch).Q).astype(np.float32)

    def accumulate_gram(acc: np.ndarray, passages: np.ndarray, _: np.ndarray) -> None:
        projected = _sparse_dense_matmul(passages, basis)
        acc += projected.T @ projected

    projected_queries = query_weights * _sparse_dense_matmul(queries, basis)
    gram = _sum_over_passages(texts_df, vocabulary, (width, width), accumulate_gram)
    components = np.linalg.eigh(
        gram + projected_queries.T @ projected_queries
    ).eigenvectors[:, ::-1]
    return LatentSpace(idf, basis @ components[:, :rank].astype(np.float32))


def _sparse_dense_matmul(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Multiply a sparse term-count matrix, given as rows of term ids, by the dense matrix ``vectors``."""
    result = np.zeros((len(rows), vectors.shape[1]), np.float32)
    for start in range(0, len(rows), _ROWS_PER_STEP):
        batch_sums = result[start : start + _ROWS_PER_STEP]
        buffer = np.empty_like(batch_sums)
        for terms in rows[start : start + _ROWS_PER_STEP].T:
            batch_sums += vectors.take(terms, axis=0, out=buffer, mode="clip")
    return result


def _squared_norms(rows: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row's TF-IDF vector.

    Since ``n**2`` is the sum of the first ``n`` odd numbers, a term's k-th occurrence has weight ``2k - 1``.
    """
    sorted_terms = np.sort(rows, axis=1)
    positions = np.arange(rows.shape[1], dtype=np.int16)
    run_starts = np.maximum.accumulate(
        positions * (np.diff(sorted_terms, axis=1, prepend=-1) != 0), axis=1
    )
    return ((idf**2).take(sorted_terms) * (2 * (positions - run_starts) + 1)).sum(
        axis=1
    )


def _sum_over_passages(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    shape: Sequence[int],
    accumulate: Callable[[np.ndarray, np.ndarray, np.ndarray], None],
) -> np.ndarray:
    """Aggregate all passages into a matrix using ``accumulate``, which also receives a seeded hash per passage.

    Each partition builds a partial matrix, which is split into stripes, shuffled and summed by stripe.
    """
    bounds = np.linspace(0, np.prod(shape), _STRIPES + 1).round().astype(np.int64)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, np.float32)
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                terms, offsets = vocabulary.terms(batch["text"][start:stop])
                passage_counts = -(-np.diff(offsets) // PASSAGE_WORDS)
                hashes = mix64(
                    concat_ranges(
                        batch["draw"][start:stop].to_numpy() >> 1, passage_counts
                    )
                )
                accumulate(
                    acc,
                    vocabulary.rows(terms, offsets, passage_counts, PASSAGE_WORDS),
                    hashes,
                )
        if acc.any():
            yield pa.record_batch(
                {
                    "stripe": np.arange(_STRIPES),
                    "sums": to_binary_array(acc.ravel(), bounds),
                }
            )

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, sums in zip(batch["stripe"].to_pylist(), batch["sums"]):
                totals[stripe] = totals.get(stripe, np.float64(0)) + np.frombuffer(
                    sums.as_py(), np.float32
                )
        for stripe, sums in totals.items():
            yield pa.record_batch(
                {"stripe": [stripe], "sums": [sums.astype(np.float32).tobytes()]}
            )

    schema = "stripe long, sums binary"
    stripes = (
        texts_df.mapInArrow(aggregate_partition, schema)
        .repartition("stripe")
        .mapInArrow(merge_stripes, schema)
        .toArrow()
    )
    if not len(stripes):
        return np.zeros(shape)
    return (
        byte_view(stripes.sort_by("stripe")["sums"])[0]
        .view(np.float32)
        .reshape(shape)
        .astype(np.float64)
    )
