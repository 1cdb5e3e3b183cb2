"""Detect benchmark contamination: documents that quote or paraphrase benchmark items.

Overlapping passages of each document are compared with the items by cosine similarity in the
latent space from :mod:`meterlake.llm.latent`. Each candidate is then verified against its surrounding
text, using the word-level longest common subsequence (LCS) and the presence of the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from meterlake.llm.alignment import SubsequenceMatcher
from meterlake.llm.arrays import map_texts, counts_to_offsets, concat_ranges
from meterlake.llm.latent import PASSAGE_WORDS, Vocabulary, fit_latent_space
from meterlake.llm.words import hash_words
from meterlake.workspace import materialize_as_table

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "cosine": pa.float64(),
            "share": pa.float64(),
            "answered": pa.bool_(),
        }
    )
)

# Passages overlap by half so that a short item is fully contained in one of them.
_STRIDE = PASSAGE_WORDS // 2
# Longer items are split into evenly sized chunks so that a passage within one still has high similarity.
_CHUNK_WORDS = 2 * PASSAGE_WORDS
_PASSAGES_PER_STEP = 1024


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a document as leaking a benchmark item.

    A passage needs a cosine similarity above ``min_cosine`` with the item. The surrounding text must
    then contain at least ``min_share`` of the item's words in order, or ``min_share_with_answer`` if
    it also contains the answer. At least ``min_words`` words must match either way, so shorter items
    never match. If an item has no answer, its last ``answer_words`` words are used as the answer.
    """

    min_cosine: float = 0.3
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    min_words: int = 8
    answer_words: int = 4


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 256,
    block_characters: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``cosine``, ``share``, ``answered``.

    ``benchmark_df`` has ``item_id``, ``text`` and optionally ``answer``. It is processed in blocks of
    about ``block_characters`` to limit the broadcast size; each block scans the corpus three times.

    Null and empty texts never match, and long texts are not truncated. Duplicate document rows are
    reported separately, and null ids are passed through. The result is empty if either input is
    empty. Other columns are ignored.
    """
    return_type = from_arrow_type(_LEAKS_TYPE).simpleString()
    leak_dfs = [
        docs_df.limit(0).select("doc_id", F.lit(None).cast(return_type).alias("leaks"))
    ]
    for items in _iter_benchmark_blocks(benchmark_df, block_characters):
        vocabulary, chunks = _pieces(items, criteria)
        if chunks:
            searcher = _BlockSearcher(docs_df, vocabulary, chunks, criteria, rank, seed)
            leak_dfs.append(
                docs_df.select(
                    "doc_id",
                    map_texts("text", searcher.leaks, return_type).alias("leaks"),
                )
            )
    return reduce(DataFrame.union, leak_dfs).select("doc_id", F.inline("leaks"))


def drop_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop documents listed in ``leaks_df`` using a null-safe anti join on ``doc_id``, keeping all columns."""
    contaminated_df = materialize_as_table(
        leaks_df.select(F.col("doc_id").alias("leaking")).distinct(), "leaking"
    )
    return docs_df.join(
        contaminated_df,
        docs_df["doc_id"].eqNullSafe(contaminated_df["leaking"]),
        "left_anti",
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_characters: int
) -> Iterator[list[Row]]:
    answer_col = (
        F.col("answer").cast("string")
        if "answer" in benchmark_df.columns
        else F.lit("")
    )
    text_cols = (
        F.make_valid_utf8(F.coalesce(column, F.lit("")))
        for column in (F.col("text"), answer_col)
    )
    items_df = benchmark_df.select(F.col("item_id").cast("long"), *text_cols).toDF(
        "item_id", "text", "answer"
    )
    total_characters = (
        items_df.agg(F.sum(F.length("text") + F.length("answer"))).first()[0] or 0
    )
    n_blocks = -(-total_characters // block_characters)
    for block_idx in range(n_blocks):
        block_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        )
        yield sorted(block_df.collect(), key=lambda item: (item.text, item.answer))


@dataclass(frozen=True)
class _ItemChunk:
    """All or part of a benchmark item. Its answer must end within ``reach`` words of a matching passage."""

    item_id: int | None
    terms: np.ndarray
    answer: np.ndarray
    reach: int

    @cached_property
    def matcher(self) -> SubsequenceMatcher:
        """The LCS matcher for this chunk, built lazily in the task that first uses it."""
        return SubsequenceMatcher(self.terms.tolist())

    def is_answered_in(self, terms: np.ndarray) -> bool:
        """Return whether ``terms`` contains the answer as a contiguous sequence."""
        if len(terms) < len(self.answer):
            return False
        return bool(
            (sliding_window_view(terms, len(self.answer)) == self.answer)
            .all(axis=1)
            .any()
        )


def _pieces(
    items: list[Row], criteria: LeakCriteria
) -> tuple[Vocabulary, list[_ItemChunk]]:
    texts = pa.array(
        [text for item in items for text in (item.text, item.answer)], pa.string()
    )
    vocabulary = Vocabulary(np.unique(hash_words(texts)[0]))
    terms, offsets = vocabulary.terms(texts)
    sequences = np.split(terms, offsets[1:-1])
    chunks = []
    for item, item_terms, answer_terms in zip(items, sequences[0::2], sequences[1::2]):
        if len(item_terms) >= criteria.min_words:
            answer = (
                answer_terms
                if len(answer_terms)
                else item_terms[-criteria.answer_words :]
            )
            parts = np.array_split(item_terms, -(-len(item_terms) // _CHUNK_WORDS))
            chunks += [
                _ItemChunk(item.item_id, part, answer, len(item_terms) + len(answer))
                for part in parts
            ]
    return vocabulary, chunks


class _BlockSearcher:
    """Searches documents for one block of benchmark items, using a latent space fitted for that block."""

    def __init__(
        self,
        docs_df: DataFrame,
        vocabulary: Vocabulary,
        chunks: list[_ItemChunk],
        criteria: LeakCriteria,
        rank: int,
        seed: int,
    ) -> None:
        self._vocabulary = vocabulary
        self._pieces = chunks
        self._criteria = criteria
        terms = np.concatenate([chunk.terms for chunk in chunks])
        offsets = counts_to_offsets([len(chunk.terms) for chunk in chunks])
        queries = vocabulary.rows(
            terms, offsets, np.ones(len(chunks), np.int64), _CHUNK_WORDS
        )
        self._space = fit_latent_space(docs_df, vocabulary, queries, rank, seed)
        # Rescale so that each chunk has cosine similarity 1 with itself, regardless of projection loss.
        projected = self._space.project(queries)
        self._probes = projected.T * (
            self._space.norms(queries) / (projected**2).sum(axis=1)
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaked items for each text, each scored by its most similar verified passage."""
        terms, offsets = self._vocabulary.terms(texts)
        matches: list[dict] = [{} for _ in range(len(texts))]
        for cosine, row, start, chunk_idx in sorted(
            self._candidates(terms, offsets), reverse=True
        ):
            chunk = self._pieces[chunk_idx]
            if chunk.item_id not in matches[row]:
                if evidence := self._evidence(
                    terms[offsets[row] : offsets[row + 1]], start, chunk
                ):
                    matches[row][chunk.item_id] = {
                        "item_id": chunk.item_id,
                        "cosine": round(cosine, 3),
                        **evidence,
                    }
        return pa.array([list(items.values()) for items in matches], _LEAKS_TYPE)

    def _candidates(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[float, int, int, int]]:
        """Yield (cosine, text index, word offset, chunk index) for each passage-chunk pair above ``min_cosine``."""
        passage_counts = np.maximum(-(-np.diff(offsets) // _STRIDE) - 1, 1)
        half_passages = self._vocabulary.rows(
            terms, offsets, passage_counts + 1, _STRIDE
        )
        rows = np.repeat(np.arange(len(passage_counts)), passage_counts + 1)
        positions = concat_ranges(0, passage_counts + 1)
        for i in range(0, len(half_passages) - 1, _PASSAGES_PER_STEP):
            batch = half_passages[i : i + _PASSAGES_PER_STEP + 1]
            scores = self._space.project(batch) @ self._probes
            scores = scores[:-1] + scores[1:]
            norms = self._space.norms(np.hstack([batch[:-1], batch[1:]]))
            thresholds = np.where(
                positions[i + 1 : i + len(batch)] > 0,
                self._criteria.min_cosine * norms,
                np.inf,
            )
            hits, chunk_ids = np.divmod(
                np.flatnonzero(scores > thresholds[:, None]), len(self._pieces)
            )
            columns = (
                scores[hits, chunk_ids] / norms[hits],
                rows[i + hits],
                _STRIDE * positions[i + hits],
                chunk_ids,
            )
            yield from zip(*(column.tolist() for column in columns))

    def _evidence(
        self, doc_terms: np.ndarray, start: int, chunk: _ItemChunk
    ) -> dict | None:
        criteria = self._criteria
        chunk_length = len(chunk.terms)
        end = start + PASSAGE_WORDS
        start = max(start - chunk_length, 0)
        lcs_length = chunk.matcher.common_length(
            doc_terms[start : end + chunk_length].tolist()
        )
        lcs_ratio = lcs_length / chunk_length
        if lcs_length < criteria.min_words or lcs_ratio < min(
            criteria.min_share, criteria.min_share_with_answer
        ):
            return None
        has_answer = chunk.is_answered_in(doc_terms[start : end + chunk.reach])
        return (
            {"share": lcs_ratio, "answered": has_answer}
            if has_answer or lcs_ratio >= criteria.min_share
            else None
        )
