"""Exact substring deduplication: remove passages that also occur in an earlier document.

The corpus is too large to index in one task, so equal byte windows are co-located by a routing key (``home``):

1. Documents are hash-partitioned into blocks, and each block emits the anchors of its windows.
2. An anchor shared by multiple documents gets a routing key derived from the location of one occurrence.
   Adjacent anchors usually get the same key, so passages stay contiguous through the shuffle.
3. Segments covered by shared anchors are shuffled by routing key. The windows of a skewed anchor are
   instead routed individually by content hash, and each block deduplicates its segments first.
4. A Burrows-Wheeler transform over the segments of each batch of routing keys finds the duplicates.
5. The duplicate spans are shuffled back to their blocks and removed.

Hashes only determine partitioning, so a collision costs time but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from meterlake.llm.anchors import find_anchor_runs, hash_windows
from meterlake.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    byte_view,
    mix64,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    slice_bounds,
    is_run_start,
)
from meterlake.llm.bwt import find_repeated_windows
from meterlake.llm.corpus import estimate_partition_count

_MESSAGE_SCHEMA = "block long, bucket long, entries binary"
_SEGMENT_SCHEMA = "shard long, home long, block long, key long, owner long, starts array<long>, size long, bytes binary"
_SPAN_SCHEMA = "block long, key long, start long, size long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

# Message entry layouts. Load is in units of _LOAD_UNIT bytes, and is negative if only one document has the anchor.
_OCCURRENCE_DTYPE = np.dtype([("fingerprint", "<u4"), ("home", "<u4"), ("load", "<i2")])
_ASSIGNMENT_DTYPE = np.dtype([("fingerprint", "<u4"), ("home", "<u4")])
_LOAD_UNIT = 32
_MAX_LOAD = 2**15 - 1
_SKEW_SENTINEL = 2**32 - 1

_ANCHOR_GROUP_BYTES = 256
_WINDOWS_PER_STEP = 1 << 16


def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    block_bytes: int = 16 << 20,
    crowded_bytes: int = 256 << 10,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.
    Texts are processed as UTF-8 bytes, so a span may split a character. ``block_bytes`` sets the text size
    per task, and ``crowded_bytes`` the threshold for splitting a skewed anchor; neither changes the result.

    Null texts are treated as empty, and long texts are processed in full. Repeats within a document or
    between rows with the same id are retained, and duplicate rows are all returned. Null ids sort
    last. Empty input gives empty output. Other columns are ignored.
    """
    spark = docs.sparkSession
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.col("doc_id").cast("long"), text_bytes.alias("bytes"))
    stages = _DedupStages(
        min_bytes, estimate_partition_count(rows, "bytes", block_bytes), crowded_bytes
    )
    n_partitions = min(stages.parts, 16 * spark.sparkContext.defaultParallelism)

    def group_by(column: str, df: DataFrame) -> GroupedData:
        with_partition_id = df.withColumn(column, F.col(column).cast("int"))
        return with_partition_id.repartitionById(n_partitions, column).groupBy(column)

    keyed = rows.withColumn("key", F.xxhash64("doc_id", "bytes"))
    blocks = group_by(
        "block", keyed.withColumn("block", F.pmod("key", F.lit(stages.parts)))
    )
    occurrences = blocks.applyInArrow(
        lambda texts: stages.sightings(_DocumentBlock(texts)), _MESSAGE_SCHEMA
    )
    assignments = group_by("bucket", occurrences).applyInArrow(
        lambda messages: stages.verdicts(messages), _MESSAGE_SCHEMA
    )
    segments = blocks.cogroup(group_by("block", assignments)).applyInArrow(
        lambda texts, messages: stages.segments(_DocumentBlock(texts), messages),
        _SEGMENT_SCHEMA,
    )
    spans = group_by("shard", segments).applyInArrow(
        lambda shard: stages.spans(shard), _SPAN_SCHEMA
    )
    return blocks.cogroup(group_by("block", spans)).applyInArrow(
        lambda texts, duplicate_spans: _DocumentBlock(texts).without(duplicate_spans),
        _RESULT_SCHEMA,
    )


class _DocumentBlock:
    """A block's deduplicated documents, concatenated into one buffer. Positions are relative to its start."""

    def __init__(self, rows: pa.Table) -> None:
        self.keys, first_indices, self._copy_of = np.unique(
            rows["key"], return_index=True, return_inverse=True
        )
        self.number = rows["block"][0].as_py()
        self._doc_ids = rows["doc_id"].take(first_indices)
        self.owners = self._doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self.data, self.offsets = byte_view(rows["bytes"].take(first_indices))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def read(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the bytes of the given spans, which may overlap."""
        chunks = [
            self.data[concat_ranges(starts[lo:hi], sizes[lo:hi])]
            for lo, hi in slice_bounds(sizes, SLICE_BYTES)
        ]
        return to_binary_array(
            np.concatenate([self.data[:0], *chunks]), counts_to_offsets(sizes)
        )

    def without(self, spans: pa.Table) -> pa.Table:
        """Remove the given duplicate spans and return one result per input row."""
        rows = np.searchsorted(self.keys, spans["key"].to_numpy())
        starts = self.offsets[rows] + spans["start"].to_numpy()
        rows, starts, ends = _merge_spans(
            rows, starts, starts + spans["size"].to_numpy()
        )
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), self.offsets[-1:]]
        )
        retained_bytes = self.data[
            np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        ]
        span_offsets = np.searchsorted(rows, np.arange(len(self.offsets)))
        doc_starts = self.offsets[rows]
        removed_spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        columns = {
            "doc_id": self._doc_ids,
            "n_bytes": np.diff(self.offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, removed_spans),
            "kept": to_binary_array(
                retained_bytes,
                self.offsets - counts_to_offsets(ends - starts)[span_offsets],
            ),
        }
        return pa.table(columns).take(self._copy_of)


@dataclass(frozen=True)
class _DedupStages:
    """Per-group logic for each deduplication stage. ``parts`` is the number of blocks, buckets and shards."""

    window: int
    parts: int
    crowded_bytes: int

    def sightings(self, block: _DocumentBlock) -> pa.Table:
        """Emit one occurrence entry per distinct anchor in the block, packed into one message per bucket."""
        starts, window_counts, anchors = self._runs(block)
        rows = block.rows_at(starts).astype(np.int32)
        routing_keys = mix64(block.owners).astype(np.uint32)[rows]
        routing_keys += ((starts - block.offsets[rows]) // _ANCHOR_GROUP_BYTES).astype(
            np.uint32
        )
        order = np.argsort(anchors)
        anchors, rows = anchors[order], rows[order]
        group_starts = run_offsets(anchors)[:-1]
        loads = (
            np.add.reduceat(window_counts[order] + (self.window - 1), group_starts)
            // _LOAD_UNIT
        )
        is_single_doc = np.minimum.reduceat(rows, group_starts) == np.maximum.reduceat(
            rows, group_starts
        )
        entries = np.empty(len(group_starts), _OCCURRENCE_DTYPE)
        entries["fingerprint"], entries["home"] = anchors[
            group_starts
        ], np.minimum.reduceat(routing_keys[order], group_starts)
        entries["load"] = loads.clip(1, _MAX_LOAD) * np.where(is_single_doc, -1, 1)
        buckets = anchors[group_starts] >> 32
        offsets = run_offsets(buckets)
        key_columns = {
            "block": np.full(len(offsets) - 1, block.number),
            "bucket": buckets[offsets[:-1]],
        }
        return pa.table(key_columns | {"entries": to_binary_array(entries, offsets)})

    def verdicts(self, messages: pa.Table) -> pa.Table:
        """For each message in a bucket, return the routing keys assigned to its shared anchors."""
        entries, offsets = _decode_entries(messages, _OCCURRENCE_DTYPE)
        order = np.argsort(entries["fingerprint"].copy())
        group_offsets = run_offsets(entries["fingerprint"][order])
        group_starts = group_offsets[:-1]
        group_sizes = np.diff(group_offsets)
        loads = entries["load"][order]
        routing_keys = np.minimum.reduceat(entries["home"][order], group_starts)
        load_limit = min(self.crowded_bytes // _LOAD_UNIT, _MAX_LOAD)
        routing_keys[
            np.add.reduceat(np.abs(loads), group_starts, dtype=np.int64) >= load_limit
        ] = _SKEW_SENTINEL
        group_ids = np.empty_like(order)
        group_ids[order] = offsets_to_row_indices(group_offsets)
        shared = np.flatnonzero(
            ((group_sizes > 1) | (loads[group_starts] > 0))[group_ids]
        )
        assignments = np.empty(len(shared), _ASSIGNMENT_DTYPE)
        assignments["fingerprint"], assignments["home"] = (
            entries["fingerprint"][shared],
            routing_keys[group_ids[shared]],
        )
        offsets = np.searchsorted(shared, offsets)
        key_columns = {
            name: messages[name].cast(pa.int64()) for name in ("block", "bucket")
        }
        return pa.table(
            key_columns | {"entries": to_binary_array(assignments, offsets)}
        ).filter(np.diff(offsets) > 0)

    def segments(self, block: _DocumentBlock, assignments: pa.Table) -> pa.Table:
        """Return the block's candidate duplicate segments with their routing keys."""
        starts, sizes, routing_keys = self._shared_stretches(block, assignments)
        contents = pc.dictionary_encode(block.read(starts, sizes))
        is_dup = _has_earlier_copy(block, starts, contents)
        unskewed = ~is_dup & (routing_keys != _SKEW_SENTINEL)
        skewed = ~is_dup & (routing_keys == _SKEW_SENTINEL)
        tables = [
            self._settled(block, starts[is_dup], sizes[is_dup]),
            self._addressed(
                block,
                starts[unskewed],
                sizes[unskewed],
                routing_keys[unskewed],
                contents.filter(unskewed),
            ),
            *self._single_windows(
                block, starts[skewed], sizes[skewed] - self.window + 1
            ),
        ]
        return pa.concat_tables(tables)

    def spans(self, segments: pa.Table) -> pa.Table:
        """Find the duplicate spans in a shard's segments and map them back to every source position."""
        sizes = segments["size"].to_numpy()
        is_known_dup = pc.binary_length(segments["bytes"]).to_numpy() == 0
        known_dup_rows = np.flatnonzero(is_known_dup)
        matches = [
            (known_dup_rows, np.zeros_like(known_dup_rows), sizes[known_dup_rows])
        ]
        contents = segments["bytes"].combine_chunks()
        owners = segments["owner"].to_numpy()
        for rows in _batch_multi_owner_groups(
            np.flatnonzero(~is_known_dup), segments["home"].to_numpy(), owners, sizes
        ):
            text, offsets = byte_view(contents.take(rows))
            starts = find_repeated_windows(text, offsets, owners[rows], self.window)
            segment_indices = np.searchsorted(offsets, starts, "right") - 1
            segment_indices, starts, ends = _merge_spans(
                segment_indices, starts, starts + self.window
            )
            matches.append(
                (
                    rows[segment_indices],
                    starts - offsets[segment_indices],
                    ends - starts,
                )
            )
        rows, shifts, sizes = map(np.concatenate, zip(*matches))
        positions = segments["starts"].combine_chunks().take(rows)
        span_ids = pc.list_parent_indices(positions).to_numpy()
        key_columns = {
            name: segments[name].take(rows[span_ids]) for name in ("block", "key")
        }
        return pa.table(
            key_columns
            | {
                "start": positions.flatten().to_numpy() + shifts[span_ids],
                "size": sizes[span_ids],
            }
        )

    def _runs(self, block: _DocumentBlock) -> tuple[np.ndarray, ...]:
        """Return the block's anchor runs, with each anchor packed as ``bucket << 32 | fingerprint``."""
        starts, window_counts, anchors = find_anchor_runs(
            block.data, block.offsets, self.window
        )
        buckets = (
            (anchors >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)
        ).view(np.int64)
        return starts, window_counts, buckets << 32 | anchors.astype(np.uint32)

    def _shared_stretches(
        self, block: _DocumentBlock, assignments: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the start, size and routing key of shared-anchor runs, merging adjacent runs with the same key."""
        entries, offsets = _decode_entries(assignments, _ASSIGNMENT_DTYPE)
        shared_anchors = (
            np.repeat(assignments["bucket"].to_numpy(), np.diff(offsets)) << 32
            | entries["fingerprint"]
        )
        starts, window_counts, anchors = self._runs(block)
        entry_indices = (
            pc.index_in(anchors, pa.array(shared_anchors)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(entry_indices >= 0)
        starts = starts[matched]
        window_counts = window_counts[matched]
        routing_keys = entries["home"][entry_indices[matched]]
        skipped_windows = starts - counts_to_offsets(window_counts)[:-1]
        group_starts = np.flatnonzero(
            is_run_start(routing_keys, skipped_windows, block.rows_at(starts))
            | (routing_keys == _SKEW_SENTINEL)
        )
        return (
            starts[group_starts],
            np.add.reduceat(window_counts, group_starts) + self.window - 1,
            routing_keys[group_starts],
        )

    def _single_windows(
        self, block: _DocumentBlock, run_starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.Table]:
        """Split skewed runs into individual windows and route each by its content hash."""
        positions = concat_ranges(run_starts, counts)
        for batch_start in range(0, len(positions), _WINDOWS_PER_STEP):
            starts = positions[batch_start : batch_start + _WINDOWS_PER_STEP]
            sizes = np.full(len(starts), self.window)
            contents = pc.dictionary_encode(block.read(starts, sizes))
            distinct_windows = byte_view(contents.dictionary)[0].reshape(
                -1, self.window
            )
            routing_keys = hash_windows(distinct_windows).astype(np.uint32)[
                contents.indices.to_numpy()
            ]
            is_dup = _has_earlier_copy(block, starts, contents)
            yield self._settled(block, starts[is_dup], sizes[is_dup])
            yield self._addressed(
                block,
                starts[~is_dup],
                sizes[~is_dup],
                routing_keys[~is_dup],
                contents.filter(~is_dup),
            )

    def _settled(
        self, block: _DocumentBlock, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.Table:
        """Build segment rows for known duplicates. They have an empty payload and can go to any shard."""
        rows, starts, ends = _merge_spans(block.rows_at(starts), starts, starts + sizes)
        empty_contents = pa.DictionaryArray.from_arrays(
            np.arange(len(rows)), pa.repeat(b"", len(rows))
        )
        return self._addressed(
            block,
            starts,
            ends - starts,
            mix64(block.keys[rows]).astype(np.uint32),
            empty_contents,
        )

    def _addressed(
        self,
        block: _DocumentBlock,
        starts: np.ndarray,
        sizes: np.ndarray,
        routing_keys: np.ndarray,
        contents: pa.Array,
    ) -> pa.Table:
        """Build one row per document and distinct segment, listing all its start offsets in that document."""
        rows = block.rows_at(starts)
        codes = contents.indices.to_numpy()
        order = np.lexsort((rows, codes))
        group_offsets = run_offsets(rows[order], codes[order])
        first_indices = order[group_offsets[:-1]]
        columns = {
            "shard": routing_keys[first_indices].astype(np.int64) % self.parts,
            "home": routing_keys[first_indices].astype(np.int64),
            "block": np.full(len(first_indices), block.number),
            "key": block.keys[rows[first_indices]],
            "owner": block.owners[rows[first_indices]],
            "starts": pa.ListArray.from_arrays(
                group_offsets, (starts - block.offsets[rows])[order]
            ),
            "size": sizes[first_indices],
            "bytes": contents.dictionary.take(codes[first_indices]),
        }
        return pa.table(columns)


def _decode_entries(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(messages["entries"])
    return data.view(dtype), offsets // dtype.itemsize


def _has_earlier_copy(
    block: _DocumentBlock, starts: np.ndarray, contents: pa.DictionaryArray
) -> np.ndarray:
    """Return a mask of segments that have an exact duplicate in a document with a smaller id in the same block."""
    owners = block.owners[block.rows_at(starts)]
    codes = contents.indices.to_numpy()
    min_owners = np.full(len(contents.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, codes, owners)
    return min_owners[codes] < owners


def _batch_multi_owner_groups(
    rows: np.ndarray, routing_keys: np.ndarray, owners: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the ``rows`` whose routing key has multiple owners, one batch per BWT, without splitting a key."""
    rows = rows[np.lexsort((owners[rows], routing_keys[rows]))]
    offsets = run_offsets(routing_keys[rows])
    rows = rows[
        np.repeat(
            owners[rows[offsets[:-1]]] != owners[rows[offsets[1:] - 1]],
            np.diff(offsets),
        )
    ]
    offsets = run_offsets(routing_keys[rows])
    for lo, hi in slice_bounds(np.add.reduceat(sizes[rows], offsets[:-1]), SLICE_BYTES):
        yield rows[offsets[lo] : offsets[hi]]


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row. Positions must increase from row to row."""
    order = np.argsort(starts, kind="stable")
    rows = rows[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_span_start = is_run_start(rows)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return rows[is_span_start], starts[is_span_start], ends[np.roll(is_span_start, -1)]
