"""Write and read a corpus as shards of bit-packed token ids.

A dataset is a folder containing ``shards/`` in the :mod:`meterlake.llm.bit_packing` format and a
Parquet ``manifest/``. Each task attempt writes to a unique file name and only shards listed in the
committed manifest are valid, so a lost executor leaves at worst an orphan file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake import storage
from meterlake.llm.arrays import to_binary_array, slice_bounds, text_slices
from meterlake.llm.bit_packing import ShardReader, ShardWriter, required_bit_width
from meterlake.llm.corpus import estimate_partition_count
from meterlake.llm.tokenizing import TextEncoder, vocabulary_size
from meterlake.task_files import TaskFileSystem

MANIFEST_SCHEMA = "shard long, file string, n_documents long, n_tokens long"

# Represents a null document id in a shard. Sorts first, matching Spark's null ordering.
_NULL_ID_SENTINEL = -(2**63)
_ENCODE_BYTES = 4 << 20
_READ_TOKENS = 1 << 18


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_bytes: int = 64 << 20,
    block_tokens: int = 1 << 16,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Each shard covers about ``shard_bytes`` of text. Returns the manifest, and fails if one already exists.

    Null or empty text is encoded as just ``end_id``, and long texts are never truncated. Rows with a
    null id sort first, and rows with duplicate ids are all written, ordered by a hash of their text.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    bit_width = required_bit_width(max(vocabulary_size(tokenizer_json), end_id + 1))
    fs = TaskFileSystem.of(spark)
    root = storage.qualify_path(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard_id = TaskContext.get().partitionId()
        shard_path = f"shards/{shard_id:06d}-{uuid.uuid4().hex}.tokens"
        # Each task has one core, and every extra tokenizer thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TextEncoder(tokenizer_json)
        with fs.create(f"{root}/{shard_path}") as file:
            writer = ShardWriter(file, bit_width, block_tokens)
            for batch in chain([first_batch], batches):
                for start, stop in text_slices(batch["text"], _ENCODE_BYTES):
                    ids, offsets = encoder.encode(batch["text"][start:stop])
                    doc_ids = (
                        batch["doc_id"][start:stop]
                        .fill_null(_NULL_ID_SENTINEL)
                        .to_numpy()
                    )
                    writer.add(
                        doc_ids,
                        np.insert(ids, offsets[1:], end_id),
                        offsets + np.arange(stop - start + 1),
                    )
            n_documents, n_tokens = writer.finish()
        entry = {
            "shard": shard_id,
            "file": shard_path,
            "n_documents": n_documents,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])

    text = F.make_valid_utf8("text").alias("text")
    df = docs.select(
        F.col("doc_id").cast("long"), text, F.xxhash64("text").alias("tie")
    )
    partitioned = df.repartitionByRange(
        estimate_partition_count(df, "text", shard_bytes), "doc_id", "tie"
    )
    manifest = partitioned.sortWithinPartitions("doc_id", "tie").mapInArrow(
        write_shard, MANIFEST_SCHEMA
    )
    manifest.write.parquet(storage.join(folder, "manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, adding ``start``, the total token count of all preceding shards."""
    shards = spark.read.schema(MANIFEST_SCHEMA).parquet(
        storage.join(folder, "manifest")
    )
    return shards.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Decode it with ``numpy.frombuffer(ids, "<u4")``.
    """
    fs = TaskFileSystem.of(spark)
    root = storage.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open(f"{root}/{entry['file']}") as file:
                yield from _iter_document_batches(ShardReader(file), entry["start"])

    n_partitions = spark.sparkContext.defaultParallelism
    shards = read_manifest(spark, folder).repartitionById(
        n_partitions, F.col("shard").cast("int")
    )
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_document_batches(
    reader: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    for start, stop in slice_bounds(np.diff(reader.token_offsets), _READ_TOKENS):
        doc_ids = reader.doc_ids[start:stop]
        offsets = reader.token_offsets[start : stop + 1]
        columns = {
            "doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_ID_SENTINEL),
            "start": shard_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(
                reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
            ),
        }
        yield pa.record_batch(columns)
