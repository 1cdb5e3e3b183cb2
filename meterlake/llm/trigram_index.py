"""Inverted index from trigrams to documents, implemented with built-in Spark functions.

Posting lists are split into bitmaps of 64 consecutive ids. This spreads a frequent trigram across
many rows instead of one oversized row, and lets lists be intersected with bitwise operations.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.trigram_queries import Query


def id_block(doc_id: Column) -> Column:
    """Return the index of the document's bitmap block. Null ids are treated as -1."""
    return F.shiftright(F.coalesce(doc_id.cast("long"), F.lit(-1)), 6)


def id_bit(doc_id: Column) -> Column:
    """Return a bitmask with only this document's bit set."""
    bit_position = F.coalesce(doc_id.cast("long"), F.lit(-1)).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Index the byte trigrams of each lowercased text as rows of ``trigram``, ``block`` and ``postings``.

    Materialize the index to reuse it across queries. Otherwise, only the queried trigrams are shuffled.
    """
    doc_id, data = F.col("doc_id"), F.col("data")
    # Cast to binary because bytes, unlike characters, can be sliced at any offset in constant time.
    texts = docs.select(
        id_block(doc_id).alias("block"),
        id_bit(doc_id).alias("bit"),
        F.lower("text").cast("binary").alias("data"),
    )
    positions = texts.withColumn(
        "place",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length(data) - 2, F.lit(1)))),
    )
    trigram = F.substring(data, F.col("place"), F.lit(3)).cast("string")
    return positions.groupBy(trigram.alias("trigram"), "block").agg(
        F.bit_or("bit").alias("postings")
    )


def find_matching_blocks(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return, per ``block``, a ``candidates`` map from query name to the bitmap of matching documents."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    by_block = index.where(F.col("trigram").isin(query_trigrams)).groupBy("block")
    block_postings = by_block.agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "postings"))).alias(
            "postings"
        )
    )
    map_args = (
        arg
        for name, query in queries.items()
        for arg in (F.lit(name), _evaluate_query_bitmap(query))
    )
    return block_postings.select(
        "block", F.create_map(*map_args).cast("map<string,long>").alias("candidates")
    )


def _evaluate_query_bitmap(query: Query | str) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.col("postings")[query], F.lit(0))
    return reduce(
        lambda acc, bitmap: (
            acc.bitwiseAND(bitmap) if query.needs_all else acc.bitwiseOR(bitmap)
        ),
        map(_evaluate_query_bitmap, query.parts),
    )
