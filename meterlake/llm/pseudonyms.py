"""Pseudonymisation: replace PII with surrogates using a one-to-one mapping across the corpus."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from meterlake.llm.arrays import map_texts
from meterlake.llm.entities import (
    IDENTIFIER_HINT,
    NAME_HINT,
    identifiers,
    names,
    remove_overlaps,
)
from meterlake.llm.surrogates import generate_surrogate, format_surrogate
from meterlake.workspace import materialize_as_table

_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "identity": pa.string(),
        }
    )
)
_ENTITY_KEYS = ["kind", "identity"]
_MAX_ATTEMPTS = 64


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each row's ``doc_id``, its pseudonymised ``text``, and the ``entities`` that were replaced.

    An entity has a ``kind`` and a span of code points in the original text. All mentions of an
    entity share one unique surrogate, and no surrogate equals an entity found in the corpus.
    The result is deterministic for a given key and corpus. The intermediate tables in the
    shared folder contain the original values and need the same protection as the corpus.

    Null and empty texts are unchanged, and long texts are scanned in full. Duplicate rows and rows with null
    or duplicate ids are rewritten independently. Empty input gives empty output. Other columns are ignored.
    """
    mentions_col = map_texts(
        "text",
        _detect_mentions,
        from_arrow_type(_MENTIONS_TYPE).simpleString(),
        budget=4 << 20,
    )
    scanned = docs.select("doc_id", "text", mentions_col.alias("found"))
    row_key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    pii_docs = materialize_as_table(
        scanned.where(F.size("found") > 0).withColumn("row", row_key), "personal"
    )
    mentions = pii_docs.select("row", F.inline("found"))
    surrogates = assign_surrogates(mentions.select(_ENTITY_KEYS).distinct(), key)
    edits = F.sort_array(
        F.collect_set(F.struct("start", "end", "kind", "surrogate"))
    ).alias("edits")
    edited = pii_docs.join(
        mentions.join(surrogates, _ENTITY_KEYS).groupBy("row").agg(edits), "row"
    ).select(
        "doc_id",
        _apply_edits(F.make_valid_utf8("text"), F.col("edits")).alias("text"),
        F.transform("edits", lambda edit: edit.dropFields("surrogate")).alias(
            "entities"
        ),
    )
    # Rescan the input to avoid materializing or shuffling texts without PII.
    return edited.union(
        scanned.where(F.size("found") == 0).select("doc_id", "text", F.array())
    )


def assign_surrogates(distinct_entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each ``kind`` and ``identity`` a unique ``surrogate`` that matches no original value.

    Each attempt generates a candidate for every unassigned entity. Collisions go to the smallest entity
    key, and candidates already in use are rejected. Raises ValueError if a format runs out of values.
    """
    pending = originals = materialize_as_table(distinct_entities, "entities")
    assigned = originals.limit(0).withColumn("surrogate", F.lit(""))
    for attempt in range(_MAX_ATTEMPTS):
        if pending.isEmpty():
            return assigned
        candidates = pending.withColumn("surrogate", _surrogate_candidate(key, attempt))
        reserved = (
            originals.select("identity")
            .union(assigned.select("surrogate"))
            .toDF("surrogate")
        )
        deduped = candidates.groupBy("surrogate").agg(
            F.min(F.struct(*_ENTITY_KEYS)).alias("winner")
        )
        accepted = materialize_as_table(
            deduped.join(reserved, "surrogate", "left_anti").select(
                "winner.*", "surrogate"
            ),
            "surrogates",
        )
        assigned = assigned.union(accepted)
        pending = materialize_as_table(
            pending.join(accepted, _ENTITY_KEYS, "left_anti"), "entities"
        )
    raise ValueError(
        f"No free surrogate is left for some entities of kind {pending.first().kind}"
    )


def _detect_mentions(texts: pa.Array) -> pa.Array:
    mentions_by_row: list[list] = [[] for _ in range(len(texts))]
    for prefilter, detect in ((IDENTIFIER_HINT, identifiers), (NAME_HINT, names)):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            mentions_by_row[row] += detect(texts[row].as_py())
    return pa.array(
        [list(map(tuple, remove_overlaps(mentions))) for mentions in mentions_by_row],
        _MENTIONS_TYPE,
    )


def _surrogate_candidate(key: bytes, attempt: int) -> Column:
    @F.arrow_udf("string")
    def generate_candidates(kinds: pa.Array, identities: pa.Array) -> pa.Array:
        pairs = zip(kinds.to_pylist(), identities.to_pylist())
        return pa.array(
            [
                generate_surrogate(key, kind, identity, attempt)
                for kind, identity in pairs
            ],
            pa.string(),
        )

    return generate_candidates.asNondeterministic()(*_ENTITY_KEYS)


def _apply_edits(text_col: Column, edits_col: Column) -> Column:
    def rewrite(original: str, edits: list[dict]) -> str:
        parts, cursor = [], 0
        for edit in edits:
            start, end = edit["start"], edit["end"]
            parts += [
                original[cursor:start],
                format_surrogate(original[start:end], edit["kind"], edit["surrogate"]),
            ]
            cursor = end
        return "".join(parts) + original[cursor:]

    @F.arrow_udf("string")
    def rewrite_batch(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                rewrite(text.as_py(), edits.as_py())
                for text, edits in zip(texts, edit_lists)
            ),
            pa.string(),
        )

    return rewrite_batch(text_col, edits_col)
