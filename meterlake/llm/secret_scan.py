"""Scan documents for credentials with regular expressions, prefiltered by a trigram index."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.trigram_index import (
    id_bit,
    id_block,
    find_matching_blocks,
    build_trigram_index,
)
from meterlake.llm.trigram_queries import MATCH_ALL, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    The pattern must use regex syntax common to Java and Python and must not match the empty string.
    ``group`` is the capture group holding the secret and must end where the match ends. Matches are
    leftmost and non-overlapping. Secrets shorter than ``min_length`` are filtered out after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Additional rules for credentials with publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("bearer", r"Bearer ([A-Za-z0-9._~+/=-]{20,})", 1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1, 3),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret with ``doc_id``, ``kind`` and its [``start``, ``end``) span in code points.

    ``match_start`` is the offset of the full match, including any name the secret is assigned to.
    ``index`` is the stored output of :func:`build_trigram_index` for ``docs``, built on the fly if omitted.
    Rules with no required trigrams run on every text. Secrets of different kinds may overlap.

    Null and empty texts produce no rows, and long texts are scanned in full. Duplicate rows count once,
    and null or non-unique ids are passed through. Empty input gives empty output. Other columns are ignored.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if len(queries) != len(rules) or not rules:
        raise ValueError("Give one rule or more, each of a kind of its own")
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    blocks = find_matching_blocks(
        build_trigram_index(docs) if index is None else index, indexed_queries
    )
    texts = docs.select(
        "doc_id", "text", id_block(F.col("doc_id")).alias("block")
    ).join(blocks, "block", "left")

    def is_candidate(rule: SecretRule) -> Column:
        if rule.kind not in indexed_queries:
            return F.lit(True)
        return F.col("candidates")[rule.kind].bitwiseAND(id_bit(F.col("doc_id"))) != 0

    rule_cols = [
        F.when(
            is_candidate(rule), F.when(F.col("text").rlike(rule.pattern), _pieces(rule))
        )
        for rule in rules
    ]
    matches = texts.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.array(*rule_cols).alias("per_rule"),
    )
    return _compute_match_offsets(
        matches.select("doc_id", "version", F.inline_outer(F.array_compact("per_rule")))
    )


def _pieces(rule: SecretRule) -> Column:
    """Build a struct with the lengths of each match, its secret and the gap since the previous match."""

    def element_lengths(parts: Column, name: str) -> Column:
        return F.transform(parts, lambda part: F.length(part)).alias(name)

    segment_lengths = F.arrays_zip(
        element_lengths(F.split("text", rule.pattern), "gap"),
        element_lengths(F.regexp_extract_all("text", F.lit(rule.pattern), 0), "match"),
        element_lengths(
            F.regexp_extract_all("text", F.lit(rule.pattern), rule.group), "secret"
        ),
    )
    return F.struct(
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.min_length).alias("least"),
        segment_lengths.alias("pieces"),
    )


def _compute_match_offsets(df: DataFrame) -> DataFrame:
    """Compute offsets as running sums of lengths, since Spark does not return the position of each match."""
    exploded = df.select(
        "doc_id",
        "version",
        "kind",
        "least",
        F.posexplode("pieces").alias("number", "piece"),
    )
    matches = exploded.where(F.col("piece.match").isNotNull()).distinct()
    window = Window.partitionBy("doc_id", "version", "kind").orderBy("number")
    with_end = matches.withColumn(
        "end", F.sum(F.col("piece.gap") + F.col("piece.match")).over(window)
    )
    secrets = with_end.where(F.col("piece.secret") >= F.col("least"))
    start = F.col("end") - F.col("piece.secret")
    match_start = F.col("end") - F.col("piece.match")
    return secrets.select(
        "doc_id", "kind", start.alias("start"), "end", match_start.alias("match_start")
    )
