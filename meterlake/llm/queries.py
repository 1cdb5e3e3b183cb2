"""``(spark, data_dir)`` entry points that run each corpus operator on a full table with default settings."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.corpus import read_table, repartition_small_input
from meterlake.llm.decontamination import find_leaks
from meterlake.llm.language import fit_language_model
from meterlake.llm.mixing import MixLevel, mix_corpus
from meterlake.llm.pseudonyms import replace_personal_data
from meterlake.llm.quality import fit_quality_rules, evaluate_quality
from meterlake.llm.repeats import remove_repeats
from meterlake.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from meterlake.llm.text_statistics import word_count
from meterlake.llm.token_shards import read_token_shards, write_token_shards
from meterlake.llm.warc import read_archive, write_archive
from meterlake.workspace import make_unique_path

logger = logging.getLogger(__name__)

# Fallback key that keeps trial runs reproducible. It provides no security.
PUBLIC_TRIAL_KEY = "trial"

# The default mix: the sources of each non-web domain, and the domain and language weights.
DOMAIN_SOURCES = {
    "books": ["src10", "src11", "src12", "src13", "src14"],
    "science": ["src15", "src16", "src17", "src18", "src19"],
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.3, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", "lang", "source"
        )
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _domain() -> Column:
    cases = (
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def default_mix() -> list[MixLevel]:
    """Return the domain, language and source levels, with sources weighted equally."""
    language_level = MixLevel(F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT)
    return [
        MixLevel(_domain(), DOMAIN_WEIGHTS),
        language_level,
        MixLevel(F.col("source")),
    ]


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each record's metadata."""
    archive_dir = make_unique_path(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    ]
    return read_archive(spark, archive_dir).select(columns)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(
        read_table(spark, data_dir, "documents").where(~held_out)
    )
    predictions = _read_documents(spark, data_dir).select(
        "doc_id", model.predict("text").alias("best")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best.lang").alias("lang_pred"),
        "best.score",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates derived from ``$SURROGATE_KEY``."""
    key = os.environ.get("SURROGATE_KEY")
    if not key:
        logger.warning(
            "SURROGATE_KEY is not set, so anyone can test guesses against these surrogates"
        )
    pseudonymised = replace_personal_data(
        _read_documents(spark, data_dir), (key or PUBLIC_TRIAL_KEY).encode()
    )
    n_entities = F.size("entities").cast("long").alias("n_entities")
    return pseudonymised.select(
        "doc_id", "text", n_entities, _format_spans(F.col("entities")).alias("spans")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, and count the matching items."""
    docs = _read_documents(spark, data_dir)
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("share").alias("lcs_share")
    )
    per_document = (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna(0, ["n_items", "lcs_share"])
    )
    return per_document.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "lcs_share"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; return removal counts and the remaining text's hash."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a hash for the base kinds, and spans for all kinds.

    For base kinds the span covers the full match, so an assignment's span starts at the variable name.
    """
    docs = _read_documents(spark, data_dir)
    kinds = [rule.kind for rule in BASE_RULES + FORMAT_RULES]
    base_kinds = kinds[: len(BASE_RULES)]
    start = (
        F.when(F.col("kind").isin(base_kinds), F.col("match_start"))
        .otherwise(F.col("start"))
        .alias("start")
    )
    span = F.struct(
        start,
        F.array_position(F.lit(kinds), F.col("kind")).alias("rank"),
        "kind",
        "end",
    )
    spans_by_doc = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(span)).alias("found"))
    )

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(
            F.coalesce("found", F.array()),
            lambda secret: secret.kind.isin(*selected_kinds),
        )

    per_document = docs.select("doc_id").join(spans_by_doc, "doc_id", "left")
    return per_document.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(filter_by_kind(*kinds)).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision list on the labelled documents and evaluate the quality of every document."""
    docs = _read_documents(spark, data_dir)
    evaluated = evaluate_quality(
        docs, fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the default mix with the corpus word count as budget; return one row per sampled document and epoch."""
    n_tokens = word_count("text")
    mixed = mix_corpus(
        _read_documents(spark, data_dir), default_mix(), n_tokens
    ).select("row.*", "epoch")
    return mixed.select(
        "doc_id",
        "epoch",
        _domain().alias("domain"),
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
    )


def token_round_trip(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as packed token ids using the byte-level vocabulary in ``$TOKENIZER_DIR``, and read them back."""
    shard_dir = make_unique_path(docs.sparkSession, "tokens")
    write_token_shards(
        docs,
        shard_dir,
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id=0,
    )
    tokens = read_token_shards(docs.sparkSession, shard_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum in bit-packed token shards."""
    return token_round_trip(read_table(spark, data_dir, "documents"))
