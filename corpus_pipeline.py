"""Five-stage pipeline that converts raw documents into packed token ids.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last return rows of ``docs`` with their columns preserved, and all accept an
empty table. See each operator for how it handles nulls, duplicates and long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm.corpus import read_table, repartition_small_input
from meterlake.llm.decontamination import drop_contaminated, find_leaks
from meterlake.llm.language import fit_language_model, filter_by_language
from meterlake.llm.mixing import mix_corpus
from meterlake.llm.near_duplicates import duplicate_classes, keep_one_per_class
from meterlake.llm.queries import default_mix, token_round_trip
from meterlake.llm.text_statistics import word_count
from meterlake.workspace import materialize_as_table

# Fraction of the remaining words sampled by the mixing stage.
MIX_CORPUS_FRACTION = 0.6

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_for_python_udfs(docs: DataFrame) -> DataFrame:
    """Repartition small inputs across cores and use small Arrow batches unless already configured.

    Executors and their Python workers retain the buffers of their largest batch across stages.
    """
    conf = docs.sparkSession.conf
    conf.set(ARROW_BATCH_BYTES, conf.get(ARROW_BATCH_BYTES, "4m"))
    return repartition_small_input(docs)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on ``lang``, keep confidently classified documents and fill in missing labels."""
    return filter_by_language(_prepare_for_python_udfs(docs), fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return keep_one_per_class(docs, duplicate_classes(_prepare_for_python_udfs(docs)))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase an item in the ``benchmark`` table."""
    return drop_contaminated(
        docs,
        find_leaks(
            _prepare_for_python_udfs(docs), read_table(spark, sf_dir, "benchmark")
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default source mix by word count, capped at one epoch so no document repeats."""
    return mix_corpus(
        docs,
        default_mix(),
        word_count("text"),
        corpus_share=MIX_CORPUS_FRACTION,
        max_epochs=1,
    ).select("row.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return each document's location, length and checksum."""
    return token_round_trip(_prepare_for_python_udfs(docs))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    return docs
