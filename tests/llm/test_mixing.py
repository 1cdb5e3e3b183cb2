"""Tests for corpus mixing: hand-computed token budgets and document sampling."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterlake.llm.mixing import MixLevel, allocate_leaf_budgets, mix_corpus
from meterlake.llm.text_statistics import word_count
from tests.llm.texts import make_documents_df, make_edge_case_rows
from tests.support import assert_rows, get_physical_plan, rows_of


@pytest.fixture
def levels(spark):
    return [
        MixLevel(F.col("lang"), {"en": 3, "xx": 0}),
        MixLevel(F.col("source"), {"b": 2, "de/b": 1}),
    ]


@pytest.mark.parametrize(
    "supplies, wanted",
    [
        ((9000, 9000, 9000, 9000), (300, 600, 150, 150)),
        ((9000, 9000, 25, 9000), (300, 600, 50, 250)),
        ((9000, 9000, 25, 50), (350, 700, 50, 100)),
        ((9000, 200, 25, 0), (750, 400, 50, 0)),
        ((1, 2, 3, 4), (2, 4, 6, 8)),
    ],
    ids=[
        "plenty",
        "sibling steps in",
        "then the parent's sibling",
        "on two levels",
        "all run short",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, levels, supplies, wanted
):
    paths = [["en", "a"], ["en", "b"], ["de", "a"], ["de", "b"], ["xx", "a"]]
    leaves_df = spark.createDataFrame(
        zip(paths, (*supplies, 9000)), "leaf array<string>, supply long"
    )
    budgets_df = allocate_leaf_budgets(
        leaves_df, levels, budget=1200, corpus_share=1, max_epochs=2
    )
    assert_rows(budgets_df, "leaf budget", list(zip(paths, wanted)))


def test_each_leaf_samples_full_epochs_then_seeded_prefix(spark, levels, any_scale):
    rows = [
        (n, "w " * (1 + n % 9), "de" if n % 30 == 0 else "en", "a") for n in range(9000)
    ]
    docs_df = make_documents_df(spark, rows)

    def sample_documents(budget, seed=0):
        mixed_df = mix_corpus(
            docs_df, levels, word_count("text"), budget=budget, max_epochs=4, seed=seed
        )
        return rows_of(mixed_df, "row.doc_id", "epoch")

    sampled = sample_documents(12_000)
    token_counts = Counter()
    docs_per_epoch = defaultdict(Counter)
    for doc_id, epoch in sampled:
        token_counts[rows[doc_id][2]] += 1 + doc_id % 9
        docs_per_epoch[rows[doc_id][2]][epoch] += 1
    assert 9000 <= token_counts["en"] < 9009 and 3000 <= token_counts["de"] < 3009
    assert len(set(sampled)) == len(sampled) and set(docs_per_epoch["en"]) == {0}
    assert (
        docs_per_epoch["de"][0]
        == docs_per_epoch["de"][1]
        == 300
        > docs_per_epoch["de"][2]
        > 0
    )
    assert set(sampled) < set(sample_documents(30_000)) and set(sampled) != set(
        sample_documents(12_000, seed=1)
    )


def test_preserves_edge_case_rows_and_uses_no_python_udfs(spark, levels, capsys):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    mixed_df = mix_corpus(docs_df, levels, F.length("text"))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df, capsys))
    assert_rows(mixed_df.select("row.*"), " ".join(docs_df.columns), rows_of(docs_df))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "unwanted", "xx")]])
def test_mix_is_empty_without_weighted_tokens(spark, levels, rows):
    assert (
        rows_of(mix_corpus(make_documents_df(spark, rows), levels, word_count("text")))
        == []
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        MixLevel(F.col("lang"), {"en": -1})
