"""Tests for benchmark decontamination: quote and paraphrase detection, and agreement with an exact SVD."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm.decontamination import drop_contaminated, find_leaks
from meterlake.llm.latent import Vocabulary, fit_latent_space
from meterlake.llm.words import hash_words
from meterlake.schemas import LONG, TEXT, build_schema
from meterlake.sources.tables import create_small_df
from tests.llm.texts import (
    make_documents_df,
    perturb_text,
    make_edge_case_rows,
    generate_text,
    generate_words,
)
from tests.support import assert_rows, rows_of

BENCHMARK_SCHEMA = build_schema(item_id=LONG, text=TEXT, answer=TEXT)
BENCHMARK_ITEMS = [
    (item_id, generate_text(f"item {item_id}", 12 + item_id)) for item_id in range(120)
]


def inside(seed, passage):
    return f"{generate_text(seed, 40 + seed % 16)} {passage} {generate_text(-seed - 0.5, 50)}"


def leaks(spark, rows, items, **options):
    return find_leaks(
        make_documents_df(spark, rows),
        create_small_df(spark, items, BENCHMARK_SCHEMA),
        **options,
    )


def test_latent_space_is_spanned_by_leading_singular_vectors(spark):
    topics = [[f"t{topic}w{word}" for word in range(20)] for topic in range(4)]
    texts = [" ".join(Random(n).choices(topics[n % 4], k=32)) for n in range(200)]
    vocabulary = Vocabulary(np.unique(hash_words(pa.array(texts))[0]))
    rows = vocabulary.terms(pa.array(texts))[0].reshape(-1, 32)
    space = fit_latent_space(
        make_documents_df(spark, list(enumerate(texts))),
        vocabulary,
        rows[:1],
        rank=4,
        seed=0,
    )

    counts = np.array([np.bincount(row, minlength=80) for row in rows])
    idf = 1 + np.log(201 / (1 + (counts > 0).sum(axis=0)))
    exact_vectors = np.linalg.svd(np.vstack([counts, 80 * counts[:1]]) * idf).Vh[:4]
    assert np.allclose(space.idf[:-1], idf)
    assert (
        np.linalg.svd(exact_vectors @ (space.term_vectors[:-1] / idf[:, None])).S.min()
        > 0.9
    )


@pytest.mark.parametrize(
    "options", [{}, {"rank": 96}, {"block_characters": 35_000}], ids=str
)
def test_detects_quotes_and_paraphrases_without_false_positives(spark, options):
    rows = [
        (n, inside(n, text.upper() if n % 2 else perturb_text(text, 6, n)))
        for n, text in BENCHMARK_ITEMS
    ]
    rows += [
        (1000 + n, inside(n, " ".join(reversed(text.split()))))
        for n, text in BENCHMARK_ITEMS
    ]
    assert_rows(
        leaks(spark, rows, BENCHMARK_ITEMS, **options),
        "doc_id item_id",
        [(n, n) for n, _ in BENCHMARK_ITEMS],
    )


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = generate_words("question", 20)
    paraphrase = " ".join(
        word if i % 5 < 3 else "else" for i, word in enumerate(question)
    )
    rows = [
        (1, inside(1, f"{paraphrase} It is Forty-Two.")),
        (2, inside(2, paraphrase)),
        (3, inside(3, "forty two")),
    ]
    leaks_df = leaks(spark, rows, [(7, " ".join(question), "forty two")])
    assert_rows(leaks_df, "doc_id item_id share answered", [(1, 7, 0.6, True)])


def test_drops_contaminated_rows_and_keeps_edge_case_rows(spark):
    item = BENCHMARK_ITEMS[20][1]
    items = [
        (1, item),
        (1, item),
        (None, BENCHMARK_ITEMS[9][1]),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    rows = [
        (1, item),
        (1, item),
        (2, f"{generate_text('filler', 60_000)} {item}"),
        (3, BENCHMARK_ITEMS[9][1]),
    ]
    docs = make_documents_df(spark, rows + make_edge_case_rows())
    leaks_df = find_leaks(
        docs, create_small_df(spark, items, BENCHMARK_SCHEMA).drop("answer")
    )
    assert_rows(leaks_df, "doc_id item_id", [(1, 1), (1, 1), (2, 1), (3, None)])
    assert_rows(
        drop_contaminated(docs, leaks_df),
        "doc_id text leaking",
        [(*row, "extra") for row in make_edge_case_rows()],
    )


@pytest.mark.parametrize(
    "rows, items",
    [
        ([], BENCHMARK_ITEMS[:2]),
        (BENCHMARK_ITEMS[:2], []),
        ([(1, None)], BENCHMARK_ITEMS[:2]),
    ],
)
def test_empty_inputs_produce_no_leaks(spark, rows, items):
    assert rows_of(leaks(spark, rows, items)) == []
