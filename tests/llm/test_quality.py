"""Tests for quality rules: counts against a Python reference, and learned rules on held-out data."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from meterlake.llm.decision_lists import Condition, DecisionList, learn_decision_list
from meterlake.llm.quality import fit_quality_rules, evaluate_quality
from meterlake.schemas import LONG, build_schema
from meterlake.sources.tables import create_small_df
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows, get_physical_plan, rows_of

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)
LABELS_SCHEMA = build_schema(doc_id=LONG, quality=LONG)


def reference_quality_counts(doc_id, text):
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    counts = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        doc_id,
        len(words),
        *counts,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_counts_match_reference_implementation(spark, capsys):
    fragments = [
        "a ",
        "b ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        " ",
        "\x0b",
        "é😀",
        "#|",
        " ",
        "\x1f",
    ]
    rows = [
        (n, "".join(Random(n).choices(fragments, k=n))) for n in range(300)
    ] + make_edge_case_rows()
    rows.append((300, f"{generate_text('twice', 20_000)}\n" * 2))
    quality_df = evaluate_quality(make_documents_df(spark, rows), DecisionList(()))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(quality_df, capsys)
    )
    assert_rows(
        quality_df, COUNT_COLUMNS, [reference_quality_counts(*row) for row in rows]
    )


def test_applies_base_rule_thresholds_and_reports_first_matching_learned_rule(spark):
    def make_text(num_unique_words, repeated_phrase=""):
        return " ".join(
            [
                repeated_phrase,
                *(f"w{n}" for n in range(num_unique_words)),
                repeated_phrase,
            ]
        )

    rules = DecisionList(
        ((Condition("words", True, 70),), (Condition("words", True, 60),))
    )
    texts = [
        make_text(9),
        make_text(10),
        *(make_text(n, "a b c d e") for n in (40, 39)),
        make_text(61),
        make_text(71),
    ]
    expected = [
        (False, None),
        (True, None),
        (True, None),
        (False, None),
        (False, "words > 60"),
        (False, "words > 70"),
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, list(enumerate(texts))), rules
    )
    assert rows_of(quality_df.orderBy("doc_id"), "kept", "rule") == expected


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(0)
    train, holdout = (dict(zip("xyzn", rng.random((4, 3000)))) for _ in range(2))

    def compute_labels(features):
        return (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)

    rules = learn_decision_list(
        train, compute_labels(train) ^ (rng.random(3000) < 0.03)
    ).rules
    predictions = np.any(
        [
            np.all([condition.holds(holdout) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predictions == compute_labels(holdout)).mean() > 0.98 and sum(
        map(len, rules)
    ) <= 16


def test_learned_rules_generalize_to_unlabeled_documents(spark):
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", "## ")]
    docs_df = make_documents_df(
        spark,
        [(n, transforms[n % 5](generate_text(n, 20 + n % 70))) for n in range(400)]
        + make_edge_case_rows(99),
    )
    labels = [(n, int(n % 5 < 3)) for n in range(200)] + [
        (3, 1),
        (9000, 0),
        (9004, 1),
        (None, 0),
        (1, None),
    ]
    quality_df = evaluate_quality(
        docs_df,
        fit_quality_rules(
            docs_df, create_small_df(spark, labels, LABELS_SCHEMA), max_rows=150
        ),
    )
    assert_rows(
        quality_df.where("doc_id between 200 and 399"),
        "doc_id kept",
        [(n, n % 5 < 3) for n in range(200, 400)],
    )


@pytest.mark.parametrize("count, quality", [(0, 0), (9, 0), (9, 1)])
def test_learns_no_rules_from_empty_or_single_class_labels(spark, count, quality):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 20)) for n in range(count)]
    )
    rules = fit_quality_rules(
        docs_df,
        create_small_df(spark, [(n, quality) for n in range(count)], LABELS_SCHEMA),
    )
    assert rows_of(evaluate_quality(docs_df, rules), "kept") == [(True,)] * count
