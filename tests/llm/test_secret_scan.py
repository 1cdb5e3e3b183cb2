"""Tests for secret scanning against a Python regex reference. All credentials are fake test data."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from meterlake.llm.trigram_index import find_matching_blocks, build_trigram_index
from meterlake.llm.trigram_queries import MATCH_ALL, build_trigram_query
from meterlake.workspace import materialize_as_table
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows, get_physical_plan, rows_of

RULES = BASE_RULES + FORMAT_RULES
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FRAGMENTS = [
    *"password PassWd SECRET token api_key apikey = : \" ' abc 0123456789ab é 😀 AKIA , K".split(),
    *[
        " ",
        "\n",
        "=",
        FAKE_AWS_ACCESS_KEY,
        "ghp_" + "x" * 36,
        "Bearer ",
        "db://me:made-up@host",
        "xoxb-" + "0" * 10,
    ],
]


def reference_secret_scan(rows, rules=RULES):
    return [
        (doc_id, rule.kind, *match.span(rule.group))
        for doc_id, text in set(rows)
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, subquery) for subquery in query.parts
    )


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES),
        r"ab(cd)*ef|x[^y]z",
        r"(abc|d)+e{2,3}[fg]?hi",
        r"a(bcd){2,}\d.ef",
    ],
)
@settings(deadline=None, database=None, max_examples=15)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(
        st.from_regex(
            re.compile(pattern, re.ASCII), alphabet=st.characters(codec="ascii")
        )
    )
    assert matches_query(text, build_trigram_query(pattern))


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query(r"AKIA\w+|to?p").trigrams() == set()
    assert build_trigram_query(r"AKIA\w+|api_?k").trigrams() == {
        "aki",
        "kia",
        "api",
        "pi_",
        "i_k",
        "pik",
    }


def test_posting_lists_are_intersected(spark):
    docs_df = make_documents_df(
        spark, [(0, "khaki"), (1, "Akia"), (2, "kia"), (63, "kia aki"), (64, "none")]
    )
    blocks_df = find_matching_blocks(
        build_trigram_index(docs_df), {"key": build_trigram_query("AKIA.")}
    )
    assert rows_of(blocks_df, "block", "candidates.key") == [(0, -(2**63) + 2)]


def test_scan_matches_reference_implementation(spark):
    rows = [(n, "".join(Random(n).choices(FRAGMENTS, k=n % 90))) for n in range(400)]
    rows += [
        (500, "token=token: abcdef"),
        (501, f"{generate_text('long', 60_000)} {FAKE_AWS_ACCESS_KEY}"),
        (502, f"{FAKE_AWS_ACCESS_KEY} " * 5000),
    ]
    rows += [
        (503, FAKE_AWS_ACCESS_KEY),
        (503, FAKE_AWS_ACCESS_KEY),
        (503, f" {FAKE_AWS_ACCESS_KEY}"),
        (None, FAKE_AWS_ACCESS_KEY),
        (-70, FAKE_AWS_ACCESS_KEY),
        *make_edge_case_rows(),
    ]
    assert len({kind for _, kind, _, _ in reference_secret_scan(rows)}) == 7
    assert_rows(
        find_secrets(make_documents_df(spark, rows)),
        "doc_id kind start end",
        reference_secret_scan(rows),
    )


def test_materialized_index_determines_candidate_documents(spark):
    rows = [(1, f"é {FAKE_AWS_ACCESS_KEY}"), (2, f"{FAKE_AWS_ACCESS_KEY} {'f' * 24}")]
    index_df = materialize_as_table(
        build_trigram_index(make_documents_df(spark, rows[:1])), "index"
    )
    assert_rows(
        find_secrets(make_documents_df(spark, rows), index=index_df),
        "doc_id kind",
        [(1, "access"), (2, "hex")],
    )


def test_rules_without_trigrams_need_no_postings(spark):
    secrets_df = find_secrets(make_documents_df(spark, [(1, "f" * 24)]), BASE_RULES[2:])
    assert_rows(secrets_df, "doc_id kind start end", [(1, "hex", 0, 24)])


def test_scan_uses_no_python_udfs_and_handles_empty_input(spark, capsys):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(
            find_secrets(make_documents_df(spark, make_edge_case_rows(9))), capsys
        ),
    )
    assert rows_of(find_secrets(make_documents_df(spark, []))) == []
