"""Tests for LCP array construction and substring deduplication against brute-force references."""

from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.bwt import compute_lcp_array, sort_rotations
from meterlake.llm.repeats import remove_repeats
from tests.llm.texts import (
    make_documents_df,
    perturb_text,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, rows_of


def find_repeats_brute_force(rows, min_bytes):
    encoded_docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, data in sorted(encoded_docs, key=lambda row: row[1]):
        for i in range(len(data) - min_bytes + 1):
            first_seen_rank.setdefault(data[i : i + min_bytes], rank)
    for doc_id, rank, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - min_bytes + 1):
            if first_seen_rank[data[i : i + min_bytes]] < rank:
                duplicate_mask[i : i + min_bytes] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, min_bytes=50, **options):
    deduplicated_df = remove_repeats(
        make_documents_df(spark, rows), min_bytes=min_bytes, **options
    )
    assert_rows(
        deduplicated_df,
        "doc_id n_bytes spans kept",
        list(find_repeats_brute_force(rows, min_bytes)),
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_lcp_array_matches_brute_force_up_to_limit(symbols, copies, limit):
    text = np.array(symbols * copies, np.uint8)
    rotations = sorted(
        np.resize(np.roll(text, -i), limit).tobytes() for i in range(len(text))
    )
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(rotations))]
    assert (
        compute_lcp_array(text[sort_rotations(text, limit) - 1], limit).tolist()
        == expected
    )


def test_removes_50_byte_repeats_and_keeps_49_byte_repeats(spark):
    passage_50_bytes = "é" * 5 + "0123456789abcdefghijklmnopqrstuvwxyzABCD"
    rows = [
        (2, f"<{passage_50_bytes}>"),
        (1, f"({passage_50_bytes}){passage_50_bytes}"),
        (3, passage_50_bytes[:-1]),
        (4, passage_50_bytes[-1] + passage_50_bytes * 2),
    ]
    expected = [
        (2, b"<>"),
        (1, rows[1][1].encode()),
        (3, passage_50_bytes[:-1].encode()),
        (4, b"D"),
    ]
    assert_rows(remove_repeats(make_documents_df(spark, rows)), "doc_id kept", expected)


@pytest.mark.parametrize(
    "options", [{}, {"block_bytes": 20_000, "crowded_bytes": 600}], ids=str
)
def test_shared_passages_duplicates_and_edge_cases_match_brute_force(spark, options):
    passage = generate_text("passage", 60)
    base_text = generate_text("base", 400)
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(-n - 0.5, 20)}"
        for n in range(60)
    ]
    texts += (
        [base_text] * 20
        + [perturb_text(base_text, 25, n) for n in range(20)]
        + ["ab " * n for n in (10, 40, 30_000, 90)]
    )
    texts += [generate_text("nameless", 30), generate_text("long", 30_000)[-5000:]]
    Random(1).shuffle(texts)
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows(30_000)], **options
    )


@pytest.mark.parametrize("min_bytes", [1, 11, 17])
def test_random_texts_match_brute_force(spark, min_bytes):
    rows = [(n, "".join(Random(n).choices("ab", k=7 * n))) for n in range(60)]
    assert_matches_brute_force(spark, rows, min_bytes, crowded_bytes=2000)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_when_no_text_reaches_min_bytes(spark, rows):
    assert rows_of(remove_repeats(make_documents_df(spark, rows)), "spans") == [
        ([],)
    ] * len(rows)
