"""Tests for word hashing, and for banded alignment and LCS against a reference edit distance."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.alignment import SubsequenceMatcher, is_within_edit_distance
from meterlake.llm.words import hash_words

SEQUENCES = st.lists(st.integers(0, 3), max_size=30)
thorough_settings = settings(deadline=None, database=None, max_examples=200)


def reference_edit_distance(left, right, substitution=1):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + substitution * (a != b),
                )
            )
    return row[-1]


@thorough_settings
@given(SEQUENCES, SEQUENCES)
def test_banded_edit_distance_threshold_matches_reference(left, right):
    distance = reference_edit_distance(left, right)
    pair = (np.array(left, np.uint32), np.array(right, np.uint32))
    assert is_within_edit_distance(*pair, distance) and not is_within_edit_distance(
        *pair, distance - 1
    )


@thorough_settings
@given(SEQUENCES, SEQUENCES)
def test_longest_common_subsequence_matches_reference(left, right):
    indel_distance = reference_edit_distance(left, right, substitution=2)
    assert (
        2 * SubsequenceMatcher(left).common_length(right)
        == len(left) + len(right) - indel_distance
    )


def test_word_hashes_ignore_case_and_surrounding_punctuation():
    long = "donaudampfschifffahrt"
    texts = [f"Été, «{long}s» x—été", None, "?!", f"{long}n {long.upper()}S", "日本 本"]
    hashes, offsets = hash_words(pa.array(texts))
    assert offsets.tolist() == [0, 4, 4, 4, 6, 9]
    assert [hashes.tolist().index(word_hash) for word_hash in hashes.tolist()] == [
        0,
        1,
        2,
        0,
        4,
        1,
        6,
        7,
        7,
    ]
