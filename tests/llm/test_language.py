"""Tests for language identification: the n-gram kernel and accuracy on held-out texts."""

import math

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm import spectrum
from meterlake.llm.language import fit_language_model, filter_by_language
from meterlake.llm.spectrum import Landmarks, PresenceMatrix
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows, rows_of

# Three synthetic languages. The first two use the same set of letters.
SYLLABLES = {
    "aa": "ta ri no sek".split(),
    "bb": "at ir on kes".split(),
    "cc": "да ко ми лу".split(),
}


def sample(seeds, num_words):
    languages = list(SYLLABLES)
    return [
        (n, generate_text(n, num_words, SYLLABLES[languages[n % 3]]), languages[n % 3])
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        sample(range(150), 40)
        + make_edge_case_rows()
        + [(1, None, "zz"), (2, "123", "zz")]
    )
    return fit_language_model(
        make_documents_df(spark, rows), max_rows=90, n_landmarks=24
    )


def predict_languages(spark, model, rows):
    return (
        make_documents_df(spark, rows)
        .select("doc_id", model.predict("text").alias("best"))
        .select("doc_id", "best.*")
    )


@pytest.mark.parametrize("step", [5, 1000])
def test_kernel_matches_ngram_cosine_similarity(step, monkeypatch):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    monkeypatch.setattr(spectrum, "_POINTS_PER_STEP", step)
    texts = ["Banana bread", "ananas", "", "é", "Straße 😀 straße"]
    presence = PresenceMatrix.of(pa.array(texts), 4)
    landmarks = Landmarks(presence.bitmaps())
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in map(extract_ngrams, texts)]
        for a in map(extract_ngrams, texts)
    ]
    assert np.allclose(landmarks.kernel(presence), expected)
    coefficients = np.arange(10.0).reshape(5, 2)
    assert np.allclose(
        presence.matrix @ landmarks.combine(coefficients)[presence.features],
        expected @ coefficients,
    )


def test_predicts_language_of_held_out_texts(spark, model):
    rows = sample(range(1000, 1150), 12)
    predictions_df = predict_languages(
        spark, model, [(doc_id, text.upper()) for doc_id, text, _ in rows]
    )
    assert model.languages == tuple(SYLLABLES)
    assert_rows(
        predictions_df.where("score > 0.5"),
        "doc_id lang",
        [(doc_id, lang) for doc_id, _, lang in rows],
    )


def test_long_text_is_not_truncated(spark, model):
    text = "- " * 300_000 + generate_text(0, 50, SYLLABLES["cc"])
    assert_rows(predict_languages(spark, model, [(1, text)]), "lang", [("cc",)])


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = rows_of(
        predict_languages(spark, model, [*make_edge_case_rows(), (1, "12 + 3²")])
    )
    assert len(predictions) == len(make_edge_case_rows()) + 1 and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert {row for row in predictions if row[1] == "und"} == {
        (n, "und", 0) for n in (1, 9000, 9001, 9002)
    }


def test_filter_drops_unknown_scripts_and_preserves_columns(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            *sample([2000], 20),
            sample([2001], 20)[0][:2],
            (1, None),
            (2, "日本語のテキスト"),
            (3, "42"),
        ],
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df, "doc_id lang score", [(2000, "cc", "extra"), (2001, "aa", "extra")]
    )


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert_rows(
        predict_languages(spark, empty_model, [(1, "text")]), "lang score", [("und", 0)]
    )
    assert rows_of(predict_languages(spark, model, [])) == []


def test_fits_on_single_distinct_example(spark):
    fitted_model = fit_language_model(
        make_documents_df(spark, [(1, "only text", "en")] * 2)
    )
    assert_rows(
        predict_languages(spark, fitted_model, [(1, "text")]), "lang score", [("en", 1)]
    )
