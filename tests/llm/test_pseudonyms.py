"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic test data."""

import re

import pytest
import regex

from meterlake.llm.entities import identifiers, names, remove_overlaps
from meterlake.llm.person_names import FEMALE, GIVEN_NAMES, MALE, SURNAME
from meterlake.llm.pseudonyms import assign_surrogates, replace_personal_data
from meterlake.llm.surrogates import generate_surrogate, format_surrogate
from meterlake.schemas import TEXT, build_schema
from meterlake.sources.tables import create_small_df
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows, rows_of

KEY = b"test key"
PII_SAMPLES = {
    "Jo.Doe7@mail.example.com": "email",
    "иван@пример.рф": "email",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:7334": "ipv6",
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
    "378282246310005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "078-05-1120": "ssn",
    "+1 (202) 555-0142": "phone",
    "+44 20 7946 0958": "phone",
}


def shape(text):
    for pattern, placeholder in (
        (r"\p{Cyrillic}", "я"),
        (r"[A-Z]", "A"),
        (r"[a-z]", "a"),
        (r"[0-9]", "9"),
    ):
        text = regex.sub(pattern, placeholder, text)
    return text


def pseudonymize_texts(spark, rows, key=KEY):
    return dict(
        rows_of(
            replace_personal_data(make_documents_df(spark, rows), key), "doc_id", "text"
        )
    )


@pytest.mark.parametrize("original, kind", PII_SAMPLES.items())
def test_surrogate_is_valid_and_preserves_format(original, kind):
    (mention,) = remove_overlaps(list(identifiers(f"see {original}.")))
    assert mention[:3] == (4, 4 + len(original), kind)
    surrogate = format_surrogate(
        original, kind, generate_surrogate(KEY, kind, mention.identity, 0)
    )
    (surrogate_mention,) = remove_overlaps(list(identifiers(surrogate)))
    assert (
        surrogate_mention[:3] == (0, len(original), kind)
        and surrogate_mention.identity != mention.identity
    )
    assert kind == "ipv6" or shape(surrogate) == shape(original)
    assert (
        generate_surrogate(b"another key", kind, mention.identity, 0)
        != surrogate_mention.identity
    )


def test_no_false_positives_on_pii_like_text():
    text = "Version 1.2.3.4.5 of 2024-03-05 at 10:30:15, 378282246310006, 300.1.1.1, a@b. Mary had. Paul Paul"
    assert [*identifiers(text), *names(text)] == []


@pytest.mark.parametrize("name", ["mary", "john", "ольга", "иван", "ελένη", "ιωάννης"])
def test_given_name_surrogate_preserves_gender_and_script(name):
    dictionary_name, synthetic_name = (
        generate_surrogate(KEY, GIVEN_NAMES[name], name, attempt) for attempt in (0, 3)
    )
    script = next(
        script
        for script in ("Latin", "Cyrillic", "Greek")
        if regex.match(rf"\p{{{script}}}", name)
    )
    assert regex.fullmatch(rf"\p{{{script}}}+", dictionary_name + synthetic_name)
    assert (
        GIVEN_NAMES[dictionary_name]
        == GIVEN_NAMES[name]
        == (FEMALE if synthetic_name[-1] in "aаα" else MALE)
    )


def test_surname_surrogate_preserves_gendered_suffix():
    for attempt in range(4):
        assert generate_surrogate(KEY, SURNAME, "иванова", attempt).endswith("ова")
        assert generate_surrogate(KEY, SURNAME, "иванов", attempt).endswith("ов")


def test_all_mentions_of_entity_share_one_surrogate(spark):
    rows = [
        (1, "Mary Quill called +1 (202) 555-0142. Mary left."),
        (2, "Ask Dr. Quill (QUILL) on 202.555.0142"),
    ]
    texts = pseudonymize_texts(spark, rows)
    match = re.fullmatch(
        r"(\w+) (\w+) called \+1 \((...)\) (...)-(....)\. \1 left\.", texts[1]
    )
    given_name, surname, *phone_parts = match.groups()
    assert (
        texts[2] == f"Ask Dr. {surname} ({surname.upper()}) on {'.'.join(phone_parts)}"
    )
    assert (
        given_name != "Mary"
        and surname != "Quill"
        and phone_parts != ["202", "555", "0142"]
    )
    assert pseudonymize_texts(spark, rows[::-1]) == texts


def test_resolves_surrogate_collisions(spark):
    entities = [(kind, name) for name, kind in GIVEN_NAMES.items()]
    entities += [
        ("ipv4", f"1.{n // 81 + 1}.{n // 9 % 9 + 1}.{n % 9 + 1}") for n in range(200)
    ]
    assert len({generate_surrogate(KEY, *entity, 0) for entity in entities}) < len(
        entities
    )
    surrogates_df = assign_surrogates(
        create_small_df(spark, entities, build_schema(kind=TEXT, identity=TEXT)), KEY
    )
    mapping = dict(rows_of(surrogates_df, "identity", "surrogate"))
    assert len(mapping) == len(set(mapping.values()) - set(mapping)) == len(entities)


def test_edge_case_texts_without_pii_are_unchanged(spark):
    pseudonymized_df = replace_personal_data(
        make_documents_df(spark, make_edge_case_rows()), KEY
    )
    assert_rows(
        pseudonymized_df,
        "doc_id text entities",
        [(*row, []) for row in make_edge_case_rows()],
    )
    assert pseudonymize_texts(spark, []) == {}


def test_pseudonymizes_rows_with_duplicate_ids_null_ids_and_long_texts(spark):
    long_template = generate_text("long", 60_000) + " {}"
    rows = [
        (1, "at {}"),
        (1, "at {}"),
        (1, "{} again"),
        (None, "to {}"),
        (2, long_template),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text.format("192.0.2.17")) for doc_id, text in rows]
    )
    surrogate = generate_surrogate(KEY, "ipv4", "192.0.2.17", 0)
    expected = [(doc_id, text.format(surrogate)) for doc_id, text in rows]
    assert_rows(replace_personal_data(docs_df, KEY), "doc_id text", expected)
