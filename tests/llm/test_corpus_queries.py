"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

import hashlib
import os
import re
import re
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterlake.llm import queries
from meterlake.llm.secret_scan import BASE_RULES
from meterlake.workspace import materialize_as_table
from tests.llm.test_quality import COUNT_COLUMNS, reference_quality_counts
from tests.llm.test_repeats import find_repeats_brute_force
from tests.llm.test_secret_scan import FRAGMENTS, reference_secret_scan
from tests.llm.test_token_shards import reference_token_ids, get_tokenizer_path
from tests.llm.texts import make_documents_df, perturb_text, make_edge_case_rows
from tests.support import assert_rows, rows_of


@pytest.fixture(scope="module")
def folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


def read(folder, table_name, *columns):
    return sorted(
        zip(
            *pq.read_table(Path(folder, f"{table_name}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(folder):
    return read(folder, "documents", "doc_id", "text")


def test_every_page_is_archived(spark, folder):
    expected = [
        (page_id, len(html.encode()))
        for page_id, html in read(folder, "pages", "page_id", "html")
    ]
    assert_rows(
        queries.warc_round_trip(spark, folder), "page_id payload_bytes", expected
    )


def test_predicts_language_of_held_out_documents(spark, folder):
    labels = dict(read(folder, "documents", "doc_id", "lang"))
    predictions = dict(
        rows_of(
            queries.language_predictions(spark, folder).where("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert set(predictions) == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert (
        np.mean([labels[doc_id] == lang for doc_id, lang in predictions.items()])
        >= 0.95
    )


def test_replaces_pii_and_leaves_other_documents_unchanged(spark, folder, texts):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    actual = dict(rows_of(queries.pseudonymised_texts(spark, folder), "doc_id", "text"))
    assert any(pii_pattern.search(text) for _, text in texts)
    for doc_id, text in texts:
        pii_values = pii_pattern.findall(text)
        assert not any(value in actual[doc_id] for value in pii_values) and (
            pii_values or actual[doc_id] == text
        )


def test_flags_only_documents_quoting_benchmark_as_contaminated(spark, folder, texts):
    items = [" ".join(text.split()) for (text,) in read(folder, "benchmark", "text")]
    expected = [
        (doc_id, any(item in " ".join(text.split()) for item in items))
        for doc_id, text in texts
    ]
    assert_rows(queries.benchmark_leaks(spark, folder), "doc_id contaminated", expected)


def test_repeated_passage_digests_match_reference(spark, folder, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in find_repeats_brute_force(texts, 50)
    ]
    assert_rows(
        queries.repeated_passages(spark, folder),
        "doc_id n_bytes n_removed n_spans kept_sha256",
        expected,
    )


def test_secret_span_digests_match_reference(spark, folder, texts):
    kinds = [rule.kind for rule in BASE_RULES]
    expected = []
    for row in texts:
        matches = sorted(
            reference_secret_scan([row]),
            key=lambda span: (span[2], kinds.index(span[1])),
        )
        spans, counts = ",".join(
            f"{kind}:{start}:{end}" for _, kind, start, end in matches
        ), Counter(span[1] for span in matches)
        expected.append(
            (
                row[0],
                *(counts[kind] for kind in kinds),
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
            )
        )
    assert_rows(
        queries.secret_spans(spark, folder),
        "doc_id n_assign n_access n_hex base_sha256 spans",
        expected,
    )


def test_base_rule_spans_cover_full_regex_matches(spark, tmp_path):
    # The credentials and the garbled texts are synthetic test data.
    fragments = [
        *FRAGMENTS,
        "token=",
        "Secret' : '",
        *"\0\r\t\u0130\u017f\u212a\u0307\u2028\ufeff\U00010400",
    ]
    rows = [
        ((n - 150) * 7**15, "".join(Random(n).choices(fragments, k=n)))
        for n in range(300)
    ]
    rows += [
        (1, f'é token = "{"f" * 24}"'),
        (2, None),
        (3, f"AKIA{'A' * 15} {'f' * 23} token=short"),
    ]
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = []
    for doc_id, text in rows:
        matches = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(matches, key=lambda span: span[1])
        )
        counts = Counter(span[0] for span in matches)
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in rules),
                hashlib.sha256(spans.encode()).hexdigest(),
            )
        )
    docs = make_documents_df(spark, rows).withColumns(
        {"lang": F.lit("en"), "source": F.lit("web")}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = materialize_as_table(
        queries.secret_spans(spark, str(tmp_path)), "digests"
    )
    assert_rows(
        digests, "doc_id n_assign n_access n_hex", [row[:4] for row in expected]
    )
    assert_rows(digests.where("doc_id = 1"), "spans", [("assign:2:35,hex:11:35",)])
    assert_rows(digests, "doc_id n_assign n_access n_hex base_sha256", expected)


def test_mixture_token_shares_approximate_domain_weights(spark, folder):
    token_counts = dict(
        rows_of(queries.mixed_sources(spark, folder).groupBy("domain").sum("n_tokens"))
    )
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.05)


def test_quality_filter_agrees_with_labels(spark, folder, texts):
    quality_df = queries.quality_verdicts(spark, folder)
    assert_rows(
        quality_df, COUNT_COLUMNS, [reference_quality_counts(*row) for row in texts]
    )
    predictions = dict(rows_of(quality_df, "doc_id", "kept"))
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in read(folder, "labels", "doc_id", "quality")
            ]
        )
        > 0.85
    )


def test_token_id_checksums_match_reference(spark, folder, texts):
    start, expected = 0, []
    for (doc_id, _), ids in zip(
        texts, reference_token_ids(get_tokenizer_path(), [text for _, text in texts])
    ):
        expected.append(
            (
                doc_id,
                start,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 0], "<u4").tobytes()),
            )
        )
        start += len(ids) + 1
    assert_rows(
        queries.packed_token_ids(spark, folder),
        "doc_id start n_tokens ids_crc32",
        expected,
    )


def test_each_stage_removes_its_injected_document(spark, folder):
    rows = read(folder, "documents", "doc_id", "text", "lang", "source")
    _, source_text, lang, _ = max(rows, key=lambda row: len(set(row[1].split())))
    (benchmark_text,) = max(
        read(folder, "benchmark", "text"), key=lambda row: len(row[0])
    )
    injected_rows = [
        (5001, "12 34", "en"),
        (5002, perturb_text(source_text, 80), lang),
        (5003, benchmark_text, "en"),
    ]
    docs = make_documents_df(spark, rows + injected_rows + make_edge_case_rows(5000))
    columns = docs.columns
    remaining_ids = [set(rows_of(docs, "doc_id"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_as_table(stage(spark, docs, folder), name)
        remaining_ids.append(set(rows_of(docs, "doc_id")))
    for (doc_id, *_), before, after in zip(
        injected_rows, remaining_ids, remaining_ids[1:]
    ):
        assert (doc_id,) in before - after and len(after) > 0.8 * len(before)
    assert remaining_ids[3] > remaining_ids[4] == remaining_ids[5] != set()


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(Path(folder, name)).slice(0, 0), tmp_path / name)
    assert (
        rows_of(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids_crc32") == []
    )
