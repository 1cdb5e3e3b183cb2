"""Tests for bit-packed token shards: lossless round trips, random access and tokenizer parity."""

import io
import os
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterlake.llm import tokenizing
from meterlake.llm.bit_packing import (
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack,
    unpack,
)
from meterlake.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, rows_of

FRAGMENTS = [
    *"a Z é × ÷ ß я 日 😀 1 23 . , ! ' 's 'll 't <|endoftext|> <| the".split(),
    *" \n\t\r  \x00\x1c  ",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("bits", [1, 2, 7, 9, 15, 16, 17, 23, 31, 32])
def test_packs_ids_at_exact_bit_width(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 100), 2**bits - 1)
    assert pack(ids, bits) == sum(
        int(token_id) << bits * i for i, token_id in enumerate(ids)
    ).to_bytes(13 * bits, "little")
    assert unpack(pack(ids, bits), bits).tolist() == [*ids, 0, 0, 0]
    assert (required_bit_width(2**bits), required_bit_width(2**bits + 1)) == (
        bits,
        bits + 1,
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack(ids + 1, bits)


def test_range_reads_access_only_overlapping_blocks():
    ids = np.arange(1000, dtype=np.uint32)
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, bits=10, block_tokens=64)
    writer.add(np.array([3, 5]), ids[:300], np.array([0, 1, 300]))
    writer.add(np.array([8]), ids[300:], np.array([0, 700]))
    assert writer.finish() == (3, 1000)
    # Simulate corruption in the first block.
    buffer.getbuffer()[0] ^= 1
    reader = ShardReader(buffer)
    for start, stop in [(64, 64), (64, 128), (127, 129), (999, 1000), (1000, 1000)]:
        assert reader.ids(start, stop).tolist() == list(range(start, stop))
    assert reader.document(8).tolist() == list(range(300, 1000))
    with pytest.raises(ValueError, match="Block 0"):
        reader.document(3)
    with pytest.raises(KeyError):
        reader.document(4)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 500)
    encoder = tokenizing.TextEncoder(Path(get_tokenizer_path(name)).read_text())
    texts = ["".join(Random(n).choices(FRAGMENTS, k=n % 25)) for n in range(6000)]
    for batch in (texts[:3000], [None, ""], texts[2000:]):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(get_tokenizer_path(name), batch)


def test_documents_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        (n * 7 % 50, generate_text(n, 3 * n)) for n in range(50)
    ] + make_edge_case_rows()
    manifest_df = write_token_shards(
        make_documents_df(spark, rows),
        str(tmp_path),
        get_tokenizer_path(),
        end_id=0,
        block_tokens=256,
    )
    actual = rows_of(read_token_shards(spark, str(tmp_path)).orderBy("start"))
    doc_ids, starts, lengths, _ = zip(*actual)
    assert (
        manifest_df.count() > 1
        and doc_ids[0] is None
        and list(doc_ids[1:]) == sorted(doc_ids[1:])
    )
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    encoded = reference_token_ids(get_tokenizer_path(), [text for _, text in rows])
    expected = [
        (doc_id, len(ids) + 1, np.array([*ids, 0], "<u4").tobytes())
        for (doc_id, _), ids in zip(rows, encoded)
    ]
    assert_same_rows(
        [(doc_id, length, ids) for doc_id, _, length, ids in actual], expected
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_token_shards(
            make_documents_df(spark, []), str(tmp_path), get_tokenizer_path(), end_id=0
        ).count()
        == 0
    )
    assert rows_of(read_token_shards(spark, str(tmp_path))) == []
