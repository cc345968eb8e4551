"""Test range coder round trips, and compare token files with the tokenizers library's output."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from marginwise.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from marginwise.llm.token_files import TextEncoder, read_token_files, write_token_files
from marginwise.llm.word_encoding import get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose

RNG = np.random.default_rng(0)
TOKEN_STREAMS = {
    "empty": [],
    "single": [MAX_ID],
    "constant": [7] * 20_000,
    "uniform": RNG.integers(0, MAX_ID, 100_001),
    "skewed": RNG.zipf(1.3, 50_000) % 50_000,
    "surprise_at_the_end": [0] * 5_000 + list(range(600)),
}
FRAGMENTS = [
    *" \n\t\r\0.,'1éàÅ×Z\xa0\u3000\x85",
    "  ",
    "the",
    "'s",
    "ll",
    "日本",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", TOKEN_STREAMS)
def test_token_streams_round_trip(name):
    ids = np.array(TOKEN_STREAMS[name], np.int64)
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


@settings(deadline=None, max_examples=40, database=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, MAX_ID), max_size=600))
def test_arbitrary_ids_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, np.int64))).tolist() == ids


def test_each_context_order_improves_compression():
    def measure_bits_per_token(*columns):
        ids = np.column_stack(columns).ravel()
        return 8 * len(encode_block(ids)) / len(ids)

    first, second = np.random.default_rng(1).integers(0, 32, (2, 100_000))
    assert measure_bits_per_token(first * (second == 0)) < 0.6
    # Without context modelling, these would take 6 and 6.6 bits per token.
    assert measure_bits_per_token(first, first + 32) < 3.6
    assert measure_bits_per_token(first, second + 32, (first + second) % 32 + 64) < 5


def test_decode_detects_corruption_at_any_offset():
    block = encode_block(np.arange(50))
    # Deliberately corrupt the block by flipping one bit at each byte offset in turn.
    corrupt_blocks = [
        block[:n] + bytes([block[n] ^ 1]) + block[n + 1 :] for n in range(len(block))
    ]
    for corrupt_block in [*corrupt_blocks, block[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library_on_full_texts(name):
    tokenizer_json = get_vocabulary_path(name).read_text(encoding="utf-8")
    rng = np.random.default_rng(2)
    fragment_indices = [
        rng.integers(0, len(FRAGMENTS), rng.integers(12)) for _ in range(5_000)
    ]
    texts = ["".join(FRAGMENTS[n] for n in indices) for indices in fragment_indices]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = TextEncoder(tokenizer_json, words_kept=1_000)
    for start, end in [(0, 100), (0, 100), (50, 3_000), (2_000, 5_000)]:
        actual = encoder.encode(pa.array(texts)[start:end]).to_pylist()
        assert actual == [encoding.ids for encoding in expected[start:end]]


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_DOCUMENTS, *enumerate(map(prose, range(60)))], []], ids=len
)
def test_token_files_contain_all_documents_in_order(
    spark, many_partitions, tmp_path, rows
):
    output_path = str(tmp_path / "tokens")
    vocab_path = get_vocabulary_path("byte_bpe_50k.json")
    write_token_files(
        make_documents_df(spark, rows),
        output_path,
        vocab_path,
        end_id=0,
        block_tokens=500,
    )
    stored_rows = read_token_files(spark, output_path).orderBy("start").collect()

    encode = Tokenizer.from_file(str(vocab_path)).encode
    expected = [(doc_id, [*encode(text or "").ids, 0]) for doc_id, text, *_ in rows]
    assert sorted([(row.doc_id, row.ids) for row in stored_rows], key=str) == sorted(
        expected, key=str
    )
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    expected_offsets = np.cumsum([0, *[len(row.ids) for row in stored_rows]])[:-1]
    assert [row.start for row in stored_rows] == expected_offsets.tolist()

    packed_df = read_token_files(spark, output_path, packed=True).select(
        "start", "n_tokens", crc32("ids")
    )
    assert sorted(packed_df.collect()) == [
        (row.start, len(row.ids), zlib.crc32(np.array(row.ids, "<u4")))
        for row in stored_rows
    ]


def test_duplicate_rows_are_written_by_multiple_tasks(spark, many_partitions, tmp_path):
    output_path = tmp_path / "tokens"
    vocab_path = get_vocabulary_path("byte_bpe_50k.json")
    write_token_files(
        make_documents_df(spark, [(None, "the")] * 900),
        str(output_path),
        vocab_path,
        end_id=0,
    )
    assert len(list(output_path.glob("part-*"))) >= 3
    stored_df = read_token_files(spark, str(output_path)).select("start", "n_tokens")
    assert sorted(stored_df.collect()) == [(2 * n, 2) for n in range(900)]
