"""Parity tests for rebuilt SentencePiece models against the sentencepiece library."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from marginwise.errors import InputError
from marginwise.llm import pieces
from marginwise.llm.piece_model import rebuild_tokenizer
from marginwise.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from marginwise.llm.word_encoding import get_vocabulary_path
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df

Piece = ModelProto.SentencePiece
FRAGMENTS = [
    *"  abc\n\t\0é▁😀",
    " " * 15,
    "the",
    "aaa",
    "ab",
    "<s>",
    "<unk>",
    "<0x41>",
    "[X]",
]


@pytest.fixture(scope="module")
def model_file():
    return get_vocabulary_path("piece_bpe_32k.model")


def generate_random_texts(fragments):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)]


def make_toy_model(model_type, byte_fallback, remove_extra_whitespaces):
    """Build a minimal SentencePiece model with synthetic pieces and scores."""
    model = ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    model.normalizer_spec.remove_extra_whitespaces = remove_extra_whitespaces
    model.pieces.add(piece="<unk>", type=Piece.UNKNOWN)
    model.pieces.add(piece="<s>", type=Piece.CONTROL)
    model.pieces.add(piece="[X]", type=Piece.USER_DEFINED)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=Piece.BYTE)
    texts = ["ab", "▁a", "th", "the", "▁the", "bc", "abc", *"▁abcthe"]
    for rank, text in enumerate(texts):
        model.pieces.add(piece=text, score=-2 - rank**0.7)
    return model


def test_pretrained_model_matches_sentencepiece_on_edge_cases(model_file):
    texts = generate_random_texts(FRAGMENTS)
    codec = PieceCodec(model_file.read_bytes())
    reference = SentencePieceProcessor(model_file=str(model_file))
    ids, parity = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert parity.false_count == 0
    assert codec.decode(ids).to_pylist() == reference.decode(ids.to_pylist())


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("tidy_spaces", [True, False])
def test_model_variants_match_sentencepiece(kind, byte_fallback, tidy_spaces):
    serialized = make_toy_model(kind, byte_fallback, tidy_spaces).SerializeToString()
    texts = generate_random_texts(FRAGMENTS)
    codec = PieceCodec(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    ids, parity = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert parity.false_count == 0
    ids_without_metaspace = [
        token_ids
        for token_ids, text in zip(ids.to_pylist(), texts, strict=True)
        if "▁" not in text
    ]
    assert codec.decode(
        pa.array(ids_without_metaspace)
    ).to_pylist() == reference.decode(ids_without_metaspace)


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("tidy_spaces", [True, False])
@pytest.mark.parametrize("marks_start", [True, False])
def test_models_with_precompiled_charsmap_match_sentencepiece(
    rules, tidy_spaces, marks_start
):
    normalizer_proto = SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    model = make_toy_model(TrainerSpec.UNIGRAM, True, tidy_spaces)
    model.pieces.add(piece="[Ｙ]", type=Piece.USER_DEFINED)
    spec = model.normalizer_spec
    spec.precompiled_charsmap = ModelProto.FromString(
        normalizer_proto
    ).normalizer_spec.precompiled_charsmap
    spec.add_dummy_prefix = marks_start
    serialized = model.SerializeToString()

    unnormalized_fragments = [
        *"AＡｃﬁ½™ﾊﾟ\xa0\u3000\u0301\u0323\u1100\u1161\u11a8\r\x01\u200b",
        "[Ｙ]",
    ]
    texts = generate_random_texts(FRAGMENTS + unnormalized_fragments)
    ids, parity = PieceCodec(serialized).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=serialized).encode(
        texts
    )
    assert parity.false_count == 0


def test_incorrectly_rebuilt_model_fails_parity_check(monkeypatch):
    original, corrupted = (
        make_toy_model(TrainerSpec.UNIGRAM, True, False) for _ in range(2)
    )
    next(piece for piece in corrupted.pieces if piece.piece == "▁the").score = -99
    monkeypatch.setattr(
        pieces, "rebuild_tokenizer", lambda _: rebuild_tokenizer(corrupted)
    )
    _, parity = PieceCodec(original.SerializeToString()).encode(
        pa.array(["ab the", "ab c"])
    )
    assert parity.to_pylist() == [False, True]


def test_rejects_word_models():
    with pytest.raises(InputError):
        rebuild_tokenizer(make_toy_model(TrainerSpec.WORD, False, False))


def test_edge_case_documents_round_trip(spark, model_file):
    rows = [*EDGE_CASE_DOCUMENTS, (9, "a▁b")]
    encoded = encode_pieces(make_documents_df(spark, rows), model_file)
    encode = SentencePieceProcessor(model_file=str(model_file)).encode
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    assert_rows_equal(
        encoded.withColumn("text", decode_pieces("ids", model_file)),
        [
            (
                doc_id,
                encode(text),
                len(encode(text)),
                True,
                "▁" not in text,
                text.replace("▁", " "),
            )
            for doc_id, text in texts
        ],
    )
    assert encode_pieces(make_documents_df(spark, []), model_file).isEmpty()


def test_decoding_skips_nulls_and_control_ids(spark, model_file):
    [token_id] = SentencePieceProcessor(model_file=str(model_file)).encode("the")
    ids = spark.sql(
        f"VALUES (array(1, {token_id}, NULL, 2)), (NULL), (array()) AS lists(ids)"
    )
    assert_rows_equal(
        ids.select(decode_pieces(col("ids"), model_file)), [("the",), ("",), ("",)]
    )
