"""SentencePiece encoding and decoding with ``tokenizers``, validated against ``sentencepiece``."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from marginwise.llm.batches import map_texts
from marginwise.llm.piece_model import (
    SPACE_MARKER,
    rebuild_character_map,
    rebuild_tokenizer,
    get_text_piece_scores,
)
from marginwise.llm.word_encoding import (
    SEPARATOR,
    DictionaryEncodedTexts,
    make_batch_encoder,
    encode_texts,
    encode_joined_words,
    set_tokenizer_threads,
)
from marginwise.workers import ship_library

_ENCODED_TYPE = pa.struct(
    {"ids": pa.list_(pa.int32()), "parity": pa.bool_(), "round_trip": pa.bool_()}
)
_DECODE_BATCH_SIZE = 64


class PieceCodec:
    """A rebuilt SentencePiece tokenizer with parity checks against the reference implementation."""

    def __init__(self, serialized: bytes) -> None:
        model = ModelProto.FromString(serialized)
        reference = SentencePieceProcessor(model_proto=serialized)
        self._tokenizer = rebuild_tokenizer(model)
        encode = make_batch_encoder(self._tokenizer)
        apply_char_map = rebuild_character_map(model)
        self._encoders = (
            lambda texts: encode(list(map(apply_char_map, texts))),
            partial(reference.encode, num_threads=1),
        )
        self._separator_id = (
            reference.encode(SEPARATOR)[-1]
            if _encodes_words_independently(model)
            else None
        )

    def encode(self, texts: pa.StringArray) -> tuple[pa.ListArray, pa.BooleanArray]:
        """Return each text's token ids and whether they match the reference implementation."""
        if self._separator_id is None:
            ids, reference_ids = (
                encode_texts(texts, encode) for encode in self._encoders
            )
        else:
            prefix = pc.if_else(pc.equal(texts, ""), "", " ")
            words = DictionaryEncodedTexts.of(
                pc.binary_join_element_wise(prefix, texts, ""), _starts_word
            )
            ids, reference_ids = (
                words.spell_out(
                    encode_joined_words(words.distinct, encode, self._separator_id)
                )
                for encode in self._encoders
            )
        parity = [
            a.values.equals(b.values) for a, b in zip(ids, reference_ids, strict=True)
        ]
        return ids, pa.array(parity, pa.bool_())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids. Null lists become empty strings; null ids are skipped."""
        texts = []
        for start in range(0, len(ids), _DECODE_BATCH_SIZE):
            id_lists = [
                row.values.drop_null().to_numpy().tolist() if row.is_valid else []
                for row in ids[start : start + _DECODE_BATCH_SIZE]
            ]
            texts += self._tokenizer.decode_batch(id_lists, skip_special_tokens=False)
        return pa.array(texts, pa.string())


def encode_pieces(
    docs: DataFrame, model_file: str | Path, threads: int = 2
) -> DataFrame:
    """Tokenize documents with a SentencePiece model.

    Returns ``doc_id``, ``ids``, ``n_tokens``, ``parity`` and ``round_trip`` for each document.
    Each task encodes its batches on ``threads`` threads; no shuffle is needed. ``parity`` is true
    if the sentencepiece library produces the same ids, and ``round_trip`` is true if they decode to
    the exact input. The round trip fails when encoding is lossy: if normalisation changes the text,
    or if the text contains the space marker U+2581.

    Null or empty texts produce no ids, and long texts are not truncated. Control piece names are
    encoded as ordinary text. Duplicate rows and rows with null ids are preserved. Other columns are
    ignored, and empty input returns no rows.
    """
    serialized = _read_model(model_file)

    def encode(texts: pa.StringArray) -> pa.Array:
        set_tokenizer_threads(threads)
        codec = _get_codec(serialized)
        ids, parity = codec.encode(texts)
        round_trip = pc.equal(codec.decode(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, parity, round_trip], fields=list(_ENCODED_TYPE)
        )

    encoded = docs.select(
        "doc_id", map_texts("text", encode, _ENCODED_TYPE).alias("encoded")
    )
    n_tokens = size("encoded.ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "encoded.ids", n_tokens, "encoded.parity", "encoded.round_trip"
    )


def decode_pieces(
    ids: Column | str, model_file: str | Path, threads: int = 2
) -> Column:
    """Decode a column of token id arrays to text.

    Null arrays decode to empty strings. Null ids and control ids are skipped.
    """
    serialized = _read_model(model_file)
    ship_library(SparkSession.active())

    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        set_tokenizer_threads(threads)
        return map(_get_codec(serialized).decode, arrays)

    return arrow_udf(decode, "string")(ids)


@lru_cache(maxsize=1)
def _get_codec(serialized: bytes) -> PieceCodec:
    return PieceCodec(serialized)


def _read_model(model_file: str | Path) -> bytes:
    """Read and validate the model, so an unsupported one fails on the driver, not in every task."""
    serialized = Path(model_file).read_bytes()
    rebuild_tokenizer(ModelProto.FromString(serialized))
    return serialized


def _encodes_words_independently(model: ModelProto) -> bool:
    """Return whether every word encodes to the same ids regardless of the surrounding text."""
    spec = model.normalizer_spec
    return (
        model.trainer_spec.byte_fallback
        and spec.add_dummy_prefix
        and not spec.precompiled_charsmap
        and not spec.remove_extra_whitespaces
        and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER)
            or (SEPARATOR in piece and len(piece) > 1)
            for piece in get_text_piece_scores(model)
        )
    )


def _starts_word(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Flag the first space of each run, unless it may follow a literal space marker in the text."""
    return (
        (after == ord(" "))
        & (before != ord(" "))
        & (before != SPACE_MARKER.encode()[-1])
    )
