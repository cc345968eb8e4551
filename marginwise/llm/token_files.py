"""Write and read a corpus as range-coded token ids.

Token ids are grouped into ``range_coder`` blocks of whole documents. Each block is stored as a row
of an uncompressed Parquet file, along with its document ids and lengths. This lets Spark commit
the files on any file system and split them across tasks on read.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from marginwise.llm.batches import slice_by_bytes
from marginwise.llm.range_coder import CorruptBlockError, decode_block, encode_block
from marginwise.llm.text import to_valid_utf8
from marginwise.llm.word_encoding import (
    SEPARATOR,
    DictionaryEncodedTexts,
    make_batch_encoder,
    encode_texts,
    encode_joined_words,
    set_tokenizer_threads,
)
from marginwise.workers import Batches, map_batches

_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block": pa.binary(),
    }
)
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ž]+$"
_ACCENTED_LEAD_BYTE = "é".encode()[0]
# Byte-level vocabularies map visible bytes to themselves and the rest to U+0100 onwards.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte)
    for byte in range(256)
)


class TextEncoder:
    """Encoder that exactly matches a ``tokenizers`` definition, without padding or truncation.

    Caches the token ids of the first ``words_kept`` distinct words, which cover the common ones.
    """

    def __init__(self, definition: str, words_kept: int = 500_000) -> None:
        self._words_kept = words_kept
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = make_batch_encoder(tokenizer)
        self._encode_spelled = make_batch_encoder(Tokenizer(tokenizer.model))
        separator = _to_byte_level_chars(SEPARATOR)
        self._separator_id = tokenizer.token_to_id(separator)
        never_merges = [
            token for token in tokenizer.get_vocab() if separator in token
        ] == [separator]
        self._by_word = never_merges and _has_byte_level_boundaries(
            json.loads(definition)
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if not self._by_word:
            return encode_texts(texts, self._encode)
        words = DictionaryEncodedTexts.of(texts, _is_byte_level_boundary)
        return words.spell_out(self._ids_of(words.distinct))

    def _ids_of(self, distinct_words: pa.StringArray) -> pa.ListArray:
        indices = np.full(len(distinct_words), -1)
        matches = pc.index_in(self._known, distinct_words)
        indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        uncached = np.flatnonzero(indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(distinct_words.take(uncached), _PLAIN_WORD)
        )
        plain_words = distinct_words.take(uncached[is_plain])
        other_words = distinct_words.take(uncached[~is_plain])
        indices[np.append(uncached[is_plain], uncached[~is_plain])] = len(
            self._known
        ) + np.arange(len(uncached))

        plain_ids = encode_joined_words(
            plain_words, self._encode_plain, self._separator_id
        )
        token_ids = pa.concat_arrays(
            [self._known_ids, plain_ids, encode_texts(other_words, self._encode)]
        )
        if len(self._known) < self._words_kept:
            self._known = pa.concat_arrays([self._known, plain_words, other_words])[
                : self._words_kept
            ]
            self._known_ids = token_ids[: self._words_kept]
        return token_ids.take(indices)

    def _encode_plain(self, texts: list[str]) -> Sequence[Sequence[int]]:
        """Encode plain words directly with the BPE model, since they need no pre-tokenization."""
        return self._encode_spelled(list(map(_to_byte_level_chars, texts)))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize the documents and write them to the new directory ``path``, sorted by ``doc_id``.

    Each document is terminated by ``end_id``. A block ends after the document that brings it to
    ``block_tokens`` tokens, so long texts are never split. A null or empty text is just ``end_id``.
    Null document ids sort first, and ties are broken by text hash. Duplicate rows are all written,
    spread across as many tasks as needed. Other columns are ignored, and empty input produces a
    directory with no blocks.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def to_blocks(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, token_ids in _group_into_blocks(
            _tokenize(batches, definition), end_id, block_tokens
        ):
            stream = np.concatenate(token_ids)
            row = (
                partition_id,
                offset,
                len(stream),
                doc_ids,
                list(map(len, token_ids)),
                encode_block(stream),
            )
            yield pa.record_batch([[value] for value in row], schema=_BLOCK_SCHEMA)
            offset += len(stream)

    # Duplicate rows differ only in their source partition, which is stable across task retries.
    tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    texts = docs.select(col("doc_id").cast("long"), "text").withColumns(tiebreakers)
    ordered = texts.repartitionByRange("doc_id", *tiebreakers).sortWithinPartitions(
        "doc_id", *tiebreakers
    )
    ordered = ordered.select("doc_id", to_valid_utf8("text").alias("text"))
    map_batches(ordered, to_blocks, _BLOCK_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or little-endian uint32 bytes if ``packed`` is set. A corrupt block fails
    the read. Only one token count per file is collected to the driver.
    """
    blocks = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(path)
    partition_offsets, total_tokens = {}, 0
    for partition_id, num_tokens in sorted(
        blocks.groupBy("part").sum("n_tokens").collect()
    ):
        partition_offsets[partition_id], total_tokens = (
            total_tokens,
            total_tokens + num_tokens,
        )
    ids_type = pa.binary() if packed else pa.list_(pa.int32())
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": ids_type,
        }
    )

    def to_documents(batches: Batches) -> Batches:
        for batch in batches:
            for partition_id, offset, _, doc_ids, lengths, block in zip(
                *batch.columns, strict=True
            ):
                doc_offsets = np.append(0, np.cumsum(lengths.values.to_numpy()))
                token_ids = _split_by_document(
                    decode_block(block.as_py()), doc_offsets, packed
                )
                starts = (
                    partition_offsets[partition_id.as_py()]
                    + offset.as_py()
                    + doc_offsets[:-1]
                )
                yield pa.record_batch(
                    [doc_ids.values, starts, lengths.values, token_ids], schema=schema
                )

    return map_batches(blocks, to_documents, schema)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def _tokenize(
    batches: Batches, definition: str
) -> Iterator[tuple[int | None, np.ndarray]]:
    set_tokenizer_threads(TaskContext.get().cpus())
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            encoded = _get_encoder(definition).encode(
                batch["text"][chunk].cast(pa.string())
            )
            token_ids = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
            )
            yield from zip(batch["doc_id"][chunk].to_pylist(), token_ids, strict=True)


def _group_into_blocks(
    documents: Iterator[tuple[int | None, np.ndarray]], end_id: int, block_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    end_token = np.array([end_id], np.int32)
    doc_ids, token_ids, num_tokens = [], [], 0
    for doc_id, doc_tokens in documents:
        doc_ids.append(doc_id)
        token_ids.append(np.concatenate([doc_tokens, end_token]))
        num_tokens += len(doc_tokens) + 1
        if num_tokens >= block_tokens:
            yield doc_ids, token_ids
            doc_ids, token_ids, num_tokens = [], [], 0
    if token_ids:
        yield doc_ids, token_ids


def _split_by_document(
    token_ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if offsets[-1] != len(token_ids):
        raise CorruptBlockError("The documents' lengths do not add up to their block")
    if not packed:
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), token_ids.astype(np.int32)
        )
    buffers = [
        None,
        pa.array(4 * offsets, pa.int32()).buffers()[1],
        pa.py_buffer(token_ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _to_byte_level_chars(text: str) -> str:
    return codecs.charmap_decode(text.encode(), "strict", _BYTE_TO_UNICODE)[0]


def _has_byte_level_boundaries(definition: dict) -> bool:
    """Return True if no token can span a boundary found by ``_is_byte_level_boundary``."""

    def respects_boundaries(added_token: dict) -> bool:
        content = np.frombuffer(added_token["content"].encode(), np.uint8)
        uses_context = (
            added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
        )
        return (
            not uses_context
            and not _is_byte_level_boundary(content[:-1], content[1:]).any()
        )

    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and definition["model"].get("type") == "BPE"
        and not any(
            definition["model"].get(option)
            for option in (
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        )
        and all(map(respects_boundaries, definition.get("added_tokens", [])))
    )


def _is_byte_level_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Flag a subset of the positions where the byte-level pre-tokenizer splits in any context.

    These are before a space that follows a visible character, before a digit, punctuation mark or
    control character (up to ``;``) that follows a letter, and after a single line feed between two
    visible characters. Only characters up to U+00FF are recognised.
    """
    is_accented = np.append(False, before[:-1] == _ACCENTED_LEAD_BYTE)
    is_visible = is_accented | ((before > ord(" ")) & (before < 0x80))
    is_math_sign = (before == "×".encode()[1]) | (before == "÷".encode()[1])
    is_letter = ((before | 0x20) - ord("a") < 26) | (is_accented & ~is_math_sign)
    is_single_newline = (before == ord("\n")) & np.append(False, is_visible[:-1])
    return (
        (is_visible & (after == ord(" ")))
        | (is_letter & (after <= ord(";")))
        | (
            is_single_newline
            & (((after > ord(" ")) & (after < 0x80)) | (after == _ACCENTED_LEAD_BYTE))
        )
    )
