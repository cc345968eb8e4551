"""Tokenize each distinct word in a batch only once.

Most words in a batch are duplicates. If no token can span a word boundary, a text's token ids are
the concatenation of its words' token ids, so only the distinct words need to be tokenized.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marginwise.errors import InputError
from marginwise.llm.batches import slice_by_bytes

SEPARATOR = "\0"
_WORDS_PER_TEXT = 64
_BYTES_PER_LIBRARY_CALL = 1 << 17

Encode = Callable[[list[str]], Sequence[Sequence[int]]]


class DictionaryEncodedTexts(NamedTuple):
    """Texts stored as indices into their ``distinct`` words, with each text's start offset."""

    distinct: pa.StringArray
    numbers: pa.Int32Array
    starts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.StringArray,
        is_boundary: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ):
        """Split texts between adjacent bytes where ``is_boundary`` holds and dictionary-encode."""
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(
            offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        text_offsets = text_offsets - text_offsets[0]
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[1:-1] = is_boundary(data[:-1], data[1:])
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices,
            np.searchsorted(word_offsets, text_offsets),
        )

    def spell_out(self, word_token_ids: pa.ListArray) -> pa.ListArray:
        """Assemble each text's token ids from the token ids of the distinct words."""
        expanded = word_token_ids.take(self.numbers)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self.starts), expanded.values
        )


def encode_texts(texts: pa.StringArray, encode: Encode) -> pa.ListArray:
    """Return each text's token ids, encoding in chunks to limit memory held in Python lists."""

    def encode_chunks() -> Iterator[pa.ListArray]:
        yield pa.array([], pa.list_(pa.int32()))
        for chunk in slice_by_bytes(texts, _BYTES_PER_LIBRARY_CALL):
            encoded = encode(texts[chunk].to_pylist())
            offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            yield pa.ListArray.from_arrays(
                offsets, np.fromiter(chain(*encoded), np.int32, offsets[-1])
            )

    return pa.concat_arrays(encode_chunks())


def encode_joined_words(
    words: pa.StringArray, encode: Encode, separator_id: int
) -> pa.ListArray:
    """Return each word's token ids, encoding many words per text with ``SEPARATOR`` around each.

    This amortizes the tokenizer's per-text overhead. The separator must be a token that never
    merges with another. Any tokens emitted before a text's first separator are discarded.
    """
    num_words = len(words)
    if not num_words:
        return pa.array([], pa.list_(pa.int32()))
    group_offsets = np.append(
        np.arange(0, num_words, _WORDS_PER_TEXT), num_words
    ).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(group_offsets, words), SEPARATOR)
    encoded = encode_texts(
        pc.binary_join_element_wise("", joined, "", SEPARATOR), encode
    )
    prefix_length = encoded[0].as_py().index(separator_id) + 1
    token_ids = np.delete(
        encoded.values.to_numpy(),
        encoded.offsets.to_numpy()[:-1, None] + np.arange(prefix_length),
    )

    cumulative_separators = np.cumsum(
        pc.count_substring(words, SEPARATOR).to_numpy() + 1
    )
    terminator_positions = np.flatnonzero(token_ids == separator_id)[
        cumulative_separators - 1
    ]
    offsets = np.append(0, terminator_positions - np.arange(num_words)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.delete(token_ids, terminator_positions))


def make_batch_encoder(tokenizer: Tokenizer) -> Encode:
    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return encode


def set_tokenizer_threads(num_threads: int) -> None:
    """Set the ``tokenizers`` thread count. An already started thread pool is not resized."""
    os.environ["TOKENIZERS_PARALLELISM"] = "true" if num_threads > 1 else "false"
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)


def get_vocabulary_path(name: str) -> Path:
    """Return the path of ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)
