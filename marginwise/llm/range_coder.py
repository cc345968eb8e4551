"""Block compression of token ids with an adaptive context-mixing range coder.

Three predictions are mixed for every id: the observed frequencies (order 0), and the id that
usually follows the previous id (order 1) and the previous two ids (order 2). The mixing weights
are also adaptive, learned separately for each confidence state of the two context predictions.
The model is reset for every block, so blocks can be decoded in any order.

For NumPy vectorisation, a block is split into lanes that share the model and advance in lockstep,
one id per step. Each lane has its own range coder. Integer-only arithmetic keeps it deterministic.

Layout, little-endian: the header; the distinct ids (u32); each lane's word count (u16); the
lanes' words (u32); and a CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_MAGIC = b"TKB1"
# Fields: magic bytes, id count, distinct id count, and the CRC-32 of the ids as u32.
_HEADER = struct.Struct("<4sIII")
_CHECKSUM = struct.Struct("<I")

MAX_ID = (1 << 20) - 1
_LANE_LENGTH = 512
_WEIGHT_BITS = 8
_ORDER2_BITS = 18
_STEPS_PER_REFRESH = 32
_STATES = 32

# Renormalisation shifts by 32 bits at a time to keep each lane's range between 31 and 63 bits.
_FULL_RANGE = 1 << 63
_MIN_RANGE = 1 << 31
_WORD_MASK = (1 << 32) - 1


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _ContextMixer:
    """Adaptive probability model, updated identically by the encoder and decoder.

    The table has one entry per context: a predicted symbol, with a confidence counter in the two
    low bits. In two-row arrays, the rows correspond to order 1 and order 2.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self._symbols = alphabet_size
        self._order0_bits = max(16, (alphabet_size - 1).bit_length() + 2)
        self.total_bits = self._order0_bits + _WEIGHT_BITS
        self._table = np.zeros(alphabet_size + (1 << _ORDER2_BITS), np.int32)
        self._contexts = np.repeat([[0], [alphabet_size]], num_lanes, axis=1)
        self._counts = np.zeros(alphabet_size, np.int64)
        # Hit counts per state: neither prediction, order 1 only, order 2 only, both.
        self._outcomes = np.tile([14, 1, 1, 0], _STATES)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        entries = self._table.take(self._contexts)
        self._guesses, self._confidence = entries >> 2, entries & 3
        agree = self._guesses[0] == self._guesses[1]
        self._states = (
            self._confidence[0] * 8 + self._confidence[1] * 2 + agree
        ).astype(np.intp)
        self._scale = self._order0_weights.take(self._states)
        self._bonus = self._guess_weights.take(self._states, axis=1)

    def symbols_at(self, cdf_values: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative frequency intervals contain ``cdf_values``."""
        starts = self._scale * self._below.take(self._guesses)
        in_order = self._guesses[0] <= self._guesses[1]
        starts[0] += self._bonus[1] * ~in_order
        starts[1] += self._bonus[0] * in_order
        bonus_below = np.minimum(np.maximum(cdf_values - starts, 0), self._bonus)
        return self._owners.take(
            (cdf_values - bonus_below[0] - bonus_below[1]) // self._scale
        )

    def take_in(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return each symbol's pre-update interval start and width."""
        indices = symbols.astype(np.intp)
        hits = self._guesses == symbols
        bonus_below = self._bonus * (self._guesses < symbols)
        hit_bonus = self._bonus * hits
        start = (
            self._scale * self._below.take(indices) + bonus_below[0] + bonus_below[1]
        )
        width = self._scale * self._widths.take(indices) + hit_bonus[0] + hit_bonus[1]

        predictions = self._guesses + (self._confidence == 0) * (
            symbols - self._guesses
        )
        confidence = self._confidence + (hits & (self._confidence < 3))
        confidence -= ~hits & (confidence > 0)
        self._table[self._contexts.ravel()] = (predictions * 4 + confidence).ravel()
        bigram_hashes = (self._contexts[0] * 1_000_003 + indices) * 2_654_435_761
        self._contexts[1] = (
            bigram_hashes >> 16 & (1 << _ORDER2_BITS) - 1
        ) + self._symbols
        self._contexts[0] = indices

        hit_flags = hits.view(np.int8)
        self._recent.append(
            (indices, self._states * 4 + (hit_flags[0] + hit_flags[1] * 2))
        )
        self._steps += 1
        if self._steps % _STEPS_PER_REFRESH == 0 or self._steps.bit_count() == 1:
            self._refresh()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _refresh(self) -> None:
        """Apply buffered counts, then recompute the order-0 intervals and mixing weights."""
        for symbols, outcomes in self._recent:
            np.add.at(self._counts, symbols, 1)
            np.add.at(self._outcomes, outcomes, 1)
        self._recent.clear()

        smoothed_counts = 2 * self._counts + 1
        free_slots = (1 << self._order0_bits) - self._symbols
        self._widths = (
            smoothed_counts * free_slots // smoothed_counts.sum() + 1
        ).astype(np.int32)
        self._below = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._owners = np.repeat(np.arange(self._symbols, dtype=np.int32), self._widths)

        neither, order1_only, order2_only, both = self._outcomes.reshape(_STATES, 4).T
        trials = neither + order1_only + order2_only + both
        weights = (
            np.stack([order1_only, order2_only + both]) << _WEIGHT_BITS
        ) // trials
        self._order0_weights = ((1 << _WEIGHT_BITS) - weights.sum(axis=0)).astype(
            np.int32
        )
        self._guess_weights = (weights << self._order0_bits).astype(np.int32)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids between 0 and ``MAX_ID`` into a self-contained block."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= MAX_ID:
        raise ValueError(f"Token ids must lie between 0 and {MAX_ID}")
    present = np.zeros(int(ids.max(initial=0)) + 1, bool)
    present[ids] = True
    alphabet = np.flatnonzero(present)
    num_lanes, num_steps = _compute_lane_shape(len(ids))
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(present, dtype=np.int32) - 1)[ids]
    lengths, words = _encode_lanes(
        symbols.reshape(num_lanes, num_steps).T.copy(), max(len(alphabet), 1)
    )

    header = _HEADER.pack(
        _MAGIC, len(ids), len(alphabet), zlib.crc32(ids.astype("<u4"))
    )
    body = b"".join(
        [header, alphabet.astype("<u4"), lengths.astype("<u2"), words.astype("<u4")]
    )
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block to little-endian u32 ids. Raises ``CorruptBlockError`` on corruption."""
    body = memoryview(block)[: -_CHECKSUM.size]
    if block[:4] != _MAGIC or block[-_CHECKSUM.size :] != _CHECKSUM.pack(
        zlib.crc32(body)
    ):
        raise CorruptBlockError("The block's bytes do not match their checksum")
    _, num_ids, alphabet_size, checksum = _HEADER.unpack_from(body)
    num_lanes, num_steps = _compute_lane_shape(num_ids)
    alphabet = np.frombuffer(body, "<u4", alphabet_size, _HEADER.size)
    lengths = np.frombuffer(body, "<u2", num_lanes, _HEADER.size + alphabet.nbytes)
    words = np.frombuffer(
        body, "<u4", offset=_HEADER.size + alphabet.nbytes + lengths.nbytes
    )

    symbols = _decode_lanes(
        lengths.astype(np.intp), words, num_steps, max(alphabet_size, 1)
    )
    ids = alphabet[symbols.T.ravel()[:num_ids]]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return ids


def _compute_lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(-(-num_ids // _LANE_LENGTH), 1)
    return num_lanes, -(-num_ids // num_lanes)


def _encode_lanes(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a (steps, lanes) symbol array into per-lane word counts and words in lane order."""
    num_steps, num_lanes = symbols.shape
    model = _ContextMixer(alphabet_size, num_lanes)
    low, span = np.zeros(num_lanes, np.uint64), np.full(
        num_lanes, _FULL_RANGE, np.uint64
    )
    output = np.zeros((num_steps + 2) * num_lanes, np.uint64)
    write_offsets = np.arange(num_lanes)

    def renormalize(lanes: np.ndarray) -> None:
        lows, offsets = low[lanes], write_offsets[lanes]
        output[offsets], write_offsets[lanes] = lows >> 31, offsets + num_lanes
        low[lanes] = (lows & _MIN_RANGE - 1) << 32
        span[lanes] <<= 32

    for row in symbols:
        model.predict()
        start, width = model.take_in(row)
        span >>= model.total_bits
        low += span * start
        span *= width
        renormalize(np.flatnonzero(span < _MIN_RANGE))
    for _ in range(2):
        renormalize(np.arange(num_lanes))

    lengths = write_offsets // num_lanes
    words = output.reshape(-1, num_lanes)[: lengths.max()]
    # Propagate each word's 33rd bit as a carry into the previous word.
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> 32
    return lengths, words.T[np.arange(len(words)) < lengths[:, None]] & _WORD_MASK


def _decode_lanes(
    lengths: np.ndarray, words: np.ndarray, num_steps: int, alphabet_size: int
) -> np.ndarray:
    num_lanes = len(lengths)
    model = _ContextMixer(alphabet_size, num_lanes)
    words = words.astype(np.uint64)
    read_offsets = np.cumsum(lengths) - lengths + 2
    # Two words hold 64 bits but the range has 63, so the code value is scaled by a factor of two.
    code = words[read_offsets - 2] << 32 | words[read_offsets - 1]
    span = np.full(num_lanes, _FULL_RANGE, np.uint64)
    symbols = np.empty((num_steps, num_lanes), np.int32)
    for row in symbols:
        model.predict()
        span >>= model.total_bits
        unit = span + span
        row[:] = model.symbols_at((code // unit).astype(np.int32))
        start, width = model.take_in(row)
        code -= unit * start
        span *= width

        lanes = np.flatnonzero(span < _MIN_RANGE)
        offsets = read_offsets[lanes]
        code[lanes], read_offsets[lanes] = (
            code[lanes] << 32 | words[offsets],
            offsets + 1,
        )
        span[lanes] <<= 32
    return symbols
