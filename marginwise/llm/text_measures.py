"""Document- and line-level metrics for the quality rules, computed on UTF-8 bytes."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Sequence
from itertools import compress, islice
from operator import eq

import numpy as np

WINDOW_WORDS = 8

LINE_FEATURES = (
    "bias",
    "log_words",
    "ends_sentence",
    "symbols_per_word",
    "shouts_per_word",
    "capital_share",
    "digit_share",
    "stutter_share",
    "is_repeat",
    "is_notice",
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SENTENCE_ENDS = tuple(end.encode() for end in '.!?"”»。')
# Boilerplate phrases from legal, consent and account notices. Only checked on short lines.
_BOILERPLATE_NOTICE = re.compile(
    rb"all rights reserved|privacy policy|terms of (?:use|service)|uses? cookies"
    rb"|enable javascript|click here|sign (?:in|up)|subscribe to"
)
_NOTICE_WORDS = 30


def split_nonblank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def count_symbols(text: bytes) -> int:
    return _count_bytes(text, _SYMBOLS)


def count_repeated_words(words: Sequence[bytes]) -> int:
    """Count the words covered by repeated ``WINDOW_WORDS``-grams, including first occurrences.

    Hashes only select candidate n-grams, which are then compared exactly to rule out collisions.
    """

    def iter_ngrams() -> zip:
        return zip(*[islice(words, n, None) for n in range(WINDOW_WORDS)], strict=False)

    hashes = np.fromiter(map(hash, iter_ngrams()), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    is_candidate = np.isin(hashes, duplicate_hashes)
    counts = Counter(compress(iter_ngrams(), is_candidate.tolist()))
    is_repeated = [
        counts[ngram] > 1 for ngram in compress(iter_ngrams(), is_candidate.tolist())
    ]
    starts = np.flatnonzero(is_candidate)[is_repeated]
    return int(np.minimum(np.diff(starts, append=len(words)), WINDOW_WORDS).sum())


def extract_line_features(lines: Sequence[bytes]) -> np.ndarray:
    """Return one row of ``LINE_FEATURES`` per line. Each line must contain at least one word."""
    features = np.empty((len(lines), len(LINE_FEATURES)))
    seen = set()
    for row, line in enumerate(lines):
        words = line.split()
        features[row] = (
            1,
            min(math.log(len(words)), 4) - 2,
            words[-1].endswith(_SENTENCE_ENDS),
            min(count_symbols(line) / len(words), 1),
            min(line.count(b"!") / len(words), 1),
            _count_bytes(line, _CAPITALS) / len(line),
            _count_bytes(line, _DIGITS) / len(line),
            sum(map(eq, words, words[1:])) / len(words),
            line in seen,
            len(words) <= _NOTICE_WORDS
            and bool(_BOILERPLATE_NOTICE.search(line.lower())),
        )
        seen.add(line)
    return features


def _count_bytes(text: bytes, target_bytes: bytes) -> int:
    return len(text) - len(text.translate(None, target_bytes))
