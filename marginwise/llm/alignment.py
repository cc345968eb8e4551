"""Longest common subsequence (LCS) of two lists of lines, in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def find_shared_line_indices(left: Sequence[str], right: Sequence[str]) -> list[int]:
    """Return the ascending indices in ``left`` of a longest common subsequence with ``right``."""
    line_ids = {
        line: line_id for line_id, line in enumerate(set(left).intersection(right))
    }
    if not line_ids:
        return []
    left_indices = [index for index, line in enumerate(left) if line in line_ids]
    left_ids = np.array([line_ids[left[index]] for index in left_indices])
    right_ids = np.array([line_ids[line] for line in right if line in line_ids])
    return [left_indices[index] for index in _iter_lcs_indices(left_ids, right_ids, 0)]


def _iter_lcs_indices(
    left: np.ndarray, right: np.ndarray, offset: int
) -> Iterator[int]:
    prefix_len = _common_prefix_length(left, right)
    yield from range(offset, offset + prefix_len)
    left = left[prefix_len:]
    right = right[prefix_len:]
    offset = offset + prefix_len
    suffix_len = _common_prefix_length(left[::-1], right[::-1])
    left = left[: len(left) - suffix_len]
    right = right[: len(right) - suffix_len]

    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        lengths = (
            _compute_lcs_lengths(left[:mid], right)
            + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        split = int(lengths.argmax())
        if lengths[split]:
            yield from _iter_lcs_indices(left[:mid], right[:split], offset)
            yield from _iter_lcs_indices(left[mid:], right[split:], offset + mid)
    yield from range(offset + len(left), offset + len(left) + suffix_len)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row
