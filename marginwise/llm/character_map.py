"""Apply a SentencePiece model's character normalization rules, such as NFKC.

The tokenizers library can load a precompiled character map, but applies it per grapheme and stops
at the shortest match, which drops combining marks. SentencePiece replaces the longest match at
each position and leaves user-defined pieces unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np


class CharacterMap:
    """Normalizes text with a precompiled character map, leaving ``protected_pieces`` unchanged."""

    def __init__(self, charmap: bytes, protected_pieces: Iterable[str]) -> None:
        self._rules = parse_precompiled_charmap(charmap)
        protected_pattern = (
            "|".join(map(re.escape, sorted(protected_pieces, key=len, reverse=True)))
            or "(?!)"
        )
        single_chars = _build_character_class(
            source for source in self._rules if len(source) == 1
        )
        suffix_chars = _build_character_class(
            "".join(source[1:] for source in self._rules)
        )
        max_len = max(map(len, self._rules), default=1)
        self._candidate = re.compile(
            f"({protected_pattern})|.{suffix_chars}{{1,{max_len}}}|{single_chars}",
            re.DOTALL,
        )

    def apply(self, text: str) -> str:
        parts, pos = [], 0
        while match := self._candidate.search(text, pos):
            source = replacement = match[0]
            if not match[1]:
                while len(source) > 1 and source not in self._rules:
                    source = source[:-1]
                replacement = self._rules.get(source, source)
            parts += [text[pos : match.start()], replacement]
            pos = match.start() + len(source)
        return "".join([*parts, text[pos:]])


def parse_precompiled_charmap(charmap: bytes) -> dict[str, str]:
    """Parse a precompiled character map into source-to-replacement rules.

    The format is a length prefix, a double-array trie of that length, and null-terminated
    replacements. Each trie unit stores its byte label in bits 0 to 7 and sets bit 8 if a rule ends
    there. Bits 10 and up hold the offset to its children, shifted left by 8 if bit 9 is set. The
    child for byte 0 has bit 31 set and stores the start offset of the replacement.
    """
    trie_size = int.from_bytes(charmap[:4], "little")
    units = np.frombuffer(charmap, "<u4", trie_size // 4, 4).tolist()
    replacements = charmap[4 + trie_size :]
    children: dict[int, list[int]] = {}
    for index, unit in enumerate(units):
        if unit & 0xFF and not unit >> 31:
            children.setdefault(index ^ unit & 0xFF, []).append(index)

    rules, stack = {}, [(0, b"")]
    while stack:
        index, source = stack.pop()
        unit = units[index]
        base = index ^ unit >> 10 << (8 if unit & 0x200 else 0)
        if unit & 0x100:
            start = units[base] % 2**31
            rules[source.decode()] = replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [
            (child, source + bytes([child ^ base])) for child in children.get(base, ())
        ]
    return rules


def _build_character_class(characters: Iterable[str]) -> str:
    escaped = re.escape("".join(sorted(set(characters))))
    return f"[{escaped}]" if escaped else r"[^\s\S]"
