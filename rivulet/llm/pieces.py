"""Cut text into the pieces that a byte-level BPE merges one by one.

The split pattern uses Unicode classes, and libraries follow different Unicode
versions.  Characters beyond the old, settled blocks are therefore classed by
the tokenizer library itself and stand-ins of the same class are split in
their place.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable

import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Basic Latin to Greek and Cyrillic: every assigned character there has had its class for many versions.
SETTLED = 0x0530


def _settled(unicode_class: str) -> str:
    """The settled characters of a Unicode class, for use in a character set."""
    found = regex.compile(unicode_class).match
    return re.escape("".join(c for c in map(chr, range(SETTLED)) if found(c)))


def _settled_pattern() -> re.Pattern:
    """PATTERN for settled characters, spelt out for the standard library, which splits twice as fast."""
    letter, number, space = map(_settled, (r"\p{L}", r"\p{N}", r"\s"))
    spelt = PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{letter}{number}]").replace(r"\p{L}", f"[{letter}]")
    return re.compile(spelt.replace(r"\p{N}", f"[{number}]").replace(r"\s", f"[{space}]").replace(r"\S", f"[^{space}]"))


SPLIT = _settled_pattern()
LETTER, NUMBER, OTHER, SPACE = "a", "1", "!", "\t"


def splitter(class_of: Callable[[str], str]) -> Callable[[str], list[str]]:
    """Return a function from a text to its pieces; ``class_of`` gives a character's stand-in."""
    stand_in = functools.lru_cache(maxsize=1 << 16)(class_of)

    def split(text: str) -> list[str]:
        if text.isascii() or ord(max(text)) < SETTLED:
            return SPLIT.findall(text)
        plain = text.translate({ord(c): stand_in(c) for c in set(text) if ord(c) >= SETTLED})
        return [text[m.start() : m.end()] for m in SPLIT.finditer(plain)]

    return split
