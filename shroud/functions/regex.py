"""Unicode-aware regex building blocks for Java's regex engine.

The masking patterns are specified with Unicode semantics: ``\\d`` is any
decimal digit, ``\\w`` a letter, digit or '_', ``\\s`` any Unicode white space
and ``\\b`` a boundary between the two.  Java's defaults differ (ASCII classes,
no U+001C..U+001F in ``\\s``, marks counted as word characters), so the
patterns spell each class out.  Java's lookbehind also steps back by UTF-16
units, so the "not after a word character" test looks back one or two units
to see supplementary letters and digits whole.
"""

from __future__ import annotations

import sys
import unicodedata

WORD = r"[\p{L}\p{N}_]"
DIGIT = r"\p{Nd}"
NOT_AFTER_WORD = r"(?<![\p{L}\p{N}_]{1,2})"
AFTER_WORD = r"(?<=[\p{L}\p{N}_]{1,2})"
NOT_BEFORE_WORD = r"(?![\p{L}\p{N}_])"
BEFORE_WORD = r"(?=[\p{L}\p{N}_])"
# A word boundary where either neighbour may be a non-word character.
BOUNDARY = f"(?:{AFTER_WORD}{NOT_BEFORE_WORD}|{NOT_AFTER_WORD}{BEFORE_WORD})"


def _class_body(codepoints: list[int]) -> str:
    """Java character-class body for a sorted list of code points, as ranges."""
    parts: list[str] = []
    start = prev = codepoints[0]
    for cp in codepoints[1:] + [-1]:
        if cp == prev + 1:
            prev = cp
            continue
        parts.append(
            f"\\x{{{start:X}}}" if start == prev else f"\\x{{{start:X}}}-\\x{{{prev:X}}}"
        )
        start = prev = cp
    return "".join(parts)


# Unicode white space: every code point that Python's str.isspace() accepts.
SPACE_CHARS = _class_body([c for c in range(sys.maxunicode + 1) if chr(c).isspace()])
SPACE = f"[{SPACE_CHARS}]"


# Every Unicode decimal digit, and the ASCII digit of the same value, for
# reading digits of any script as numbers.
_DECIMALS = [c for c in range(sys.maxunicode + 1) if chr(c).isdecimal() and c > 0x7F]
UNICODE_DIGITS = "".join(chr(c) for c in _DECIMALS)
ASCII_VALUES = "".join(str(unicodedata.decimal(chr(c))) for c in _DECIMALS)
