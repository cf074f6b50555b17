"""Trimming and case rules that cover all of Unicode."""

import re
from collections.abc import Iterable

from riskloom.functions.sql import literal

# The characters with the Unicode White_Space property: Python's, less four ASCII separators.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: str) -> str:
    """The text without white space at either end. Plain ``trim`` removes only U+0020."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def matches(text: str, pattern: str) -> str:
    """Whether the pattern occurs in the text."""
    return f"({text} RLIKE {literal(pattern)})"


def matches_trimmed(text: str, pattern: str) -> str:
    """Whether the whole text, white space at its ends aside, fits the pattern."""
    return matches(text, rf"\A{SPACE_PATTERN}*+(?:{pattern}){SPACE_PATTERN}*+\z")


def equals_any_word(text: str, words: Iterable[str]) -> str:
    """Whether the text is one of the words, ignoring case and padding."""
    return matches_trimmed(text, _alternation_pattern(words))


def contains_any(text: str, phrases: Iterable[str]) -> str:
    """Whether the text contains one of the phrases, ignoring case."""
    return matches(text, _alternation_pattern(phrases))


def canonicalize_word(text: str, words: Iterable[str]) -> str:
    """The word that the text is when case and padding are ignored, else null."""
    return f"CASE {' '.join(f'WHEN {equals_any_word(text, [word])} THEN {literal(word)}' for word in words)} END"


def title_case(text: str) -> str:
    """Lower-case every letter that follows a letter and upper-case the others.

    ``initcap`` starts words only at spaces, so each run of letters borrows a space for the call.
    """
    spaced = _replace(text, r"\p{L}+", " $0")
    titled = _replace(f"initcap({spaced})", r" (?=\p{L})", "")
    has_wrong_case = matches(text, r"\p{L}[\p{Lu}\p{Lt}]|(?:\A|\P{L})\p{Ll}")
    return f"IF({has_wrong_case}, {titled}, {text})"


def snake_case(text: str) -> str:
    """A heading as a column name: no punctuation, lower case, words joined by underscores."""
    words = strip(_replace(text, rf"[^\p{{L}}\p{{N}}_{SPACE_PATTERN}]", ""))
    return _replace(f"lower({words})", f"{SPACE_PATTERN}+", "_")


def format_percent(share: str, decimals: int = 1) -> str:
    """A share from 0 to 1 as text such as ``61.5%``."""
    return f"concat(format_number({share} * 100, {decimals}), '%')"


def _replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def _alternation_pattern(phrases: Iterable[str]) -> str:
    return f"(?i:{'|'.join(map(re.escape, phrases))})"
