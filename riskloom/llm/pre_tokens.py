"""Vectorized pre-tokenization, the split that byte-level BPE tokenizers apply before merging.

A pre-token is a run of letters, digits or other symbols with at most one leading space, an
English contraction, or whitespace. Tokens never cross a pre-token boundary.
"""

from collections.abc import Callable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.arrays import changes

# Suffixes that form a pre-token together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNKNOWN, LETTER, DIGIT, SIGN, SPACE = range(5)
_EXAMPLE_CHARS = {LETTER: "a", DIGIT: "0", SIGN: "!"}
_NUM_CODE_POINTS = 0x110000
_ASCII_LIMIT = 128
_REFERENCE_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)


def byte_level_kind(character: str) -> int:
    """Classify a character as ``LETTER``, ``DIGIT``, ``SIGN`` or ``SPACE`` according to the ``tokenizers`` library."""
    matches = (
        kind
        for kind, example in _EXAMPLE_CHARS.items()
        if len(_REFERENCE_PRE_TOKENIZER.pre_tokenize_str(example + character)) < 2
    )
    return next(matches, SPACE)


class PreTokenSplitter:
    """Finds pre-token boundaries in UTF-8 texts.

    Character classes depend on the Unicode version, so ``classify_char`` queries the tokenizer's own library
    the first time each character is seen, and the result is cached.
    """

    def __init__(self, classify_char: Callable[[str], int] = byte_level_kind):
        self._kind_of = classify_char
        self._kinds = np.full(_NUM_CODE_POINTS, _UNKNOWN, np.uint8)
        self._ascii_kinds = (
            self._kinds_of(np.arange(_ASCII_LIMIT)).tobytes().ljust(256, b"\0")
        )

    def borders(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return each pre-token's start offset and the last one's end, for concatenated texts delimited by ``offsets``."""
        padded = data + bytes(max(map(len, CONTRACTIONS)) + 1)
        byte_values = np.frombuffer(padded, np.uint8)
        kinds = self._byte_kinds(padded)
        is_text_boundary = np.zeros(len(byte_values), bool)
        is_text_boundary[offsets] = True
        is_start = changes(kinds) | is_text_boundary

        # Split off the last character of a whitespace run if more text follows. A space joins the next pre-token.
        after_space = (
            np.flatnonzero((kinds[:-1] == SPACE) & is_start[1:] & ~is_text_boundary[1:])
            + 1
        )
        last_space = after_space - 1
        is_start[after_space[byte_values[last_space] == ord(" ")]] = False
        while (is_continuation := _is_continuation_byte(byte_values[last_space])).any():
            last_space -= is_continuation
        is_start[last_space] = True

        apostrophes = np.flatnonzero(is_start & (byte_values == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (byte_values[matches + i] == letter)
                    & ~is_text_boundary[matches + i]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return np.flatnonzero(is_start[: len(data) + 1])

    def _byte_kinds(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        byte_values = np.frombuffer(data, np.uint8)
        kinds = np.frombuffer(data.translate(self._ascii_kinds), np.uint8).copy()
        non_ascii = np.flatnonzero(byte_values >= _ASCII_LIMIT)
        code_points = np.frombuffer(
            byte_values[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        kinds[non_ascii] = self._kinds_of(code_points)[
            np.cumsum(~_is_continuation_byte(byte_values[non_ascii])) - 1
        ]
        return kinds

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            self._kinds[code_point] = self._kind_of(chr(code_point))
        return self._kinds[code_points]


def _is_continuation_byte(byte_values: np.ndarray) -> np.ndarray:
    return byte_values >> 6 == 0b10
