"""Adapters that expose each BPE tokenizer format as two steps: pre-tokenization, then merges within each pre-token.

Tokens never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens. Files for which
this cannot be verified are rejected. Merges are always delegated to the format's native library.
"""

import base64
import json
import re
from codecs import charmap_decode
from collections.abc import Iterable
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from riskloom.llm.arrays import counts_to_offsets
from riskloom.llm.pre_tokens import DIGIT, LETTER, SIGN, SPACE, PreTokenSplitter
from riskloom.llm.texts import binary_array

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    value for value in range(256) if chr(value) == " " or not chr(value).isprintable()
]
_BYTE_TO_CHAR = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(value)
        if value in _NON_PRINTABLE_BYTES
        else value
    )
    for value in range(256)
)
_CHAR_TO_BYTE = {character: value for value, character in enumerate(_BYTE_TO_CHAR)}

# The flattened pre-tokens of a batch of texts, and each text's start offset into them.
PreTokens = tuple[pa.Array, np.ndarray]


class TokenizerScheme(Protocol):
    """Common tokenizer interface. Each ``special`` string is always one token and is excluded from pre-tokenization."""

    special: list[bytes]

    def strings(self) -> Iterable[bytes]:
        """Return the vocabulary in the same representation as pre-tokens."""

    def split(self, texts: list[bytes]) -> PreTokens:
        """Split UTF-8 texts into pre-tokens."""

    def merge(self, pre_token: bytes) -> int:
        """Apply the BPE merges to a pre-token and return the resulting token count."""


def load_tokenizer_scheme(suffix: str, definition: bytes) -> TokenizerScheme:
    """Build a tokenizer from the contents of a ``.json``, ``.tiktoken`` or ``.model`` file."""
    if suffix == ".json":
        tokenizer = Tokenizer.from_buffer(definition)
        config = json.loads(definition)
        if not _is_context_independent(config):
            raise ValueError(
                "this tokenizer is not BPE, or its tokens depend on chance or on their surroundings"
            )
        return (
            _ByteLevelScheme if _is_plain_byte_level(config) else _HuggingFaceScheme
        )(tokenizer)
    if suffix not in (".tiktoken", ".model"):
        raise ValueError(
            f"a tokenizer file ends in .json, .tiktoken or .model, not in {suffix!r}"
        )
    return (_TiktokenScheme if suffix == ".tiktoken" else _SentencePieceScheme)(
        definition
    )


class _HuggingFaceScheme:
    """Adapter for a Hugging Face ``tokenizers`` file, using its configured normaliser and pre-tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self.special = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def strings(self) -> Iterable[bytes]:
        word_suffix = self._model.end_of_word_suffix or ""
        return {
            token.removesuffix(word_suffix).encode()
            for token in self._tokenizer.get_vocab(with_added_tokens=False)
        }

    def split(self, texts: list[bytes]) -> PreTokens:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalised = normaliser.normalize_str(text) if normaliser else text
            return (
                [
                    pre_token
                    for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalised)
                ]
                if pre_tokenizer and normalised
                else [normalised]
            )

        return _flatten_pre_tokens(pre_tokenize(text.decode()) for text in texts)

    def merge(self, pre_token: bytes) -> int:
        return len(self._model.tokenize(pre_token.decode()))


class _ByteLevelScheme(_HuggingFaceScheme):
    """Adapter for a Hugging Face file with only standard byte-level pre-tokenization, which is vectorised here."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._splitter = PreTokenSplitter()

    def strings(self) -> Iterable[bytes]:
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        return (
            bytes(map(_CHAR_TO_BYTE.get, token))
            for token in vocabulary
            if set(token) <= _CHAR_TO_BYTE.keys()
        )

    def split(self, texts: list[bytes]) -> PreTokens:
        return _pre_tokenize_bytes(self._splitter, texts)

    def merge(self, pre_token: bytes) -> int:
        return len(
            self._model.tokenize(charmap_decode(pre_token, "strict", _BYTE_TO_CHAR)[0])
        )


class _TiktokenScheme:
    """Adapter for a ``tiktoken`` rank file. It defines no special tokens or split pattern, so the byte-level default is used."""

    _CLASSES = {LETTER: r"\p{L}", DIGIT: r"\p{N}", SPACE: r"\s"}

    def __init__(self, definition: bytes):
        fields, self.special = definition.split(), []
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        self._unsplit = self._encoding("(?s).+", self._ranks)
        single_byte_ranks = {bytes([value]): value for value in range(256)}
        self._matchers = {
            char_class: self._encoding(pattern, single_byte_ranks)
            for char_class, pattern in self._CLASSES.items()
        }
        self._splitter = PreTokenSplitter(self._kind_of)

    def strings(self) -> Iterable[bytes]:
        return (
            token
            for token in self._ranks
            if token.decode(errors="ignore").encode() == token
        )

    def split(self, texts: list[bytes]) -> PreTokens:
        return _pre_tokenize_bytes(self._splitter, texts)

    def merge(self, pre_token: bytes) -> int:
        return len(self._unsplit.encode_ordinary(pre_token.decode()))

    def _kind_of(self, character: str) -> int:
        return next(
            (
                char_class
                for char_class, matcher in self._matchers.items()
                if matcher.encode_ordinary(character)
            ),
            SIGN,
        )

    @staticmethod
    def _encoding(pattern: str, ranks: dict[bytes, int]) -> Encoding:
        return Encoding(
            pattern, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


class _SentencePieceScheme:
    """Adapter for a ``sentencepiece`` BPE model, which merges across whole texts and encodes a space as ``▁``.

    If no piece contains a space after a non-space character, splitting a text at those points preserves its tokens.
    """

    _WORD = re.compile("▁+[^▁]*|[^▁]+")

    # Appending these protobuf fields to a model disables its normaliser's character map, dummy prefix and trimming.
    _NO_NORMALISING = bytes.fromhex("1a06 1200 1800 2000")

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        self.special = []
        self._merges = SentencePieceProcessor(
            model_proto=definition + self._NO_NORMALISING
        )
        self._pieces = self._model.id_to_piece(list(range(len(self._model))))
        if "▁" not in self._pieces or not all(map(self._WORD.fullmatch, self._pieces)):
            raise ValueError("this tokenizer's pieces reach across words")

    def strings(self) -> Iterable[bytes]:
        return map(str.encode, self._pieces)

    def split(self, texts: list[bytes]) -> PreTokens:
        return _flatten_pre_tokens(
            self._WORD.findall(self._model.normalize(text.decode())) for text in texts
        )

    def merge(self, pre_token: bytes) -> int:
        return len(self._merges.encode(pre_token.decode()))


def _pre_tokenize_bytes(splitter: PreTokenSplitter, texts: list[bytes]) -> PreTokens:
    data = b"".join(texts)
    offsets = counts_to_offsets(list(map(len, texts)))
    boundaries = splitter.borders(data, offsets)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _flatten_pre_tokens(pre_tokens_by_text: Iterable[list[str]]) -> PreTokens:
    list_array = pa.array(pre_tokens_by_text, pa.large_list(pa.large_binary()))
    return list_array.values, list_array.offsets.to_numpy()


def _is_context_independent(config: dict) -> bool:
    """Return whether special tokens match verbatim and the segments between them encode the same in any context."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    normalised_flags = {token["normalized"] for token in added_tokens}
    return (
        "merges" in model
        and not model.get("dropout")
        and '"prepend_scheme": "first"' not in json.dumps(config["pre_tokenizer"])
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        and (
            True not in normalised_flags
            or (False not in normalised_flags and not config["normalizer"])
        )
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    settings = (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
        pre_tokenizer.get("add_prefix_space"),
        config["normalizer"],
    )
    return settings == ("ByteLevel", True, False, None)
