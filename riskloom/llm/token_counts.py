"""Exact token counts for a BPE tokenizer (``riskloom.llm.token_schemes``), with a whole-token fast path.

A vocabulary string does not always encode to one token, because the merge order may split it differently.
Each vocabulary string is therefore encoded up front to find those that do. A pre-token in that set counts
as 1 without running BPE. The remaining pre-tokens are deduplicated and then merged.
"""

import os
import re
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.errors import MissingInputError, TooLargeError
from riskloom.llm.arrays import counts_to_offsets
from riskloom.llm.texts import TextReader, annotate, as_bytes
from riskloom.llm.token_schemes import load_tokenizer_scheme

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 2**20

# Limits for the per-task LRU cache of token counts. Longer pre-tokens bypass the cache.
MAX_CACHE_ENTRIES = 2**18
MAX_CACHED_PRE_TOKEN_BYTES = 64


class Vocabulary(NamedTuple):
    """A tokenizer file's ``suffix``, its contents (``definition``), and the strings that encode to one token (``whole``)."""

    suffix: str
    definition: bytes
    whole: list[bytes]

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Load a ``.json``, ``.tiktoken`` or ``.model`` file and precompute its whole tokens. Executors do not need the file.

        ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable. Other tokenizer types are rejected.
        """
        path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), filename)
        if not path.is_file():
            raise MissingInputError(
                f"there is no tokenizer at {path}: name its folder, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        if path.stat().st_size > MAX_FILE_BYTES:
            raise TooLargeError(f"{path} has more than {MAX_FILE_BYTES} bytes")
        definition = path.read_bytes()
        scheme = load_tokenizer_scheme(path.suffix, definition)
        return cls(
            path.suffix,
            definition,
            [token for token in scheme.strings() if scheme.merge(token) == 1],
        )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 1024
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``n_whole`` (tokens counted by the fast path) and ``over_limit``.

    BOS and EOS tokens are not added. Each special token of a ``.json`` file counts as one token. Texts are
    never truncated, and there is no shuffle. A null or empty text has 0 bytes and 0 tokens, and a text of
    exactly ``limit`` tokens is not over the limit. Invalid UTF-8 is decoded as U+FFFD. All rows are kept, including
    duplicates, and empty input produces empty output. Existing columns with the same names are replaced.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    output_ddl = "n_bytes BIGINT, n_tokens BIGINT, n_whole BIGINT"
    counts_df = annotate(
        docs,
        output_ddl,
        lambda: make_token_counter(Vocabulary(*broadcast_vocabulary.value)),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def make_token_counter(vocabulary: Vocabulary) -> TextReader:
    """Build a function that computes ``n_bytes``, ``n_tokens`` and ``n_whole`` for a column of texts."""
    scheme = load_tokenizer_scheme(vocabulary.suffix, vocabulary.definition)
    whole_tokens = pa.array(vocabulary.whole, pa.large_binary())
    merge = scheme.merge
    cached_merge = lru_cache(MAX_CACHE_ENTRIES)(scheme.merge)
    special_token_re = re.compile(
        b"|".join(map(re.escape, sorted(scheme.special, key=len, reverse=True)))
        or b"(?!)"
    )

    def count_batch(column: pa.Array) -> dict:
        texts = as_bytes(column)
        segments_by_text = [
            special_token_re.split(
                text if text.isascii() else text.decode(errors="replace").encode()
            )
            for text in texts
        ]
        pre_tokens, offsets = scheme.split(
            [segment for segments in segments_by_text for segment in segments]
        )

        encoded = pre_tokens.dictionary_encode()
        is_whole = pc.is_in(encoded.dictionary, whole_tokens).to_numpy(
            zero_copy_only=False
        )
        to_merge = encoded.dictionary.filter(~is_whole).to_pylist()
        counts = np.ones(len(is_whole), np.int64)
        counts[~is_whole] = [
            (cached_merge if len(pre_token) <= MAX_CACHED_PRE_TOKEN_BYTES else merge)(
                pre_token
            )
            for pre_token in to_merge
        ]

        n_segments = np.array(list(map(len, segments_by_text)), np.int64)
        codes = encoded.indices.to_numpy()
        text_offsets = offsets[counts_to_offsets(n_segments)]
        n_ordinary, n_whole = (
            np.diff(counts_to_offsets(values[codes])[text_offsets])
            for values in (counts, is_whole)
        )
        return {
            "n_bytes": list(map(len, texts)),
            "n_tokens": n_ordinary + n_segments - 1,
            "n_whole": n_whole,
        }

    return count_batch
