"""Byte-level substring deduplication using suffix arrays and longest-previous-factor arrays.

A single suffix array would be many times larger than the corpus. Suffixes with a common prefix of
``min_bytes`` bytes share a minimiser, so the array is built separately for each bucket
(``riskloom.llm.repeats``). A suffix's longest match with an earlier suffix is at the nearest
smaller position on either side of it in suffix order (Crochemore and Ilie, 2008).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from riskloom.llm.arrays import concat_ranges, rows_to_binary
from riskloom.llm.minimisers import SymbolSequence
from riskloom.llm.repeats import RepeatSearch
from riskloom.llm.shards import Columns, ShardedCorpus
from riskloom.llm.texts import SPANS_TYPE, TextBuffer, byte_grams

GRAM_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, *, keep_first: bool = True
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller start offset in the same text. If ``keep_first`` is
    false, the first occurrence is removed too. Matches may overlap, never cross document boundaries,
    and are all found in the original input.

    Returns every row with ``n_bytes`` (before removal), ``n_removed``, the maximal ``removed`` spans,
    ``kept_bytes``, and their decoding as the new ``text``, where partial characters become U+FFFD.
    Other columns pass through unless their names collide with these. A null text is treated as empty and
    stays null. A null ``doc_id`` sorts last. Duplicate rows and ids are treated as separate documents, in an
    arbitrary but deterministic order. Texts are never truncated, and empty input produces empty output.
    """
    if min_bytes < GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {GRAM_BYTES}")
    # With half the maximum stride, the bucket key covers half a window, which unrelated texts rarely share.
    search = RepeatSearch(
        _to_byte_symbols,
        min_bytes,
        GRAM_BYTES,
        (min_bytes - GRAM_BYTES) // 2 + 1,
        within_document=True,
    )

    def flag_duplicates(pieces: pa.Table) -> np.ndarray:
        texts = TextBuffer(pieces["content"])
        n_windows = pieces["n_windows"].to_numpy()
        suffixes = sliding_window_view(np.frombuffer(texts.data, np.uint8), min_bytes)[
            concat_ranges(texts.starts, n_windows)
        ]
        match_lengths, match_positions = longest_previous_factors(
            *sort_suffixes(suffixes)
        )
        should_remove = match_lengths >= min_bytes
        if not keep_first:
            should_remove[match_positions[should_remove]] = True
            should_remove |= np.repeat(pieces["copied"].to_numpy(), n_windows)
        return should_remove

    def remove_marked_spans(rows: pa.Table, marks: pa.Table) -> Columns:
        texts, (starts, stops) = TextBuffer(rows["text"]), search.covered(marks)
        return {
            "n_bytes": texts.lengths,
            "n_removed": texts.totals(starts, stops - starts),
            "removed": texts.span_lists(starts, stops),
            "kept_bytes": pc.if_else(
                rows["text"].is_valid(), texts.without(starts, stops), None
            ),
        }

    shards = ShardedCorpus(docs)
    output_ddl = (
        f"n_bytes BIGINT, n_removed BIGINT, removed {SPANS_TYPE}, kept_bytes BINARY"
    )
    deduplicated_df = shards.rewrite(
        search.marks(shards, flag_duplicates), remove_marked_spans, output_ddl
    )
    return deduplicated_df.selectExpr(
        "*", "make_valid_utf8(string(kept_bytes)) AS text"
    )


def sort_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort rows of bytes and return the suffix array and the longest common prefix (LCP) array."""
    suffix_array = pc.sort_indices(rows_to_binary(suffixes)).to_numpy().astype(np.int64)
    sorted_suffixes = suffixes[suffix_array]
    mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    return suffix_array, np.where(
        mismatches[np.arange(len(mismatches)), first_mismatch],
        first_mismatch,
        suffixes.shape[1],
    )


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each position's longest earlier match, and the position of that match if there is one."""
    left, left_lengths = _previous_smaller(suffix_array, lcp)
    right, right_lengths = (
        values[::-1] for values in _previous_smaller(suffix_array[::-1], lcp[::-1])
    )
    match_lengths = np.empty_like(suffix_array)
    match_positions = np.empty_like(suffix_array)
    match_lengths[suffix_array] = np.maximum(left_lengths, right_lengths)
    match_positions[suffix_array] = np.where(left_lengths >= right_lengths, left, right)
    return match_lengths, match_positions


def _previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's previous smaller position and their common prefix length, using pointer jumping."""
    nearest = np.arange(-1, len(suffix_array) - 1)
    prefix_lengths = np.append(0, lcp)
    active = np.arange(len(suffix_array))
    while len(
        active := active[
            (prefix_lengths[active] > 0)
            & (suffix_array[nearest[active]] > suffix_array[active])
        ]
    ):
        skipped = nearest[active]
        prefix_lengths[active], nearest[active] = (
            np.minimum(prefix_lengths[active], prefix_lengths[skipped]),
            nearest[skipped],
        )
    return suffix_array[nearest], prefix_lengths


def _to_byte_symbols(column: pa.ChunkedArray) -> SymbolSequence:
    texts = TextBuffer(column)
    codes = np.frombuffer(texts.data, np.uint8)
    return SymbolSequence(
        codes,
        byte_grams(texts.data),
        texts.starts,
        texts.stops,
        lambda start, stop: texts.data[start:stop],
    )
