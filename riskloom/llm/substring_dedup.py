"""Passage-level deduplication across documents using super-k-mer partitioning.

Consecutive word windows that share a minimiser are shuffled to its bucket as one packed string
(``riskloom.llm.repeats``). Each bucket unpacks and sorts its windows, which makes duplicates
adjacent and gives exact counts, as in k-mer counting (Deorowicz et al., 2015).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from riskloom.llm.arrays import hash_ngrams, concat_ranges, rows_to_binary
from riskloom.llm.minimisers import SymbolSequence
from riskloom.llm.repeats import RepeatSearch
from riskloom.llm.shards import Columns, ShardedCorpus
from riskloom.llm.texts import NON_WHITE_SPACE_TABLE, SPANS_TYPE, WordIndex


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. All windows are matched
    against the original input, and repeats within a single document are kept.

    Returns every row with the updated ``text``, ``n_words`` (before removal), ``n_removed`` and the
    ``removed`` spans. The remaining text keeps its spacing. Other columns pass through unless their
    names collide with these. A null text has no words and stays null. A null ``doc_id`` sorts last.
    Rows with the same id, including duplicate rows, are not deduplicated against each other. Texts are
    never truncated, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    minimiser = max(window // 3, 1)
    to_symbols = partial(_to_word_symbols, minimiser)
    stride = window - minimiser + 1
    search = RepeatSearch(to_symbols, window, minimiser, stride, within_document=False)

    def remove_marked_spans(rows: pa.Table, marks: pa.Table) -> Columns:
        words = WordIndex(rows["text"], NON_WHITE_SPACE_TABLE, fold_case=False)
        word_starts, word_stops = search.covered(marks, words.offsets)
        spans = words.removal_spans(word_starts, word_stops)
        return {
            "text": pc.if_else(
                rows["text"].is_valid(), words.texts.without(*spans), None
            ),
            "n_words": words.counts,
            "n_removed": words.texts.totals(spans[0], word_stops - word_starts),
            "removed": words.texts.span_lists(*spans),
        }

    shards = ShardedCorpus(docs)
    output_ddl = f"text STRING, n_words BIGINT, n_removed BIGINT, removed {SPANS_TYPE}"
    return shards.rewrite(
        search.marks(shards, partial(_find_earlier_duplicates, window)),
        remove_marked_spans,
        output_ddl,
    )


def count_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of rows of word codes, and the count of each distinct row in that order."""
    sort_keys = rows_to_binary(windows)
    order = pc.sort_indices(sort_keys)
    run_ends = pc.run_end_encode(sort_keys.take(order)).run_ends.to_numpy()
    return order.to_numpy().astype(np.int64), np.diff(run_ends, prepend=0)


def _find_earlier_duplicates(window: int, pieces: pa.Table) -> np.ndarray:
    """Flag each window in a bucket that also occurs in an earlier document. ``pieces`` must be in document order."""
    words = WordIndex(pieces["content"], NON_WHITE_SPACE_TABLE, fold_case=False)
    n_windows = pieces["n_windows"].to_numpy()
    codes = pc.dictionary_encode(words.strings()).indices.to_numpy()
    order, counts = count_windows(
        sliding_window_view(codes, window)[concat_ranges(words.offsets[:-1], n_windows)]
    )
    doc_ranks = np.repeat(
        pc.rank(pieces["doc_id"], tiebreaker="dense").to_numpy(), n_windows
    )[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ranks > np.repeat(
        doc_ranks[np.cumsum(counts) - counts], counts
    )
    return is_duplicate


def _to_word_symbols(minimiser: int, column: pa.ChunkedArray) -> SymbolSequence:
    words = WordIndex(column, NON_WHITE_SPACE_TABLE, fold_case=False)
    hashes, data = words.hashes(), words.texts.data

    def pack_words(start: int, stop: int) -> bytes:
        return b" ".join(data[words.starts[start] : words.stops[stop - 1]].split())

    return SymbolSequence(
        hashes,
        hash_ngrams(hashes, minimiser),
        words.offsets[:-1],
        words.offsets[1:],
        pack_words,
    )
