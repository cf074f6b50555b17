"""Detect benchmark contamination in training texts using a per-shard FM-index.

Documents are not shuffled. Each task indexes a few megabytes of them at a time, runs a backward search
for all benchmark windows (word n-grams), locates the matches and merges them into spans. The benchmark
is broadcast in blocks of bounded size, with one pass over the documents per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    expr,
)

from riskloom.llm.arrays import merge_spans, counts_to_offsets, concat_ranges
from riskloom.llm.fm_index import FmIndex
from riskloom.llm.texts import (
    ALPHANUMERIC_TABLE,
    SPANS_TYPE,
    TextReader,
    WordIndex,
    annotate,
    columns_except,
)
from riskloom.operators.groups import with_running_total
from riskloom.operators.quality import require_columns
from riskloom.runtime import materialize

# Sentinel code for the end of a text or a run of out-of-vocabulary words. Vocabulary codes start after it.
GAP = 1

_CONTAMINATION_SCHEMA = f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, hits {SPANS_TYPE}, clean_text STRING"
_ITEM_BYTES_EXPR = (
    "coalesce(octet_length(text), 0) + coalesce(octet_length(item_id), 0) + 16"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 13,
    max_percent: float = 5,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Flag every word in ``docs_df`` covered by a matching window from ``benchmark_df`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window`` consecutive words of an item. A shorter item forms a single window, and an item with no words has none.

    Adds ``n_words``, ``n_hit`` (matched word count), ``item_ids`` (matched items, as sorted strings), ``hits``
    (merged spans), ``clean_text`` (the text with those spans removed) and ``contaminated`` (true if at least one
    word and at least ``max_percent`` percent of the words match). Existing columns with these names are overwritten.

    All rows are preserved, including duplicates, and each text is searched in full. Null text has no words and a
    null ``clean_text``. Item IDs are deduplicated, and an item with a null ID still matches but is not listed.
    An empty benchmark matches nothing, and an empty ``docs_df`` returns an empty DataFrame.
    """
    require_columns(benchmark_df, ["item_id", "text"], "the benchmark")
    if window < 1:
        raise ValueError("a window needs at least one word")
    empty_match_cols = (
        f"CAST(array() AS {SPANS_TYPE}) AS hits",
        "CAST(array() AS ARRAY<STRING>) AS item_ids",
    )
    result_df = docs_df.selectExpr(
        *columns_except(docs_df, "hits", "item_ids"), *empty_match_cols
    )
    for block_index, items in enumerate(_blocks(benchmark_df, block_bytes)):
        result_df = _match_benchmark_block(
            items, materialize(result_df) if block_index else result_df, window
        )
    return result_df.withColumns(
        {
            "item_ids": array_sort(array_distinct(array_compact("item_ids"))),
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": expr(
                f"n_hit > 0 AND 100 * n_hit >= {max_percent} * n_words"
            ),
        }
    )


class Phrases:
    """Windows from a block of benchmark items, dictionary-encoded with the block's vocabulary.

    Each item is tiled with seeds half a window long, so every window contains a complete seed. A window
    is only searched for if its first seed matches, which prunes nearly all of a large benchmark.
    """

    def __init__(self, items: pa.Table, window: int):
        words = WordIndex(items["text"], ALPHANUMERIC_TABLE, fold_case=True)
        seed_size = (window + 1) // 2
        encoded = pc.dictionary_encode(words.strings())
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy() + GAP + 1
        self._item_ids = items["item_id"].combine_chunks()
        window_lengths = np.minimum(words.counts, window)
        last_starts = words.counts - window_lengths
        n_seeds = np.where(window_lengths > 0, -(-last_starts // seed_size) + 1, 0)
        self._items = np.repeat(np.arange(len(items)), n_seeds)
        seed_starts = seed_size * concat_ranges(np.zeros_like(n_seeds), n_seeds)
        item_offsets = words.offsets[self._items]
        self._lengths, self._seed_lengths = (
            window_lengths[self._items],
            np.minimum(window_lengths, seed_size)[self._items],
        )
        self._seed_stops = item_offsets + seed_starts + self._seed_lengths
        first_starts = np.maximum(seed_starts - seed_size + 1, 0)
        self._first_stops = item_offsets + first_starts + self._lengths
        self._n_windows = (
            np.minimum(seed_starts, last_starts[self._items]) - first_starts + 1
        )

    def occurrences(self, words: WordIndex) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the start and stop word indices of all window matches, and the matched item IDs for each text."""
        symbols, word_indices = self._encode(words)
        index = FmIndex(symbols, len(self._vocabulary) + GAP + 1)
        seeds = np.flatnonzero(
            index.search(self._codes, self._seed_stops, self._seed_lengths)[1]
        )
        stops = concat_ranges(self._first_stops[seeds], self._n_windows[seeds])
        seeds = seeds.repeat(self._n_windows[seeds])
        rows, counts = index.search(self._codes, stops, self._lengths[seeds])
        matched_windows = np.flatnonzero(counts)
        # Identical windows map to the same index rows, so deduplicate them across items and locate each only once.
        matches = np.stack([rows, self._lengths[seeds], counts])[:, matched_windows]
        (rows, lengths, counts), phrase_ids = np.unique(
            matches, axis=1, return_inverse=True
        )
        starts = word_indices[index.locate(concat_ranges(rows, counts))]
        hit_phrase_ids = np.repeat(np.arange(len(rows)), counts)
        phrase_texts = _drop_duplicates(
            pa.table({"phrase": hit_phrase_ids, "text": words.owners(starts)})
        )
        phrase_items = _drop_duplicates(
            pa.table(
                {
                    "phrase": phrase_ids.ravel(),
                    "item": self._items[seeds[matched_windows]],
                }
            )
        )
        pairs = _drop_duplicates(
            phrase_texts.join(phrase_items, "phrase", use_threads=False).drop_columns(
                "phrase"
            )
        ).sort_by("text")
        offsets = counts_to_offsets(
            np.bincount(pairs["text"].to_numpy(), minlength=len(words.counts))
        ).astype(np.int32)
        item_ids = pa.ListArray.from_arrays(
            offsets, self._item_ids.take(pairs["item"].to_numpy())
        )
        return starts, starts + lengths[hit_phrase_ids], item_ids

    def _encode(self, words: WordIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol sequence to index and the source word index of each symbol."""
        codes = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
            + GAP
            + 1
        )
        symbols = np.insert(codes, words.offsets[1:], GAP)
        word_indices = np.insert(np.arange(len(codes)), words.offsets[1:], -1)
        keep_indices = np.flatnonzero((symbols != GAP) | (np.roll(symbols, 1) != GAP))
        return symbols[keep_indices], word_indices[keep_indices]


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks. A block may exceed ``block_bytes`` by less than one item."""
    items_df = benchmark_df.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    cumulative_df = with_running_total(
        items_df, ["item_id", "text"], _ITEM_BYTES_EXPR, "filled"
    )
    block_expr = f"(filled - ({_ITEM_BYTES_EXPR})) DIV {block_bytes}"
    blocks_df = materialize(
        cumulative_df.selectExpr("item_id", "text", f"{block_expr} AS block")
    )
    for block in sorted(
        row.block for row in blocks_df.select("block").distinct().collect()
    ) or [0]:
        yield blocks_df.where(f"block = {block}").toArrow()


def _match_benchmark_block(
    items: pa.Table, docs_df: DataFrame, window: int
) -> DataFrame:
    """Merge the matches for one benchmark block into each document's existing ``hits`` and ``item_ids``."""
    broadcast_items = docs_df.sparkSession.sparkContext.broadcast(items)

    def make_reader() -> TextReader:
        phrases = Phrases(broadcast_items.value, window)

        def match_batch(
            texts: pa.Array, prev_hits: pa.Array, prev_ids: pa.Array
        ) -> dict:
            words = WordIndex(texts, ALPHANUMERIC_TABLE, fold_case=True)
            starts, stops, item_ids = phrases.occurrences(words)
            text_offsets = np.repeat(
                words.texts.starts, prev_hits.value_lengths().to_numpy()
            )
            prev_byte_bounds = (
                text_offsets + field.to_numpy()
                for field in prev_hits.flatten().flatten()
            )
            prev_word_bounds = [
                np.searchsorted(words.starts, positions)
                for positions in prev_byte_bounds
            ]
            starts, stops = merge_spans(
                np.append(starts, prev_word_bounds[0]),
                np.append(stops, prev_word_bounds[1]),
                words.offsets,
            )
            spans = words.removal_spans(starts, stops)
            n_hit = words.texts.totals(spans[0], stops - starts)
            return {
                "n_words": words.counts,
                "n_hit": n_hit,
                "item_ids": pa.array(
                    map(list.__add__, prev_ids.to_pylist(), item_ids.to_pylist()),
                    item_ids.type,
                ),
                "hits": words.texts.span_lists(*spans),
                "clean_text": pc.if_else(n_hit > 0, words.texts.without(*spans), None),
            }

        return match_batch

    return annotate(docs_df, _CONTAMINATION_SCHEMA, make_reader, "hits", "item_ids")


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
