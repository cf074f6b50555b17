"""Co-locate identical windows of a corpus in the same bucket without emitting one row per window.

1. Each shard splits its texts into super-k-mers (pieces) and counts their keys. A key that occurs only
   once in the corpus cannot be part of a repeat, so most text is never shuffled a second time.
2. A key is hot (``crowded``) if many distinct pieces share it, e.g. at the edges of a common passage.
   These pieces are split into shorter ones with longer keys and recounted. Pieces whose key is still
   hot are split into single windows. This bounds the number of distinct pieces per key.
3. Pieces are shuffled by key with their exact content. Identical pieces are deduplicated within the shard
   and then within the bucket. Only the earliest is compared; the rest are marked as full duplicates.

Hashes are used only for partitioning. Window equality is always determined by content.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.frames import aggregate, with_columns
from riskloom.llm.arrays import (
    changes,
    find,
    merge_spans,
    counts_to_offsets,
    concat_ranges,
    mix64,
)
from riskloom.llm.minimisers import (
    Pieces,
    SymbolSequence,
    fingerprint_ranges,
    split,
    split_super_k_mers,
)
from riskloom.llm.shards import Columns, ShardedCorpus

HOT_KEY_THRESHOLD = 1024
FINER_STRIDE = 8
WINDOWS_PER_SORT = 2**15

# Maximum fan-in per key for one task. Beyond this, shards are pre-aggregated in groups (lanes) of this size.
SHARDS_PER_LANE = 2**14

_KEY_COUNT_SCHEMA = "key BIGINT, copies BIGINT, variety BIGINT"
_PIECE_SCHEMA = "key BIGINT, content BINARY, doc_id BIGINT, firsts ARRAY<INT>, n_windows INT, copied BOOLEAN"
_MARK_SCHEMA = "shard INT, first INT, stop INT"


@dataclass(frozen=True)
class RepeatSearch:
    """A search for repeated windows of ``window`` symbols.

    ``read`` tokenizes texts into symbols, with n-grams of length ``gram``. Up to ``stride`` windows are
    shuffled as one piece. If ``within_document`` is set, repeats within the same document also count.
    """

    read: Callable[[pa.ChunkedArray], SymbolSequence]
    window: int
    gram: int
    stride: int
    within_document: bool

    def marks(
        self, shards: ShardedCorpus, flag_duplicates: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Return (shard, first, stop) ranges containing the start positions of the windows to remove.

        ``flag_duplicates`` receives pieces in corpus order, with all pieces that may share a window in the same call.
        Columns include ``content``, ``doc_id``, ``n_windows`` and ``copied`` (whether a later piece is identical).
        It returns one removal flag per window, in order. Later identical pieces are always removed.
        """
        repeated_keys = _filter_repeated_keys(
            shards.scan(self._count_keys, _KEY_COUNT_SCHEMA), shards.count
        )
        repeated_keys = _filter_repeated_keys(
            shards.scan_with(repeated_keys, self._count_finer_keys, _KEY_COUNT_SCHEMA),
            shards.count,
        )
        pieces = shards.scan_with(
            repeated_keys.select("shard", "key", "crowded"),
            self._pack_pieces,
            _PIECE_SCHEMA,
        )
        for lane_size in takewhile(
            lambda size: size < shards.count,
            (SHARDS_PER_LANE**level for level in count(1)),
        ):
            deduplicated = self._folded(
                with_columns(pieces, lane=f"shard DIV {lane_size}"), "key", "lane"
            )
            # Pieces with null content are known duplicates, so they can be rehashed to any bucket.
            pieces = deduplicated.withColumn(
                "key", expr("IF(content IS NULL, xxhash64(shard, firsts), key)")
            )
        bucketed = self._folded(pieces, "key").sortWithinPartitions("key")
        return bucketed.mapInArrow(
            lambda batches: _mark_repeats_in_buckets(batches, flag_duplicates),
            _MARK_SCHEMA,
        )

    def _folded(self, pieces: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition by ``partition_cols`` and null out the content of all but the earliest identical pieces."""
        order_by = (
            "doc_id NULLS LAST, shard" if self.within_document else "doc_id NULLS LAST"
        )
        window_spec = f"OVER (PARTITION BY {', '.join(partition_cols)}, content ORDER BY {order_by})"
        return pieces.repartition(*partition_cols).selectExpr(
            "key",
            "shard",
            "doc_id",
            "firsts",
            "n_windows",
            f"IF(rank() {window_spec} = 1, content, NULL) AS content",
            f"copied OR lead(shard) {window_spec} IS NOT NULL AS copied",
        )

    def covered(
        self, marks: pa.Table, boundaries: np.ndarray = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged symbol ranges covered by a shard's marked windows."""
        starts, stops = (
            marks[name].to_numpy().astype(np.int64) for name in ("first", "stop")
        )
        return merge_spans(starts, stops + self.window - 1, boundaries)

    def _split(
        self, symbols: SymbolSequence, pieces: Pieces, level: int
    ) -> tuple[Pieces, np.ndarray]:
        """Split pieces at ``level``, encoding the level in each key so finer keys never affect coarser counts."""
        sub_pieces, keys = split(
            symbols,
            pieces,
            self.window,
            (self.stride, min(self.stride, FINER_STRIDE), 1)[level],
        )
        return sub_pieces, keys & ~3 | level

    def _count_keys(self, rows: pa.Table) -> Columns:
        symbols = self.read(rows["text"])
        return self._counts(
            symbols,
            *self._split(
                symbols, split_super_k_mers(symbols, self.window, self.gram), 0
            ),
        )

    def _count_finer_keys(self, rows: pa.Table, repeated_keys: pa.Table) -> Columns:
        coarse_counts = {
            name: repeated_keys[name].to_numpy()
            for name in ("key", "copies", "variety")
        }
        if not pc.any(repeated_keys["crowded"]).as_py():
            return coarse_counts
        symbols = self.read(rows["text"])
        pieces, keys = self._split(
            symbols, split_super_k_mers(symbols, self.window, self.gram), 0
        )
        fine_counts = self._counts(
            symbols,
            *self._split(
                symbols, pieces.where(_classify_keys(keys, repeated_keys)[1]), 1
            ),
        )
        return {
            name: np.append(values, fine_counts[name])
            for name, values in coarse_counts.items()
        }

    def _counts(
        self, symbols: SymbolSequence, pieces: Pieces, keys: np.ndarray
    ) -> Columns:
        """Count pieces per key. ``variety`` is a 64-bit bitmap of content hashes that saturates at high cardinality."""
        unique_keys, key_indices, key_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        fingerprints = fingerprint_ranges(
            symbols, pieces.firsts, pieces.firsts + pieces.counts + self.window - 1
        )
        bitmaps = np.zeros(len(unique_keys), np.int64)
        np.bitwise_or.at(bitmaps, key_indices, 1 << (fingerprints & 63))
        return {"key": unique_keys, "copies": key_counts, "variety": bitmaps}

    def _pack_pieces(self, rows: pa.Table, repeated_keys: pa.Table) -> Columns:
        """Return the shard's first occurrence of each piece, plus null-content window ranges for later duplicates."""
        symbols = self.read(rows["text"])
        keys, starts, counts = self._travellers(symbols, repeated_keys)
        stops = starts + counts + self.window - 1
        id_by_content = {}
        packed = map(symbols.pack, starts.tolist(), stops.tolist())
        content_ids = np.fromiter(
            (id_by_content.setdefault(piece, len(id_by_content)) for piece in packed),
            np.int64,
            len(keys),
        )
        _, first_indices, n_copies = np.unique(
            content_ids, return_index=True, return_counts=True
        )

        doc_indices = np.searchsorted(symbols.starts, starts, "right") - 1
        ranks = (
            starts
            if self.within_document
            else pc.rank(rows["doc_id"], tiebreaker="dense").to_numpy()[doc_indices]
        )
        is_duplicate = ranks > ranks[first_indices][content_ids]
        positions = starts[~is_duplicate][
            np.argsort(content_ids[~is_duplicate], kind="stable")
        ]
        dup_starts, dup_stops = merge_spans(
            starts[is_duplicate], (starts + counts)[is_duplicate]
        )
        n_dup_spans = len(dup_starts)
        dup_keys = mix64(
            (dup_starts + (rows["shard"][0].as_py() << 32)).view(np.uint64)
        ).view(np.int64)
        n_positions = np.append(
            np.bincount(content_ids[~is_duplicate]), np.ones(n_dup_spans, np.int64)
        )
        return {
            "key": np.append(keys[first_indices], dup_keys),
            "content": pa.array([*id_by_content, *[None] * n_dup_spans], pa.binary()),
            "doc_id": pa.chunked_array(
                [
                    *rows["doc_id"].take(doc_indices[first_indices]).chunks,
                    pa.nulls(n_dup_spans, pa.int64()),
                ]
            ),
            "firsts": pa.ListArray.from_arrays(
                counts_to_offsets(n_positions).astype(np.int32),
                np.append(positions, dup_starts),
            ),
            "n_windows": np.append(counts[first_indices], dup_stops - dup_starts),
            "copied": np.append(n_copies > 1, np.ones(n_dup_spans, bool)),
        }

    def _travellers(
        self, symbols: SymbolSequence, repeated_keys: pa.Table
    ) -> np.ndarray:
        """Return the key, start and window count of each piece to shuffle, in text order, after splitting hot keys."""
        pieces = split_super_k_mers(symbols, self.window, self.gram)
        selected = []
        for level in (0, 1):
            pieces, keys = self._split(symbols, pieces, level)
            should_shuffle, is_hot = _classify_keys(keys, repeated_keys)
            selected.append(
                np.stack([keys, pieces.firsts, pieces.counts])[:, should_shuffle]
            )
            pieces = pieces.where(is_hot)
        windows, keys = self._split(symbols, pieces, 2)
        selected = np.hstack(
            [*selected, np.stack([keys, windows.firsts, windows.counts])]
        )
        return selected[:, np.argsort(selected[1])]


def _filter_repeated_keys(counts: DataFrame, n_shards: int) -> DataFrame:
    """Keep the counts of keys that occur more than once and flag hot keys. A key has at most one row per shard."""
    repeated_keys = _with_totals(counts, n_shards).where("total > 1")
    return repeated_keys.selectExpr(
        *counts.columns, f"total > {HOT_KEY_THRESHOLD} AND varieties = -1 AS crowded"
    )


def _with_totals(counts: DataFrame, n_shards: int) -> DataFrame:
    """Add each key's ``total`` count and ``varieties`` bitmap, pre-aggregating recursively by lane if needed."""
    if n_shards <= SHARDS_PER_LANE:
        window_spec = "OVER (PARTITION BY key)"
        return with_columns(
            counts,
            total=f"sum(copies) {window_spec}",
            varieties=f"bit_or(variety) {window_spec}",
        )
    counts_with_lane = with_columns(counts, lane=f"shard DIV {SHARDS_PER_LANE}")
    subtotals = aggregate(
        counts_with_lane,
        ["key", "lane AS shard"],
        "sum(copies) AS copies",
        "bit_or(variety) AS variety",
    )
    totals = _with_totals(subtotals, math.ceil(n_shards / SHARDS_PER_LANE))
    return counts_with_lane.join(
        totals.selectExpr("key", "shard AS lane", "total", "varieties"), ["key", "lane"]
    )


def _classify_keys(
    keys: np.ndarray, repeated_keys: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over ``keys``: repeated but not hot, and hot."""
    known_keys = repeated_keys["key"].to_numpy()
    is_hot = repeated_keys["crowded"].to_numpy().astype(bool)
    return (
        find(np.sort(known_keys[~is_hot]), keys) >= 0,
        find(np.sort(known_keys[is_hot]), keys) >= 0,
    )


def _mark_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], flag_duplicates: Callable
) -> Iterator[pa.RecordBatch]:
    """Stream key-sorted pieces, marking known duplicates immediately and buffering the rest until the key changes."""
    pending = None
    for batch in batches:
        table = pa.table(batch)
        duplicates = table.filter(table["content"].is_null())
        originals = table.filter(table["content"].is_valid())
        yield _build_marks(
            duplicates,
            np.arange(len(duplicates)),
            np.zeros(len(duplicates), np.int64),
            duplicates["n_windows"].to_numpy(),
        )
        pending = (
            originals if pending is None else pa.concat_tables([pending, originals])
        )
        n_complete = int(
            np.searchsorted(pending["key"].to_numpy(), table["key"][-1].as_py())
        )
        yield from _mark_repeats_by_key(pending[:n_complete], flag_duplicates)
        pending = pending[n_complete:]
    if pending is not None:
        yield from _mark_repeats_by_key(pending, flag_duplicates)


def _mark_repeats_by_key(
    pieces: pa.Table, flag_duplicates: Callable
) -> Iterator[pa.RecordBatch]:
    key_starts = np.flatnonzero(changes(pieces["key"].to_numpy()))
    bucket_starts = key_starts[
        changes(
            counts_to_offsets(pieces["n_windows"].to_numpy())[key_starts]
            // WINDOWS_PER_SORT
        )
    ].tolist()
    for start, stop in zip(bucket_starts, [*bucket_starts[1:], len(pieces)]):
        bucket = pieces[start:stop]
        bucket = bucket.append_column("place", pc.list_element(bucket["firsts"], 0))
        bucket = bucket.sort_by(
            [(name, "ascending") for name in ("doc_id", "shard", "place")]
        )
        offsets = counts_to_offsets(bucket["n_windows"].to_numpy())
        dup_indices = np.flatnonzero(flag_duplicates(bucket))
        starts, stops = merge_spans(dup_indices, dup_indices + 1, offsets)
        piece_indices = np.searchsorted(offsets, starts, "right") - 1
        yield _build_marks(
            bucket,
            piece_indices,
            starts - offsets[piece_indices],
            stops - offsets[piece_indices],
        )


def _build_marks(
    pieces: pa.Table, piece_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    """Convert piece-relative window ranges to shard-relative ranges, one for each position listed in ``firsts``."""
    n_positions = pc.list_value_length(pieces["firsts"]).to_numpy()
    counts = n_positions[piece_indices]
    positions = pc.list_flatten(pieces["firsts"]).to_numpy()[
        concat_ranges(counts_to_offsets(n_positions)[piece_indices], counts)
    ]
    shards = np.repeat(pieces["shard"].to_numpy()[piece_indices], counts)
    columns = {
        "shard": shards,
        "first": positions + np.repeat(starts, counts),
        "stop": positions + np.repeat(stops, counts),
    }
    return pa.record_batch(
        {name: values.astype(np.int32) for name, values in columns.items()}
    )
