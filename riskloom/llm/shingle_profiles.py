"""Find each document's rarest shingles for prefix filtering by counting every shingle in the corpus.

Shingles are ordered by document frequency. If a match requires sharing ``T`` of a document's
``n`` shingles, at least one must be among its first ``n - T + 1`` (the prefix), and the first
shared shingle appears in both prefixes (Chaudhuri, Ganti and Kaushik, 2006). A document whose
prefix shingles occur in no other document cannot have a match, which prunes most documents.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from riskloom.llm.arrays import changes, counts_to_offsets, stable_argsort
from riskloom.llm.routes import (
    PACKET_SCHEMA,
    ShuffleRoute,
    pack_numbers,
    unpack_numbers,
)
from riskloom.llm.shards import Columns, ShardedCorpus
from riskloom.llm.sketches import build_sketch
from riskloom.llm.texts import NON_WHITE_SPACE_TABLE, WordIndex, binary_array

# Number of hash bits in a shingle's count key, in addition to the bucket bits. A collision only
# changes the shingle order, and does so consistently across all documents.
COUNTED_BITS = 32

_RESPONSE_SCHEMA = "to_lane BIGINT, to_bucket BIGINT, bucket BIGINT, classes BINARY"
_PROFILE_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, n_shared BIGINT, digest BINARY, min_hash BIGINT, centrality DOUBLE, "
    "prefix ARRAY<BIGINT>, sketch BINARY, text STRING"
)


def build_shingle_profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``n_shared`` (shingles that may occur in other documents) per document.

    Match candidates also get their ``text``, the ordered shared shingles of their ``prefix``, a ``digest``,
    ``min_hash`` and ``sketch`` of their shingle set, and their ``centrality`` (mean shingle frequency class).
    Counts are shuffled in packets (``riskloom.llm.routes``), and responses follow the same route in reverse.
    """
    shards = ShardedCorpus(docs.select("doc_id", "text"))
    route = ShuffleRoute(shards.count, COUNTED_BITS)
    packets = shards.scan(partial(_count_shingles, shingle_words, route), PACKET_SCHEMA)
    *intermediate_stages, final_stage = route.stations(
        packets, lambda group: _MergedCounts(group).counts
    )
    responses = final_stage.applyInArrow(
        lambda group: _MergedCounts(group).answers(), _RESPONSE_SCHEMA
    )
    for stage in reversed(intermediate_stages):
        cogrouped = stage.cogroup(responses.groupBy("to_lane", "to_bucket"))
        responses = cogrouped.applyInArrow(
            lambda group, downstream: _MergedCounts(group).answers(
                _decode_shingle_classes(downstream)
            ),
            _RESPONSE_SCHEMA,
        )
    shard_responses = responses.selectExpr("int(to_lane) AS shard", "bucket", "classes")
    return shards.scan_with(
        shard_responses,
        partial(_profile_shard, shingle_words, threshold),
        _PROFILE_SCHEMA,
    ).drop("shard")


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    return WordIndex(texts, NON_WHITE_SPACE_TABLE, fold_case=True).shingle_sets(
        shingle_words
    )


class _ShingleCounts(NamedTuple):
    keys: np.ndarray
    counts: np.ndarray

    def packed(self, slices: list[slice]) -> Iterator[bytes]:
        return pack_numbers(self, slices)


class _MergedCounts:
    """Shingle ``counts`` from a group of packets, summed by key."""

    def __init__(self, packets: pa.Table):
        (keys, counts), self._offsets = unpack_numbers(
            packets, len(_ShingleCounts._fields)
        )
        self._senders = packets.select(["from_lane", "from_bucket", "bucket"])
        self._order = stable_argsort(keys - keys.min())
        self._borders = np.append(np.flatnonzero(changes(keys[self._order])), len(keys))
        totals = np.diff(counts_to_offsets(counts[self._order])[self._borders])
        self.counts = _ShingleCounts(keys[self._order[self._borders[:-1]]], totals)

    def answers(self, freq_classes: np.ndarray | None = None) -> pa.Table:
        """Build one response per packet with its shingles' frequency classes: ceil(log2(count)), so 0 if unique.

        The merged counts are treated as global totals unless ``freq_classes`` is supplied by a downstream hop.
        """
        freq_classes = (
            np.frexp(self.counts.counts - 1)[1]
            if freq_classes is None
            else freq_classes
        )
        classes_in_request_order = np.empty(len(self._order), np.int8)
        classes_in_request_order[self._order] = freq_classes.repeat(
            np.diff(self._borders)
        )
        responses = self._senders.rename_columns(["to_lane", "to_bucket", "bucket"])
        return responses.append_column(
            "classes",
            binary_array(classes_in_request_order, self._offsets).cast(pa.binary()),
        )


def _decode_shingle_classes(answers: pa.Table) -> np.ndarray:
    """Return the frequency classes of all shingles requested by one sender, in hash order."""
    return np.frombuffer(
        b"".join(answers.sort_by("bucket")["classes"].to_pylist()), np.int8
    )


def _count_shingles(shingle_words: int, route: ShuffleRoute, rows: pa.Table) -> Columns:
    """Return packets with each shingle's document frequency within the shard, in hash order."""
    shingles = np.sort(np.concatenate(shingle_sets(rows["text"], shingle_words)))
    run_starts = np.flatnonzero(changes(shingles))
    keys = (shingles[run_starts] >> 64 - route.key_bits).view(np.int64)
    return route.packets(
        _ShingleCounts(keys, np.diff(run_starts, append=len(shingles))),
        rows["shard"][0].as_py(),
    )


def _profile_shard(
    shingle_words: int, threshold: Fraction, rows: pa.Table, answers: pa.Table
) -> Columns:
    doc_shingles = shingle_sets(rows["text"], shingle_words)
    shingles = np.concatenate(doc_shingles)
    offsets = counts_to_offsets([len(hashes) for hashes in doc_shingles])
    order = np.argsort(shingles)
    freq_classes = np.empty(len(shingles), np.int8)
    freq_classes[order] = _decode_shingle_classes(answers)[
        np.cumsum(changes(shingles[order])) - 1
    ]
    n_shared = np.diff(counts_to_offsets(freq_classes > 0)[offsets])

    def profile_document(row: int) -> tuple:
        hashes = doc_shingles[row].view(np.int64)
        doc_classes = freq_classes[offsets[row] : offsets[row + 1]]
        min_overlap = max(math.ceil(threshold * len(hashes)), 1)
        if n_shared[row] < min_overlap:
            return (None,) * 5
        prefix = hashes[
            np.argsort(doc_classes, kind="stable")[
                len(hashes) - n_shared[row] : len(hashes) - min_overlap + 1
            ]
        ]
        return (
            xxh3_128_digest(hashes),
            hashes[doc_classes > 0][0],
            doc_classes.mean(),
            prefix,
            build_sketch(hashes, threshold),
        )

    digests, min_hashes, centralities, prefixes, sketches = zip(
        *map(profile_document, range(len(rows)))
    )
    digests = pa.array(digests, pa.binary())
    return {
        "doc_id": rows["doc_id"],
        "n_shingles": np.diff(offsets),
        "n_shared": n_shared,
        "digest": digests,
        "min_hash": pa.array(min_hashes, pa.int64()),
        "centrality": pa.array(centralities, pa.float64()),
        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        "sketch": pa.array(sketches, pa.binary()),
        "text": pc.if_else(digests.is_valid(), rows["text"], None),
    }
