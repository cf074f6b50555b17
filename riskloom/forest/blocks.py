"""Quantize training rows to one byte per feature and pack them into blocks, each stored and shuffled as one Spark row."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.forest.growth import TrainingLayout
from riskloom.forest.trees import to_matrix
from riskloom.frames import with_columns
from riskloom.functions.draws import random_bits
from riskloom.functions.sql import transform_columns
from riskloom.operators.quantiles import Distributions

MAX_BINS = 64
BLOCK_ROWS = 2**16

_BLOCK_SCHEMA = "keys BINARY, folds BINARY, codes BINARY"


class Block(NamedTuple):
    """A batch of training rows, with a bootstrap key, fold number and feature codes for each row."""

    keys: np.ndarray
    folds: np.ndarray
    codes: np.ndarray

    @classmethod
    def joined(cls, blocks: Iterable["Block"]) -> "Block":
        return cls(*map(np.concatenate, zip(*blocks)))

    def at(self, indices: np.ndarray) -> "Block":
        return Block(*(column.take(indices, axis=0) for column in self))

    def seats(self) -> np.ndarray:
        """Return each row's index within its fold."""
        order = np.argsort(self.folds, kind="stable")
        positions = np.empty(len(self.folds), np.int32)
        positions[order] = np.arange(len(order)) - np.searchsorted(
            self.folds[order], self.folds[order]
        )
        return positions


class TrainingSample(NamedTuple):
    """A training sample of ``n_rows`` rows: those whose hash bucket is at most their class's cutoff in ``highest``.

    A row's hash bucket is its key modulo ``n_tickets``.
    """

    n_rows: int
    n_tickets: int
    highest: np.ndarray

    def rows_of(self, block: Block) -> np.ndarray:
        return np.flatnonzero(
            block.keys % self.n_tickets
            <= self.highest.take(block.codes[:, 0] % len(self.highest))
        )


def feature_array(features: Sequence[str]) -> str:
    """Return a SQL expression that combines the features into the array of doubles passed to Python workers."""
    return transform_columns(f"double({name})" for name in features)


def bootstrap_key(key_columns: Sequence[str], seed: int) -> str:
    """Return a SQL expression for the hash that determines a row's count in each tree's bootstrap sample."""
    return random_bits(key_columns, seed, "bootstrap")


def compute_bin_edges(
    distributions: Distributions, features: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Compute edges for up to ``max_bins`` roughly equal-frequency bins per feature, plus a bin for missing values.

    The edges are exact quantiles, so bin assignments are unaffected by outliers or by shifting or scaling a feature.
    """
    distinct_values = {
        name: _get_low_cardinality_values(distributions, name, max_bins)
        for name in features
    }
    ranks = {
        name: [
            (distributions.size(name) - 1) * step // max_bins
            for step in range(1, max_bins)
        ]
        for name in features
        if distinct_values[name] is None
    }
    values_by_rank = distributions.at_ranks(ranks)

    def compute_edges(name: str) -> np.ndarray:
        if name in ranks:
            quantiles, counts = np.unique(
                [values_by_rank[name, rank] for rank in ranks[name]], return_counts=True
            )
            # A value that spans several quantiles gets its own bin.
            edges = np.union1d(quantiles, np.nextafter(quantiles[counts > 1], -np.inf))
            edges = edges[
                (edges >= distributions.buckets(name).low.iloc[0])
                & (edges < distributions.buckets(name).high.iloc[-1])
            ]
        else:
            edges = distinct_values[name][:-1] / 2 + distinct_values[name][1:] / 2
        return (
            np.union1d(edges, [sys.float_info.max])
            if distributions.missing(name)
            else edges
        )

    return [compute_edges(name) for name in features]


def pack(
    df: DataFrame,
    edges: Sequence[np.ndarray],
    layout: TrainingLayout,
    n_partitions: int,
) -> DataFrame:
    """Pack rows of ``key``, ``fold_no``, ``class_no`` and ``values`` into blocks, each with a ``block_id``.

    Rows are encoded before the shuffle to reduce their size, then distributed evenly by key across ``n_partitions``.
    """

    def encode(batch: pa.RecordBatch) -> Block:
        bins = np.column_stack(
            [
                np.searchsorted(*pair)
                for pair in zip(edges, to_matrix(batch["values"]).T)
            ]
        )
        codes = bins * layout.n_classes + batch["class_no"].to_numpy()[:, None]
        return Block(
            batch["key"].to_numpy(),
            batch["fold_no"].to_numpy(),
            codes.astype(layout.code_type),
        )

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_blocks(map(encode, batches)):
            partition_ids = (block.keys >> 32) % n_partitions
            order = np.argsort(partition_ids, kind="stable")
            for indices in np.split(
                order, np.flatnonzero(np.diff(partition_ids[order])) + 1
            ):
                yield to_single_row_batch(
                    block_id=int(partition_ids[indices[0]]),
                    **block.at(indices)._asdict(),
                )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_blocks(chunk for _, chunk in unpack(batches, layout)):
            yield to_single_row_batch(**block._asdict())

    chunks = df.mapInArrow(split_by_partition, f"block_id BIGINT, {_BLOCK_SCHEMA}")
    blocks = chunks.repartitionById(
        n_partitions, chunks["block_id"].cast("int")
    ).mapInArrow(merge_chunks, _BLOCK_SCHEMA)
    return with_columns(blocks, block_id="monotonically_increasing_id()")


def unpack(
    batches: Iterable[pa.RecordBatch], layout: TrainingLayout
) -> Iterator[tuple[int, Block]]:
    """Deserialize Arrow batches into ``(block_id, block)`` pairs."""
    for batch in batches:
        for block_id, keys, folds, codes in zip(
            *(batch[name] for name in ("block_id", *Block._fields))
        ):
            code_matrix = from_bytes(codes, layout.code_type).reshape(
                -1, len(layout.n_bins)
            )
            yield block_id.as_py(), Block(
                from_bytes(keys, np.int64), from_bytes(folds, np.int8), code_matrix
            )


def to_single_row_batch(**cells: int | bytes | np.ndarray) -> pa.RecordBatch:
    """Build a single-row record batch, serializing each array as a binary value."""
    return pa.record_batch(
        {
            name: [x.tobytes() if isinstance(x, np.ndarray) else x]
            for name, x in cells.items()
        }
    )


def from_bytes(scalar: pa.Scalar, dtype: np.dtype) -> np.ndarray:
    """Deserialize a binary Arrow scalar into a NumPy array."""
    return np.frombuffer(scalar.as_py(), dtype)


def compress_array(array: np.ndarray) -> bytes:
    """Compress an array with zstd. Bytes are grouped by their offset within a row, so unused bytes compress well."""
    if not array.size:
        return b""
    byte_planes = array.ravel().view(np.uint8).reshape(len(array), -1).T
    return np.array(byte_planes.shape, np.int64).tobytes() + pa.compress(
        byte_planes.ravel(), "zstd", asbytes=True
    )


def decompress_array(scalar: pa.Scalar, dtype: np.dtype) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a flat array in row-major order."""
    if not (payload := scalar.as_py()):
        return np.zeros(0, dtype)
    shape = np.frombuffer(payload, np.int64, 2)
    byte_planes = pa.decompress(
        payload[shape.nbytes :], int(shape.prod()), "zstd", asbytes=True
    )
    return np.frombuffer(byte_planes, np.uint8).reshape(shape).T.ravel().view(dtype)


def _coalesce_blocks(chunks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate chunks into blocks of about ``BLOCK_ROWS`` rows."""
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(chunk.keys)
        if n_rows >= BLOCK_ROWS:
            yield Block.joined(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield Block.joined(buffer)


def _get_low_cardinality_values(
    distributions: Distributions, feature: str, max_bins: int
) -> np.ndarray | None:
    """Return the feature's sorted distinct values if the first pass shows each can have its own bin, else None."""
    buckets = distributions.buckets(feature)
    return (
        buckets.low.to_numpy()
        if len(buckets) <= max_bins and (buckets.low == buckets.high).all()
        else None
    )
