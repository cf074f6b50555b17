"""An all-to-all shuffle that batches small items into packets instead of sending one row per item.

Every shard has items for every bucket, so a single-stage shuffle would need shards * buckets packets.
To avoid this, each task's fan-out is bounded. If there are more buckets, an extra hop merges the packets
from a group of shards (a lane) and repartitions them by the next key bits, as in a butterfly network.
Each hop can combine equal items, so no task receives every copy of an item that occurs in all shards.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from riskloom.llm.arrays import changes, counts_to_offsets

FAN_OUT_BITS = 14
PACKET_SCHEMA = (
    "from_lane BIGINT, from_bucket BIGINT, lane BIGINT, bucket BIGINT, cargo BINARY"
)


class Payload(Protocol):
    """Serializable items sorted by ``keys``."""

    keys: np.ndarray

    def packed(self, slices: list[slice]) -> Iterator[bytes]:
        """Serialize each slice of the items to bytes."""


class ShuffleRoute:
    """A multi-hop shuffle from ``n_shards`` shards to about as many buckets. Routing ignores the low ``spare_bits``."""

    def __init__(self, n_shards: int, spare_bits: int):
        bucket_bits = max((n_shards - 1).bit_length(), 1)
        self.key_bits = bucket_bits + spare_bits
        self._n_hops = math.ceil(bucket_bits / FAN_OUT_BITS)
        self._hop_bits = math.ceil(bucket_bits / self._n_hops)
        self._spare_bits = spare_bits

    def packets(self, cargo: Payload, lane: int, bucket: int = 0, hop: int = 1) -> dict:
        """Build a hop's ``PACKET_SCHEMA`` columns from the previous lane and bucket. A shard starts as its own lane."""
        buckets = cargo.keys >> max(
            self.key_bits - hop * self._hop_bits, self._spare_bits
        )
        buckets, payloads = pack_by_address(cargo, buckets)
        header = {
            "from_lane": lane,
            "from_bucket": bucket,
            "lane": lane >> self._hop_bits,
        }
        return {
            name: np.full(len(buckets), value) for name, value in header.items()
        } | {"bucket": buckets, "cargo": payloads}

    def stations(
        self, packets: DataFrame, merge: Callable[[pa.Table], Payload]
    ) -> list[GroupedData]:
        """Return the grouped packets after each hop. ``merge`` combines a group into the payload for the next hop."""

        def make_forwarder(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: pa.table(
                self.packets(
                    merge(group),
                    group["lane"][0].as_py(),
                    group["bucket"][0].as_py(),
                    hop,
                )
            )

        stages = [packets.groupBy("lane", "bucket")]
        for hop in range(2, self._n_hops + 1):
            stages.append(
                stages[-1]
                .applyInArrow(make_forwarder(hop), PACKET_SCHEMA)
                .groupBy("lane", "bucket")
            )
        return stages

    def coarsened(self, keys: np.ndarray) -> np.ndarray:
        """Zero the spare bits of each key, which preserves its bucket and reduces shuffle size."""
        return keys >> self._spare_bits << self._spare_bits


def pack_by_address(
    cargo: Payload, addresses: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the address and serialized items for each run of consecutive items with the same address."""
    starts = np.flatnonzero(changes(addresses))
    slices = [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(addresses)])]
    return addresses[starts], pa.array(list(cargo.packed(slices)), pa.binary())


def pack_numbers(columns: Sequence[np.ndarray], slices: list[slice]) -> Iterator[bytes]:
    """Compress each slice of the 64-bit integer columns to a few bytes per row. The first column must be sorted."""
    compressor = zstandard.ZstdCompressor(level=1)
    return (
        _pack_byte_planes(
            compressor, np.stack([column[row_slice] for column in columns])
        )
        for row_slice in slices
    )


def unpack_numbers(packets: pa.Table, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``pack_numbers`` packets into concatenated columns and packet offsets, including the end offset."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = [
        _unpack_byte_planes(decompressor, payload.as_buffer(), n_columns)
        for payload in packets["cargo"]
    ]
    return np.hstack([np.empty((n_columns, 0), np.int64), *chunks]), counts_to_offsets(
        [chunk.shape[1] for chunk in chunks]
    )


def _pack_byte_planes(
    compressor: zstandard.ZstdCompressor, columns: np.ndarray
) -> bytes:
    """Compress integer columns as byte planes, skipping all-zero planes. The sorted first column is delta-encoded."""
    base_value, columns[0] = columns[0, :1].tobytes(), np.diff(
        columns[0], prepend=columns[0, 0]
    )
    is_used = np.bitwise_or.reduce(columns, axis=1).view(np.uint8).reshape(-1, 8) > 0
    planes = (
        columns.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)[is_used]
    )
    return (
        base_value
        + np.packbits(is_used).tobytes()
        + compressor.compress(planes.tobytes())
    )


def _unpack_byte_planes(
    decompressor: zstandard.ZstdDecompressor, packed: pa.Buffer, n_columns: int
) -> np.ndarray:
    is_used = (
        np.unpackbits(np.frombuffer(packed, np.uint8, n_columns, 8))
        .view(bool)
        .reshape(-1, 8)
    )
    planes = np.frombuffer(
        decompressor.decompress(packed[8 + n_columns :]), np.uint8
    ).reshape(is_used.sum(), -1)
    columns = np.zeros((n_columns, planes.shape[1]), np.int64)
    columns.view(np.uint8).reshape(n_columns, -1, 8).transpose(0, 2, 1)[
        is_used
    ] = planes
    columns[0] = np.frombuffer(packed, np.int64, 1) + columns[0].cumsum()
    return columns
