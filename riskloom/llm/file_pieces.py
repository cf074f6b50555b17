"""Split large record files across tasks, at the same record boundaries a sequential reader would find.

Searching for the next record from an arbitrary offset is speculative, since a payload may contain nested records.
Each byte range is therefore scanned from its candidate start to the first record past its end. The first range is
always valid, and a later one is valid if it starts where the preceding ranges end. Otherwise it is rescanned
from that offset.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.frames import with_columns
from riskloom.runtime import materialize
from riskloom.sources.storage import open_in_task

WINDOW_BYTES = 8 * 2**20

_SEARCH_BYTES = 2**12


class BufferedFileView:
    """Bytes-like view of an open file with ``len``, slicing and ``find``. Only one window is buffered in memory."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = WINDOW_BYTES):
        self._file = file
        self._size = file.size()
        self._window_bytes = window_bytes
        self._origin, self._window = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, part: slice) -> bytes:
        start, stop, _ = part.indices(self._size)
        if start < self._origin or stop > self._origin + len(self._window):
            # Keep a small look-behind buffer, since readers seek back from the end of a record to its content.
            self._origin = max(start - self._window_bytes // 8, 0)
            window_stop = min(max(stop, start + self._window_bytes), self._size)
            self._window = self._file.read_at(window_stop - self._origin, self._origin)
        return self._window[start - self._origin : stop - self._origin]

    def find(self, pattern: bytes, start: int) -> int:
        for offset in range(start, self._size, _SEARCH_BYTES):
            if (
                index := self[offset : offset + _SEARCH_BYTES + len(pattern) - 1].find(
                    pattern
                )
            ) >= 0:
                return offset + index
        return -1


# Takes a file's path, its content and a start offset, and yields the offsets of the records found from there.
RecordStartFinder = Callable[[str, BufferedFileView, int], Iterator[int]]


def compute_file_splits(
    files_df: DataFrame, split_bytes: int, find_record_starts: RecordStartFinder
) -> DataFrame:
    """Return splits (path, uri, start, stop) for files (path, uri, length), with roughly one partition per split.

    The splits cover each file without overlap. A file of at most ``split_bytes`` is a single split and is not scanned.
    """
    offsets_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, greatest(length - 1, 0), {split_bytes})) AS floor"
    )
    ranges_df = materialize(with_columns(offsets_df, start="floor", stop="length"))
    n_tasks = max(ranges_df.count(), 1)

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_in_task(row["uri"]) as file:
                    offsets = find_record_starts(
                        row["path"], BufferedFileView(file), row["start"]
                    )
                    start = stop = next(offsets, row["length"])
                    while stop < row["floor"] + split_bytes:
                        stop = next(offsets, row["length"])
                yield pa.RecordBatch.from_pylist(
                    [row | {"start": start, "stop": stop}], batch.schema
                )

    is_last = f"floor + {split_bytes} >= length"
    pending_df = ranges_df.where(f"NOT {is_last}")
    resolved_df = ranges_df.where(is_last)
    prev_stop = "max(stop) OVER (PARTITION BY path ORDER BY floor ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    while True:
        scanned_df = pending_df.repartition(n_tasks).mapInArrow(
            scan_ranges, ranges_df.schema.toNullable()
        )
        combined_df = materialize(
            with_columns(
                scanned_df.union(resolved_df), reached=f"coalesce({prev_stop}, 0)"
            )
        )
        is_aligned = f"(floor = 0 OR {is_last} OR start = reached)"
        pending_df = (
            combined_df.where(f"NOT {is_aligned}")
            .withColumn("start", combined_df["reached"])
            .drop("reached")
        )
        resolved_df = combined_df.where(is_aligned).drop("reached")
        if pending_df.isEmpty():
            splits_df = combined_df.where("reached < stop").selectExpr(
                "path", "uri", "reached AS start", "stop"
            )
            return splits_df.repartition(n_tasks)
