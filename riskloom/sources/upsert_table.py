"""A merge-on-read Parquet table that supports batch upserts without full rewrites."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskloom.frames import no_rows, with_columns
from riskloom.sources import storage
from riskloom.sources.sinks import write_table

# Compact the change batches into a new snapshot after this many batches.
SNAPSHOT_EVERY = 64

_CHANGES, _SNAPSHOT = "changes", "snapshot"


class UpsertTable:
    """A keyed table, stored as its latest snapshot plus all subsequent change batches.

    Each upsert writes only its own rows to a new folder, so its cost scales with the batch size, not
    the table size. Writes are atomic and idempotent: a folder becomes visible only once committed, so
    a failed write leaves the previous state readable, and a replayed batch is stored only once.

    ``merge`` reduces the stored versions of each key to the current row. It takes and returns the
    columns of ``schema`` plus ``batch_no``, and must treat its own output like any other version.
    Without it, the table is append-only. Concurrent writers are not supported.

    ``dated_by`` names a date column that is part of the key. If set, the table is partitioned by year:
    reads with a start date prune earlier partitions, and compaction rewrites only the changed ones.
    ``merge`` must then be able to compute a year's current rows from that year's versions alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda versions: versions,
        dated_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._merge = merge
        self._dated_by = dated_by
        self._schema = f"{schema}, batch_no BIGINT"
        self.last_batch_no = -1
        self._batches_since_snapshot = 0
        # Active folders per partition: the latest snapshot and all subsequent change batches.
        self._live: dict[str, list[str]] = {}
        for name in self._folder_names():
            if storage.exists(spark, f"{path}/{name}/_SUCCESS"):
                self._admit(name)

    def upsert(self, df: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Write a batch and return its stored rows. ``batch_no`` defaults to ``last_batch_no + 1``."""
        batch_no = self.last_batch_no + 1 if batch_no is None else batch_no
        name = _batch_folder_name(batch_no, _CHANGES)
        if batch_no > self.last_batch_no:
            if self._batches_since_snapshot >= SNAPSHOT_EVERY:
                self._take_snapshot()
            self._write(df.selectExpr("*", f"{batch_no}L AS batch_no"), name)
        return self._scan(
            {partition: [name] for partition in self._partitions_of(name)}
        ).drop("batch_no")

    def versions(self, since: date | None = None, after_batch: int = -1) -> DataFrame:
        """Return unmerged row versions with their ``batch_no``, optionally filtered by start date or batch number."""
        folders = {
            partition: [name for name in names if _parse_batch_no(name) > after_batch]
            for partition, names in self._live.items()
            if not since or _parse_partition_year(partition) >= since.year
        }
        versions = self._scan(folders).where(f"batch_no > {after_batch}")
        return versions.where(col(self._dated_by) >= since) if since else versions

    def read(
        self, matching: DataFrame | None = None, since: date | None = None
    ) -> DataFrame:
        """Return the current rows, optionally limited to the keys in ``matching`` and to dates on or after ``since``.

        A ``since`` column in ``matching`` sets a start date per key.
        """
        versions = self.versions(since)
        if matching is not None:
            keys_df = matching.toDF(*(f"_{name}" for name in matching.columns))
            conditions = (
                (
                    f"{self._dated_by} >= _since"
                    if name == "since"
                    else f"{name} = _{name}"
                )
                for name in matching.columns
            )
            versions = versions.join(
                keys_df, expr(" AND ".join(conditions)), "left_semi"
            )
        return self._merge(versions).drop("batch_no")

    def unseen(
        self, df: DataFrame, key: str, event_time: str, batch_no: int
    ) -> DataFrame:
        """Return the distinct rows whose key was not stored by any batch before ``batch_no``.

        Duplicates share the same ``event_time``, so the scan skips rows older than the batch's earliest
        event. The rest is semi-joined to the batch's keys, so a small batch never shuffles the table.
        The batch is deduplicated first, so a heavily repeated key does not cause skew.
        """
        distinct_df = df.distinct()
        min_event_time = df.selectExpr(f"min({event_time})").scalar()
        existing_keys_df = (
            self.versions()
            .where(f"batch_no < {batch_no}")
            .where(col(event_time) >= min_event_time)
            .select(key)
        )
        return distinct_df.join(
            existing_keys_df.join(distinct_df, key, "left_semi"), key, "left_anti"
        )

    def years(self) -> list[int]:
        """Return the sorted partition years. Only applies to tables with ``dated_by`` set."""
        return sorted(map(_parse_partition_year, self._live))

    def superseded_folders(self) -> list[str]:
        """Return the folders replaced by a snapshot. They are retained for readers that may still use them."""
        active = set().union(*self._live.values())
        names = self._folder_names()
        return [
            f"{self._path}/{name}"
            for name in names
            if name not in active and _parse_batch_no(name) < self.last_batch_no
        ]

    def _folder_names(self) -> list[str]:
        return [
            name
            for name in storage.list_names(self._spark, self._path)
            if name.endswith((_CHANGES, _SNAPSHOT))
        ]

    def _take_snapshot(self) -> None:
        changed_partitions = {
            partition: names
            for partition, names in self._live.items()
            if names[-1].endswith(_CHANGES)
        }
        self._write(
            self._merge(self._scan(changed_partitions)),
            _batch_folder_name(self.last_batch_no, _SNAPSHOT),
        )

    def _write(self, versions: DataFrame, name: str) -> None:
        partition_cols = {"year": f"year({self._dated_by})"} if self._dated_by else {}
        write_table(
            with_columns(versions, **partition_cols),
            f"{self._path}/{name}",
            *partition_cols,
        )
        self._admit(name)

    def _admit(self, name: str) -> None:
        is_snapshot = name.endswith(_SNAPSHOT)
        self.last_batch_no = _parse_batch_no(name)
        self._batches_since_snapshot = (
            0 if is_snapshot else self._batches_since_snapshot + 1
        )
        for partition in self._partitions_of(name):
            self._live[partition] = (
                [name] if is_snapshot else [*self._live.get(partition, []), name]
            )

    def _partitions_of(self, name: str) -> list[str]:
        if not self._dated_by:
            return [""]
        return [
            entry
            for entry in storage.list_names(self._spark, f"{self._path}/{name}")
            if entry.startswith("year=")
        ]

    def _scan(self, folders: dict[str, list[str]]) -> DataFrame:
        paths = [
            f"{self._path}/{name}/{partition}"
            for partition, names in folders.items()
            for name in names
        ]
        return (
            self._spark.read.schema(self._schema).parquet(*paths)
            if paths
            else no_rows(self._spark, self._schema)
        )


def find_superseded_batches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the ``superseded_folders`` of every upsert table whose path matches a glob pattern."""
    paths = {
        snapshot.rpartition("/")[0]
        for snapshot in storage.find_paths(spark, f"{pattern}/[0-9]*-{_SNAPSHOT}")
    }
    date_col_by_path = {
        path: "date" if storage.find_paths(spark, f"{path}/*/year=*") else None
        for path in sorted(paths)
    }
    tables = (
        UpsertTable(spark, path, "date DATE", dated_by=dated_by)
        for path, dated_by in date_col_by_path.items()
    )
    return [folder for table in tables for folder in table.superseded_folders()]


def _parse_batch_no(name: str) -> int:
    return int(name.partition("-")[0])


def _parse_partition_year(partition: str) -> int:
    return int(partition.removeprefix("year="))


def _batch_folder_name(batch_no: int, kind: str) -> str:
    return f"{batch_no:012d}-{kind}"
