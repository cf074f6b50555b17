"""A versioned table published as complete, validated releases, with a pointer to the current one.

Each release is written once to its own directory, which never moves, and is committed by atomically
creating a small pointer file. Readers therefore keep a consistent snapshot while new releases are
published, even on object stores, where directory renames are slow and not atomic.
"""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.sources import storage
from riskloom.sources.sinks import write_json_summary
from riskloom.sources.staging import STAGING_PREFIX

# The leading underscore hides both directories from Spark's readers, which could otherwise mix releases.
RELEASES, POINTERS = "_releases", "_pointers"


class Release(NamedTuple):
    """The contents of a pointer file: the release number, directory name and schema DDL."""

    release_no: int
    folder: str
    schema: str


class VersionedTable:
    """A table stored as releases under a path. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path.rstrip("/")
        self._made: list[storage.OwnedFolder] = []

    def current(self) -> Release | None:
        """Return the release referenced by the latest pointer, or None if nothing has been published."""
        pointers = self._pointers()
        return self._release_of(pointers[-1]) if pointers else None

    def history(self) -> list[Release]:
        """Return every release that has been current, in commit order."""
        return list(map(self._release_of, self._pointers()))

    def read(self, release: Release | None = None) -> DataFrame:
        """Read the current release, or an earlier one that has not been deleted."""
        release = release or self.current()
        if release is None or not storage.exists(self._spark, self._rows_of(release)):
            raise MissingInputError(f"{self.path} has no such release")
        return self._spark.read.schema(release.schema).parquet(self._rows_of(release))

    def publish(
        self, df: DataFrame, release_no: int, validate: Callable[[DataFrame], None]
    ) -> Release:
        """Write a release, run ``validate`` on the stored data, and commit it as the current release.

        On error, the uncommitted data is deleted. Fails if another writer has published in the meantime.
        """
        pointer_path = self._next_pointer()
        release_dir = storage.OwnedFolder(
            self._spark, f"{self.path}/{RELEASES}", f"{release_no}-"
        )
        release = Release(
            release_no,
            release_dir.path.rpartition("/")[2],
            df.schema.toNullable().toDDL(),
        )
        try:
            df.write.parquet(self._rows_of(release), compression="zstd")
            validate(self.read(release))
            self._point(pointer_path, release)
        except BaseException:
            # A rename can succeed despite reporting an error, so check whether the release was committed.
            if self.current() != release:
                release_dir.remove()
            raise
        self._made.append(release_dir)
        return release

    def restore(self, release: Release) -> None:
        """Roll back to a release from ``history``, provided its data still exists."""
        self.read(release)
        self._point(self._next_pointer(), release)

    def remove_superseded(self) -> None:
        """Delete the releases published by this instance that are no longer current."""
        superseded_paths = set(self.leftovers())
        for release_dir in self._made:
            if release_dir.path in superseded_paths:
                release_dir.remove()

    def leftovers(self) -> list[str]:
        """List the directories of superseded releases and killed runs. The current release is never included."""
        names = storage.list_names(self._spark, f"{self.path}/{RELEASES}")
        current = self.current()
        return [
            f"{self.path}/{RELEASES}/{name}"
            for name in names
            if not current or name != current.folder
        ]

    def _point(self, pointer_path: str, release: Release) -> None:
        with storage.temporary_folder(
            self._spark, f"{self.path}/{POINTERS}", STAGING_PREFIX
        ) as staging_dir:
            write_json_summary(self._spark, f"{staging_dir}/pointer", release._asdict())
            storage.rename(self._spark, f"{staging_dir}/pointer", pointer_path)

    def _next_pointer(self) -> str:
        return (
            f"{self.path}/{POINTERS}/{int(max(self._pointers(), default=0)) + 1:012d}"
        )

    def _pointers(self) -> list[str]:
        return [
            name
            for name in storage.list_names(self._spark, f"{self.path}/{POINTERS}")
            if name.isdigit()
        ]

    def _release_of(self, pointer_name: str) -> Release:
        return Release(
            **json.loads(
                storage.read_text(self._spark, f"{self.path}/{POINTERS}/{pointer_name}")
            )
        )

    def _rows_of(self, release: Release) -> str:
        return f"{self.path}/{RELEASES}/{release.folder}/rows"
