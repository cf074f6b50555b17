"""Staged writes that replace a directory only once the new output is complete.

Output is written to a hidden staging directory next to the target. A commit is two renames, and an abort deletes
the staging directory. The previous output is never deleted: it is moved to ``_superseded/`` and can be restored.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from riskloom.errors import OutputConflictError
from riskloom.sources import storage

STAGING_PREFIX = "_draft-"
SUPERSEDED_DIR = "_superseded"

# Matches the data files, partition directories, markers and checksums created by Spark's writers.
SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


@contextmanager
def staged(
    spark: SparkSession, path: str, own_names: str = SPARK_OUTPUT_GLOB
) -> Iterator[str]:
    """Yield an unused staging path for writing and validation, and commit it to ``path`` if the block succeeds.

    ``path`` is unchanged until the commit and after any error. Raises ``OutputConflictError`` if it contains
    an entry that does not match the glob pattern ``own_names``.
    """
    parent, _, name = (
        path.rstrip("/").rpartition("/")
        if "/" in path.rstrip("/")
        else (".", "/", path.rstrip("/"))
    )
    path_exists = storage.exists(spark, path)
    if path_exists and storage.count_entries(spark, path, "*") > storage.count_entries(
        spark, path, own_names
    ):
        raise OutputConflictError(
            f"{path} holds files that are not a job's result: choose another output folder"
        )
    with storage.temporary_folder(spark, parent, STAGING_PREFIX) as staging_dir:
        yield f"{staging_dir}/{name}"
        with _move_to_backup(spark, parent, name):
            storage.rename(spark, f"{staging_dir}/{name}", path)


@contextmanager
def staged_files(
    spark: SparkSession, path: str, own_names: str
) -> Iterator[storage.TaskFolder]:
    """Like ``staged``, for tasks that write named files.

    Partial files left by failed tasks are deleted with the staging directory.
    """
    with staged(spark, path, own_names) as staging_path:
        storage.make_folder(spark, staging_path)
        yield storage.TaskFolder(
            spark, staging_path, attempts=staging_path.rpartition("/")[0]
        )


@contextmanager
def _move_to_backup(spark: SparkSession, parent: str, name: str) -> Iterator[None]:
    """Move any existing output to a backup path, and restore it if the block fails."""
    path = f"{parent}/{name}"
    backup_suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    if not storage.exists(spark, path):
        yield
        return
    storage.make_folder(spark, f"{parent}/{SUPERSEDED_DIR}")
    storage.rename(
        spark, path, backup_path := f"{parent}/{SUPERSEDED_DIR}/{name}-{backup_suffix}"
    )
    try:
        yield
    except BaseException:
        storage.rename(spark, backup_path, path)
        raise
