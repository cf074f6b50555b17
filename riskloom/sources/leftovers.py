"""Find stale output from earlier runs. riskloom itself only deletes data created by the current run."""

from pyspark.sql import SparkSession

from riskloom.sources import storage
from riskloom.sources.releases import RELEASES, VersionedTable
from riskloom.sources.staging import STAGING_PREFIX, SUPERSEDED_DIR
from riskloom.sources.upsert_table import find_superseded_batches

# Jobs publish at most this many levels below their output directory.
MAX_SEARCH_DEPTH = 3


def find_stale_dirs(spark: SparkSession, output_dir: str) -> list[str]:
    """List replaced tables, superseded releases, compacted batches and staging directories under ``output_dir``.

    Current tables are never included. A running job's staging directory is, so only call this while no job
    is writing to ``output_dir``.
    """
    stale_dirs = set()
    for dir_glob in (
        output_dir.rstrip("/") + "/[!_]*" * depth for depth in range(MAX_SEARCH_DEPTH)
    ):
        stale_dirs.update(
            storage.find_paths(spark, f"{dir_glob}/{STAGING_PREFIX}*"),
            find_superseded_batches(spark, dir_glob),
        )
        stale_dirs.update(storage.find_paths(spark, f"{dir_glob}/{SUPERSEDED_DIR}/*"))
        for releases_dir in storage.find_paths(spark, f"{dir_glob}/{RELEASES}"):
            stale_dirs.update(
                VersionedTable(spark, releases_dir.rpartition("/")[0]).leftovers()
            )
    return sorted(stale_dirs)
