"""Store data needed by many tasks once in the shared directory, instead of replicating it through a shuffle."""

import pyarrow as pa
from pyspark.sql import SparkSession

from riskloom.runtime import keep_until_exit, get_shared_dir
from riskloom.sources import storage
from riskloom.sources.storage import TaskFolder


class SharedArrowStore:
    """Arrow tables keyed by integer. Tables written by tasks can be read by any task of a later action."""

    def __init__(self, folder: TaskFolder):
        self._folder = folder

    def put(self, key: int, table: pa.Table) -> None:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write(table)
        self._folder.write(str(key), sink.getvalue())

    def get(self, key: int) -> pa.Table:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        return pa.ipc.open_stream(
            self._folder.read(str(key)), options=options
        ).read_all()


def new_shelf(spark: SparkSession) -> SharedArrowStore | None:
    """Create an empty store that lasts until process exit. Return None if Arrow cannot access the shared directory."""
    path = keep_until_exit(storage.temporary_folder(spark, get_shared_dir(spark)))
    storage.write_note(spark, f"{path}/_shelf", "")
    if not storage.is_arrow_accessible(storage.qualify_path(spark, f"{path}/_shelf")):
        return None
    return SharedArrowStore(TaskFolder(spark, path))
