"""Spark runtime utilities: sessions, shared scratch space, checkpoints and concurrent actions."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager, suppress
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import RiskloomError
from riskloom.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2**21
SPLIT_BYTES = 128 * 2**20
BROADCAST_ROWS = 2**18

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Maps each ``map_batches`` result to its source DataFrame and the transforms applied to that source.
_transform_chains: WeakKeyDictionary[
    DataFrame, tuple[DataFrame, tuple[BatchTransform, ...]]
] = WeakKeyDictionary()

# Stack of previous values per (session, config key), with one entry per active ``_override_setting`` block.
_saved_settings: dict[tuple[SparkSession, str], list[str]] = {}
_settings_lock = threading.Lock()


def build_session(
    name: str = "riskloom", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with ``SESSION_DEFAULTS``, overridden by ``settings``. Jobs also accept any other session."""
    builder = SparkSession.builder.appName(name).config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RiskloomError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/riskloom-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it has at most ``max_rows`` rows. Assumes narrow rows."""
    materialized_df = materialize(df)
    return (
        materialized_df.hint("broadcast")
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table (see ``scratch_tables``) that is kept until the process exits."""
    return keep_until_exit(scratch_tables(df.sparkSession))(df)


def keep_until_exit[Scratch](
    context_manager: AbstractContextManager[Scratch],
) -> Scratch:
    """Enter a scratch-space context manager and defer its cleanup until the process exits."""
    exit_stack = ExitStack()
    # If the JVM has already stopped at exit, cleanup is left to the directory's retention policy.
    exit_stack.enter_context(suppress(Py4JError, ConnectionError))
    atexit.register(exit_stack.close)
    return exit_stack.enter_context(context_manager)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame as Parquet to the shared directory and reads it back.

    Unlike checkpoints, these tables support column pruning and have a known size. They are written to a
    temporary directory that is deleted on exit, so any result used outside the block must be materialized.
    """
    with storage.temporary_folder(spark, get_shared_dir(spark)) as temp_dir:

        def write_scratch_table(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield write_scratch_table


@contextmanager
def running_table(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``scratch_tables``, for iterative results that each derive from the previous one. Only the latest is kept."""
    with ExitStack() as cleanup_stack:

        def replace_table(df: DataFrame) -> DataFrame:
            with cleanup_stack.pop_all():
                return cleanup_stack.enter_context(scratch_tables(spark))(df)

        yield replace_table


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as soon as each action finishes instead of waiting for garbage collection."""
    return _override_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size for wide rows. Otherwise a Python worker holds most of its partition in memory."""
    return _override_setting(spark, BATCH_BYTES_SETTING, str(SMALL_BATCH_BYTES))


def map_batches(
    df: DataFrame, transform: BatchTransform, schema: StructType
) -> DataFrame:
    """Like ``mapInArrow``, but fuse consecutive transforms so they share one Python worker.

    Otherwise Spark starts one worker per transform for every task, each with its own interpreter and batches.
    """
    source_df, previous_transforms = _transform_chains.get(df, (df, ()))
    transforms = (*previous_transforms, transform)
    mapped_df = source_df.mapInArrow(
        lambda batches: reduce(lambda acc, fn: fn(acc), transforms, batches), schema
    )
    _transform_chains[mapped_df] = source_df, transforms
    return mapped_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it is too small to have one input split per core.

    Call this before expensive per-row work, with unique ``keys``. Large DataFrames are returned unchanged.
    """
    return df.repartition(_default_parallelism(df), *keys) if _is_small(df) else df


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_if_small``, for a table read directly from files. Skips the shuffle if there is a file per core."""
    return (
        df.repartition(_default_parallelism(df), *keys)
        if _is_small(df) and _has_few_files(df)
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If threads overlap, the last one to exit restores the original value."""
    with _settings_lock:
        _saved_settings.setdefault((spark, name), []).append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, _saved_settings[spark, name].pop())
            if not _saved_settings[spark, name]:
                del _saved_settings[spark, name]


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _has_few_files(df: DataFrame) -> bool:
    return len(df.inputFiles()) < _default_parallelism(df)


def _is_small(df: DataFrame) -> bool:
    estimated_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return estimated_bytes < _default_parallelism(df) * SPLIT_BYTES
