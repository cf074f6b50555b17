"""Read an input table as a stream and process its micro-batches exactly once."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.sql import array_of
from riskloom.sources import storage
from riskloom.sources.tables import SCHEMAS, read_table, table_path

# Target number of micro-batches for a backlog. More are used if a batch would exceed the file limit.
BATCHES = 3
MAX_FILES_PER_BATCH = 4096
SINGLE_FILE_SPLITS = 12

BatchHandler = Callable[[DataFrame, int], None]


def start(
    stream_df: DataFrame,
    consume: BatchHandler,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``consume(batch, batch_no)``, resuming from the checkpoint in ``folder``.

    The query stops once it has caught up, unless a trigger ``interval`` such as ``"1 minute"`` is given.
    After a restart the last batch may be replayed with the same number, which upserts ignore.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(consume)
        .trigger(**trigger)
        .start(checkpointLocation=f"{folder}/progress")
    )


def process_new_files(
    spark: SparkSession, data_dir: str, table: str, consume: BatchHandler, folder: str
) -> None:
    """Run ``consume`` on all files of an input table that are not yet recorded in the checkpoint in ``folder``."""
    start(
        read_stream(spark, data_dir, table, folder), consume, folder
    ).awaitTermination()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    arrival: str | None = None,
) -> DataFrame:
    """Read an input table as a stream, for a query that is checkpointed in ``folder``.

    A growing table is normally a folder that receives new files. Spark's file source tracks whole files,
    so a single-file table is first split into staging files: all rows on the first run, then only new rows
    whenever the file changes. The staging files are ordered by the timestamp column ``arrival``, if given.
    """
    source_path = table_path(spark, data_dir, table)
    if storage.is_file(spark, source_path):
        source_path = _append_new_rows(
            read_table(spark, data_dir, table),
            source_path,
            f"{folder}/arrivals",
            arrival,
        )
    n_files = storage.count_entries(spark, source_path, "[!_.]*")
    files_per_batch = min(MAX_FILES_PER_BATCH, max(1, math.ceil(n_files / BATCHES)))
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )


def _append_new_rows(
    df: DataFrame, file: str, staging_dir: str, arrival: str | None
) -> str:
    """Append the file's rows that are missing from ``staging_dir``. This also recovers from a partial write."""
    spark = df.sparkSession
    marker_path = f"{staging_dir}/_source"
    version = f"{file}: {storage.get_file_version(spark, file)}"
    if storage.read_text(spark, marker_path) != version:
        if storage.exists(spark, staging_dir):
            df = df.exceptAll(spark.read.schema(df.schema).parquet(staging_dir))
        splits = _split_by_arrival(df, arrival) if arrival else [df]
        for split_df in splits:
            split_df.repartition(SINGLE_FILE_SPLITS // len(splits)).write.mode(
                "append"
            ).parquet(staging_dir)
        storage.write_note(spark, marker_path, version)
    return staging_dir


def _split_by_arrival(df: DataFrame, arrival: str) -> list[DataFrame]:
    """Split rows into roughly equal buckets by arrival time, earliest first, since the stream reads files in write order."""
    arrival_micros = f"unix_micros({arrival})"
    quantiles = [i / BATCHES for i in range(1, BATCHES + 1)]
    (upper_bounds,) = df.selectExpr(
        f"percentile_approx({arrival_micros}, {array_of(quantiles)})"
    ).first()
    return [
        df.where(
            f"size(filter({array_of(upper_bounds or [0])}, own -> own < {arrival_micros})) = {n}"
        )
        for n in range(BATCHES)
    ]
