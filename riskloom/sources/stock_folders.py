"""Read and write directories with one file per stock, used to exchange prices and features with other tools.

Spark's writers cannot set file names or preserve raw bytes, so tasks write these files through Arrow, into a
staging directory that is committed only after all tasks succeed. Writers return a manifest of their files as
a DataFrame, which readers can use to load them. Directories without a manifest are read by Spark itself.
"""

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.frames import create_local_df, with_columns
from riskloom.runtime import materialize, repartition_if_small
from riskloom.sources import storage
from riskloom.sources.staging import staged_files
from riskloom.sources.storage import TaskFolder

DATE_HEADER = "Date"

# Spark's readers skip file names that start with an underscore or a dot, and cannot open names containing a colon.
_UNUSUAL_NAME = "^[_.]|:"
_UNUSUAL_GLOB = "{[_.]*,*:*}"

# Maps lowercased headers in other tools' feature files to the canonical column names.
_HEADER_ALIASES = {
    name: f"{name}_price" for name in ("open", "high", "low", "close")
} | {name: f"trade_{name}" for name in ("date", "month", "quarter")}


def save_raw_files(files_df: DataFrame, path: str) -> DataFrame:
    """Write each non-null ``body`` unchanged to its ``file_name``, and return the rows without the ``body`` column."""
    with staged_files(files_df.sparkSession, path, "*.csv") as folder:

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, body in zip(batch["file_name"].to_pylist(), batch["body"]):
                    if body.is_valid:
                        folder.write(name, body.as_buffer())
                yield batch.drop_columns("body")

        return materialize(
            files_df.mapInArrow(write_files, files_df.drop("body").schema)
        )


def load_raw_files(manifest_df: DataFrame, path: str) -> DataFrame:
    """Read the raw files listed in the manifest's ``file_name`` column as (stock, body) rows."""
    folder = TaskFolder(manifest_df.sparkSession, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in _iter_file_names(batches):
            body = folder.read(name).decode(errors="replace")
            yield pa.record_batch(
                {"stock": [name.removesuffix(".csv")], "body": [body]}
            )

    return manifest_df.select("file_name").mapInArrow(
        read_files, "stock STRING, body STRING"
    )


def save_stock_files(prices_df: DataFrame, path: str) -> DataFrame:
    """Write one date-sorted Parquet file per stock, without the ``stock`` column, and return every ``file_name``."""
    with staged_files(prices_df.sparkSession, path, "*.parquet") as folder:

        def write_stock_file(table: pa.Table) -> pa.Table:
            name = f"{quote(table['stock'][0].as_py(), safe='&')}.parquet"
            content = pa.BufferOutputStream()
            pq.write_table(
                table.drop_columns("stock").sort_by("trade_date"),
                content,
                use_dictionary=False,
            )
            folder.write(name, content.getvalue())
            return pa.table({"file_name": [name]})

        return materialize(
            prices_df.groupBy("stock").applyInArrow(
                write_stock_file, "file_name STRING"
            )
        )


def discover_files(
    spark: SparkSession, path: str, suffix: str
) -> tuple[DataFrame, DataFrame]:
    """Find a directory's files with the suffix, returning a ``file_name`` manifest and the same rows with ``content``.

    Spark's file index lists the directory and its reader distributes the files across tasks, so any file system
    configured for Spark works. Only files that Spark skips or cannot open are fetched through Arrow.
    """
    if not storage.exists(spark, path):
        raise MissingInputError(f"the folder {path} is missing")
    binary_df = spark.read.format("binaryFile").load(path, pathGlobFilter=f"*{suffix}")
    manifest_df = storage.get_indexed_file_names(binary_df).where(
        f"file_name NOT RLIKE '{_UNUSUAL_NAME}'"
    )
    readable_df = binary_df.where(f"_metadata.file_name NOT RLIKE '{_UNUSUAL_NAME}'")
    files_df = readable_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "content"
    )
    files_df = files_df.union(
        with_columns(
            manifest_df.join(files_df.drop("content"), "file_name", "left_anti"),
            content="X''",
        )
    )
    if not (
        skipped_names := [
            (name,)
            for name in storage.list_names(spark, path, _UNUSUAL_GLOB)
            if name.endswith(suffix)
        ]
    ):
        return manifest_df, files_df
    skipped_df = create_local_df(spark, skipped_names, "file_name STRING")
    try:
        fetched_df = _fetch_files(repartition_if_small(skipped_df, "file_name"), path)
    except (pa.ArrowException, OSError):
        # Arrow cannot access this file system, so these files are reported as unreadable.
        fetched_df = with_columns(skipped_df, content="binary(NULL)")
    return manifest_df.union(skipped_df), files_df.union(fetched_df)


def load_stock_files(
    manifest_df: DataFrame, path: str, schema: StructType
) -> DataFrame:
    """Read the files listed in the manifest and parse them like ``parse_stock_files``.

    Missing files are reported in ``read_error``. Any other storage error fails the task so that Spark retries it.
    Each task holds one file in memory at a time.
    """
    folder = TaskFolder(manifest_df.sparkSession, path)

    def read_contents(batch: pa.RecordBatch) -> Iterator[bytes | None]:
        return (_read_if_exists(folder, name) for name in _iter_file_names([batch]))

    return _parse_contents(manifest_df.select("file_name"), read_contents, schema)


def parse_stock_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``content`` of Parquet and CSV files into rows, deriving ``stock`` from each ``file_name``.

    A file that has no content or cannot be read with ``schema`` produces a single row with the reason in
    ``read_error``, and none of its data is used. ``read_error`` is null in all other rows.
    """
    return _parse_contents(
        files_df,
        lambda batch: (content.as_py() for content in batch["content"]),
        schema,
    )


def _parse_contents(
    files_df: DataFrame,
    read_contents: Callable[[pa.RecordBatch], Iterable[bytes | None]],
    schema: StructType,
) -> DataFrame:
    arrow_file_schema = to_arrow_schema(schema.toNullable())
    output_schema = StructType(
        [*StructType.fromDDL("stock STRING, read_error STRING"), *schema.toNullable()]
    )
    arrow_output_schema = to_arrow_schema(output_schema)

    def parse_file(name: str, content: bytes | None) -> pa.Table:
        stem, _, suffix = name.rpartition(".")
        stock, parse = (
            (stem, _parse_csv) if suffix == "csv" else (unquote(stem), _parse_parquet)
        )
        try:
            if content is None:
                raise FileNotFoundError(
                    "the file is absent, or cannot be opened under this name"
                )
            table = parse(content, arrow_file_schema)
            metadata_cols = [
                pa.repeat(stock, len(table)),
                pa.nulls(len(table), pa.string()),
            ]
            return pa.table([*metadata_cols, *table.columns], arrow_output_schema)
        except (pa.ArrowException, OSError, KeyError, ValueError) as error:
            return pa.Table.from_pylist(
                [{"stock": stock, "read_error": f"{name}: {error}"}],
                arrow_output_schema,
            )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), read_contents(batch)
            ):
                yield from parse_file(name, content).to_batches()

    return files_df.mapInArrow(parse_batches, output_schema)


def _fetch_files(manifest_df: DataFrame, path: str) -> DataFrame:
    """Read the listed files as (file_name, content) rows, with null content for missing files."""
    folder = TaskFolder(manifest_df.sparkSession, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in _iter_file_names(batches):
            yield pa.record_batch(
                {
                    "file_name": [name],
                    "content": pa.array([_read_if_exists(folder, name)], pa.binary()),
                }
            )

    return manifest_df.select("file_name").mapInArrow(
        read_files, "file_name STRING, content BINARY"
    )


def _read_if_exists(folder: TaskFolder, name: str) -> bytes | None:
    try:
        return folder.read(name)
    except FileNotFoundError:
        return None


def _parse_parquet(content: bytes, columns: pa.Schema) -> pa.Table:
    return (
        pq.ParquetFile(pa.BufferReader(content))
        .read(use_threads=False)
        .select(columns.names)
    )


def _parse_csv(content: bytes, columns: pa.Schema) -> pa.Table:
    """Parse a CSV file using its own header. ``Date`` is required; other missing columns are filled with nulls."""
    table = csv.read_csv(
        pa.BufferReader(content + b"\n"), csv.ReadOptions(use_threads=False)
    )
    if DATE_HEADER not in table.column_names:
        raise ValueError(f"the first line lacks {DATE_HEADER}")
    normalized_names = (
        header.strip().lower().replace(" ", "_") for header in table.column_names
    )
    cols_by_name = dict(
        zip(
            (_HEADER_ALIASES.get(name, name) for name in normalized_names),
            table.columns,
        )
    )
    null_col = pa.nulls(len(table))
    return pa.table(
        [cols_by_name.get(field.name, null_col).cast(field.type) for field in columns],
        columns,
    )


def _iter_file_names(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    for batch in batches:
        yield from batch["file_name"].to_pylist()
