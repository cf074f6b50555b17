"""File operations that the DataFrame API does not provide, for any file system configured for Spark."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


class TaskFolder:
    """A directory on shared storage that tasks access through Arrow. In-progress files are written to ``attempts``."""

    def __init__(self, spark: SparkSession, path: str, attempts: str | None = None):
        uris = (qualify_path(spark, folder) for folder in (path, attempts or path))
        (self._file_system, self._root), (_, self._attempts) = map(
            _resolve_arrow_path, uris
        )

    def write(self, name: str, content: pa.Buffer | bytes) -> None:
        """Write to a temporary file and then rename it, so that failed or retried tasks cannot corrupt the output."""
        temp_path = f"{self._attempts}/.{uuid.uuid4().hex}"
        with self._file_system.open_output_stream(temp_path) as stream:
            stream.write(content)
        self._file_system.move(temp_path, f"{self._root}/{name}")

    def read(self, name: str) -> bytes:
        """Read a file's contents."""
        with self._file_system.open_input_stream(f"{self._root}/{name}") as stream:
            return stream.read()


class OwnedFolder:
    """A new, uniquely named directory under ``parent``.

    These are the only directories that riskloom ever deletes, and only through this class.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, prefix: str = "riskloom-scratch-"
) -> Iterator[str]:
    """Create a uniquely named directory under ``parent``, and delete only that directory on exit."""
    folder = OwnedFolder(spark, parent, prefix)
    try:
        yield folder.path
    finally:
        folder.remove()


def open_in_task(uri: str) -> pa.NativeFile:
    """Open a file through Arrow for random access. Spark's binary file reader only reads whole files."""
    fs, arrow_path = _resolve_arrow_path(uri)
    return fs.open_input_file(arrow_path)


def is_arrow_accessible(uri: str) -> bool:
    """Return whether Arrow can open a file. It may be unable to even when Spark can."""
    try:
        open_in_task(uri).close()
    except (pa.ArrowException, OSError):
        return False
    return True


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    (fs, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"{path} could not be renamed to {new_path}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version string for change detection, built from the file's size and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()} bytes at {status.getModificationTime()}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def count_entries(spark: SparkSession, path: str, pattern: str) -> int:
    """Count the directory entries matching a glob pattern. If the path is a file, it is treated as the only entry."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return len(
        fs.listStatus(
            hadoop_path,
            _get_jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern),
        )
    )


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the directory does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(
        hadoop_path, _get_jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in entries)


def get_indexed_file_names(files_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of every file in a DataFrame's file index, including empty files, which produce no rows.

    The result is built inside the JVM, without copying the names to Python.
    """
    spark = files_df.sparkSession
    input_files = _get_jvm_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(files_df._jdf.inputFiles())
    string_encoder = _get_jvm_class(spark, "org.apache.spark.sql.Encoders").STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder), spark
    )
    return uris_df.selectExpr(
        "url_decode(replace(substring_index(value, '/', -1), '+', '%2B')) AS file_name"
    )


def first_file_has_all_columns(df: DataFrame) -> bool:
    """Return whether the footer of a Parquet table's first file lists all of the table's columns.

    Unlike schema inference, this does not trigger a Spark job.
    """
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    if not len(input_files):
        return False
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
        _get_jvm_class(spark, "java.net.URI")(input_files[0])
    )
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    file_schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getFileMetaData()
        .getSchema()
    )
    return all(map(file_schema.containsField, df.columns))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
