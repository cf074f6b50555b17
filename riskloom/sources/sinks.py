"""Output writers. Table writes never append, and replace existing data only once the new data is complete."""

import csv
import io
import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal
from riskloom.runtime import run_concurrently
from riskloom.sources import storage
from riskloom.sources.staging import staged
from riskloom.vocabulary import BAR_KEY

log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write Parquet and return a DataFrame over the written files, to avoid recomputation."""
    with _stage_if_exists(df, path) as write_path:
        df.write.parquet(write_path, partitionBy=list(partition_by) or None)
    log.info("wrote %s", path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.selectExpr(*df.columns) if partition_by else written_df


def write_sorted_prices(prices_df: DataFrame, path: str) -> DataFrame:
    """Write a price table globally sorted by stock and date, with file names following the sort order."""
    return write_table(prices_df.orderBy(*BAR_KEY), path)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per row, including null fields, and return a DataFrame over the written files."""
    with _stage_if_exists(df, path) as write_path:
        df.write.json(write_path, ignoreNullFields=False)
    log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header and standard quoting. Complex types are serialized as JSON."""
    select_exprs = (
        f"to_json({name}) AS {name}" if "<" in dtype else name
        for name, dtype in df.dtypes
    )
    with _stage_if_exists(df, path) as write_path:
        df.selectExpr(*select_exprs).write.csv(write_path, header=True, escape='"')


def write_text(df: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as plain text."""
    with _stage_if_exists(df, path) as write_path:
        df.write.text(write_path)


def write_json_summary(spark: SparkSession, path: str, summary: Mapping) -> None:
    """Write a small mapping as a single JSON file."""
    storage.write_note(spark, path, json.dumps(summary, indent=2) + "\n")


def write_csv_summary(
    spark: SparkSession, path: str, header: Sequence[str], rows: Iterable[Sequence]
) -> None:
    """Write a small number of rows as a single CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
    storage.write_note(spark, path, buffer.getvalue())


def write_sections(
    spark: SparkSession,
    sections: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> DataFrame:
    """Build and write a report's tables concurrently. Return (section, n_rows) for each written table."""

    def write_section(name: str) -> DataFrame:
        written_df = write_table(sections[name](), f"{output_dir}/{name}")
        return written_df.selectExpr(
            f"{literal(name)} AS section", "count(*) AS n_rows"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(write_section, name) for name in sections)),
    )


def _stage_if_exists(df: DataFrame, path: str) -> AbstractContextManager[str]:
    """Stage the write to protect existing output, if any. Otherwise Spark's commit protocol hides partial writes."""
    return (
        staged(df.sparkSession, path)
        if storage.exists(df.sparkSession, path)
        else nullcontext(path)
    )
