"""Helpers for building DataFrames from SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import TooLargeError
from riskloom.functions.sql import literal, quoted, explode_rows


def aggregate(df: DataFrame, keys: Iterable[str], *measures: str) -> DataFrame:
    """Group by the ``keys`` expressions and compute the ``measures`` expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, measures))


def with_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Append one column for each named expression."""
    return df.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in expressions.items())
    )


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Like ``with_columns``, but evaluate each expression only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It does
    not inline through a generator, so the columns are produced by a single-row generator.
    """
    return df.selectExpr("*", explode_rows([expressions]))


def melt(
    df: DataFrame, columns: Iterable[str] | Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot ``columns`` into (``id_cols``, column_name, value) rows. ``columns`` may map names to expressions."""
    exprs = (
        columns
        if isinstance(columns, Mapping)
        else {name: quoted(name) for name in columns}
    )
    return df.selectExpr(
        *id_cols,
        explode_rows(
            {"column_name": literal(name), "value": expr}
            for name, expr in exprs.items()
        ),
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as a report or a list of settings."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([pa.array(values) for values in columns], struct.names), struct
    ).coalesce(1)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))")
        .where("false")
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raises ``TooLargeError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"{description} has more than {limit} rows")
    return rows
