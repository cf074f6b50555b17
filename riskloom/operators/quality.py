"""Data quality checks, enforced to prevent a failing table from being published.

Each check counts violations and passes when the count is 0.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskloom.errors import QualityError, SchemaError
from riskloom.frames import aggregate
from riskloom.functions.sql import literal, quoted, explode_rows

CHECK_SCHEMA = "check_name STRING, n_offending BIGINT, passed BOOLEAN"


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``SchemaError`` if ``df`` has duplicate column names or is missing any of ``columns``."""
    name_counts = Counter(df.columns)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise SchemaError(f"{dataset_name} repeats the columns {duplicates}")
    if missing := [name for name in columns if name not in name_counts]:
        raise SchemaError(f"{dataset_name} lacks the columns {missing}")


def require_numeric(df: DataFrame, columns: Sequence[str], dataset_name: str) -> None:
    """Raise ``SchemaError`` unless all ``columns`` exist and are numeric."""
    require_columns(df, columns, dataset_name)
    numeric = get_numeric_columns(df)
    if non_numeric := [name for name in columns if name not in numeric]:
        raise SchemaError(
            f"{dataset_name} has the columns {non_numeric} in a type that is not numeric"
        )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def get_text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def is_missing_expr(df: DataFrame, column: str) -> str:
    """Return a SQL predicate that is true when the column is null or NaN."""
    can_be_nan = isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    return (
        f"({quoted(column)} IS NULL OR isnan({quoted(column)}))"
        if can_be_nan
        else f"({quoted(column)} IS NULL)"
    )


def count_rows(
    df: DataFrame, conditions: Mapping[str, str], key_cols: Sequence[str] = ()
) -> dict[str, int]:
    """Count all rows (``n_rows``) and the rows matching each named condition, in a single pass.

    If ``key_cols`` is given, ``n_repeats`` counts the duplicate rows beyond the first for each key.
    """
    count_exprs = {"n_rows": "count(*)"} | {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    counts = aggregate(
        df,
        key_cols,
        *(f"{expr} AS count_{i}" for i, expr in enumerate(count_exprs.values())),
    )
    if not key_cols:
        return dict(zip(count_exprs, counts.first()))
    sums = [f"coalesce(sum(count_{i}), 0)" for i in range(len(count_exprs))]
    return dict(
        zip(
            [*count_exprs, "n_repeats"],
            counts.selectExpr(*sums, f"{sums[0]} - count(*)").first(),
        )
    )


def build_check_report(
    totals: DataFrame, violation_exprs: Mapping[str, str]
) -> DataFrame:
    """Return one row per check by evaluating its violation count expression against the single row of ``totals``."""
    rows = (
        {"check_name": literal(name), "n_offending": f"bigint(coalesce({expr}, 0))"}
        for name, expr in violation_exprs.items()
    )
    return totals.selectExpr(explode_rows(rows)).selectExpr(
        "*", "n_offending = 0 AS passed"
    )


def enforce_quality_checks(dataset_name: str, **violation_counts: int) -> None:
    """Raise ``QualityError`` listing every check with a non-zero violation count, if there are any."""
    if failures := {
        name: int(count) for name, count in violation_counts.items() if count
    }:
        raise QualityError(dataset_name, failures)
