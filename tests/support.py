"""Helpers for building small input tables and for comparing results."""

import io
import json
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources.tables import SCHEMAS


def to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Write input tables to a directory as Parquet files and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            rows if isinstance(rows, pa.Table) else to_arrow_table(name, rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_input(data_dir: str, table_name: str) -> pa.Table:
    """Read an input table with PyArrow, without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def read_json_records(output_dir: Path) -> list[dict]:
    """Read the JSON Lines records that Spark wrote to a directory."""
    return [
        json.loads(line)
        for path in output_dir.glob("*.json")
        for line in path.read_text().splitlines()
    ]


def run_sql(data_dir: str, statement: str, **tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB over the input tables in ``data_dir`` and any additional ``tables``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS.keys() - tables.keys():
            if Path(data_dir, f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def plan_of(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles with a 1e-9 relative tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]

    def to_sorted_rows(table: pa.Table) -> list[dict]:
        return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _is_close(found[key], wanted[key]) for key in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
