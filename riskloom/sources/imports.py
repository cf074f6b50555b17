"""Import raw CSV and JSON files as input tables, for teams whose data is not in tables yet.

Imports only create new tables and fail if the target table already exists.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError, OutputConflictError, SchemaError
from riskloom.functions.sql import transform_columns, literal, is_in
from riskloom.functions.text import snake_case
from riskloom.runtime import materialize
from riskloom.sources import price_files, storage
from riskloom.sources.sinks import write_table
from riskloom.sources.survey_files import NULL_TOKENS
from riskloom.sources.tables import SCHEMAS
from riskloom.vocabulary import ANSWERS, BAR_KEY, PRICE_VALUES


def import_price_files(spark: SparkSession, source_dir: str, data_dir: str) -> None:
    """Write ``price_downloads`` and ``price_bars`` from a directory of raw price files, each named after its stock."""
    _require_path(spark, source_dir)
    downloads_path, bars_path = (
        _new_table_path(spark, data_dir, table)
        for table in ("price_downloads", "price_bars")
    )
    files_df = spark.read.format("binaryFile").load(source_dir, pathGlobFilter="*.csv")
    downloads_df = files_df.selectExpr(
        "xxhash64(path, modificationTime) AS download_id",
        "replace(regexp_extract(path, '([^/]*)[.]csv$', 1), '_', '.') AS ticker",
        "modificationTime AS fetched_at",
        "string(content) AS body",
    )
    bars_df = price_files.parse_downloaded_bars(
        write_table(downloads_df, downloads_path), "fetched_at"
    )
    feed_df = bars_df.selectExpr(
        "xxhash64(stock, trade_date) AS bar_id",
        *BAR_KEY,
        *PRICE_VALUES,
        "fetched_at AS received_at",
    )
    write_table(feed_df, bars_path)


def import_survey_csv(
    spark: SparkSession, path: str, data_dir: str, multi_line: bool = False
) -> None:
    """Write ``survey_responses`` from a CSV file, or a directory of CSV files with the same header."""
    write_table(
        read_survey_csv(spark, path, multi_line),
        _new_table_path(spark, data_dir, "survey_responses"),
    )


def import_json(spark: SparkSession, path: str, data_dir: str, table: str) -> None:
    """Import a manually maintained table, such as the portfolio rules, from a JSON array of records."""
    if table not in SCHEMAS:
        raise ValueError(
            f"there is no input table {table!r}; the tables are {list(SCHEMAS)}"
        )
    _require_path(spark, path)
    df = spark.read.json(path, SCHEMAS[table], multiLine=True, mode="FAILFAST")
    write_table(materialize(df), _new_table_path(spark, data_dir, table))


def read_survey_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read raw survey answers, normalizing the headers and adding a monotonically increasing ``response_id``.

    Files of any size are read in parallel, unless ``multi_line`` is set to allow line breaks within fields.
    """
    _require_path(spark, path)
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )
    (headers,) = (
        spark.range(1)
        .selectExpr(transform_columns(map(literal, raw_df.columns), snake_case("x")))
        .first()
    )
    if missing := [name for name in ANSWERS if name not in headers]:
        raise SchemaError(f"{path} lacks the columns {missing}")
    positional_df = raw_df.toDF(*(f"cell_{i}" for i in range(len(headers))))
    source_cols = {name: f"cell_{headers.index(name)}" for name in ANSWERS}
    answer_exprs = (
        f"IF({is_in(col, NULL_TOKENS)}, NULL, {col}) AS {name}"
        for name, col in source_cols.items()
    )
    return positional_df.selectExpr(
        "monotonically_increasing_id() AS response_id", *answer_exprs
    )


def _require_path(spark: SparkSession, path: str) -> None:
    if not storage.exists(spark, path):
        raise MissingInputError(f"there is nothing to import at {path}")


def _new_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    path = f"{data_dir}/{table}.parquet"
    if storage.exists(spark, path):
        raise OutputConflictError(f"{path} exists already: import into another folder")
    return path
