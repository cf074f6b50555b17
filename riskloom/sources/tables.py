"""Schemas and readers for the input tables. Each table is stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.operators.quality import require_columns
from riskloom.sources import storage
from riskloom.vocabulary import ANSWERS, NUMERIC_ANSWERS, PRICE_VALUES

PRICE_COLUMNS = ", ".join(f"{name} DOUBLE" for name in PRICE_VALUES)
TEXT_ANSWER_COLUMNS = ", ".join(f"{answer} STRING" for answer in ANSWERS)
TYPED_ANSWER_COLUMNS = ", ".join(
    f"{name} {'DOUBLE' if name in NUMERIC_ANSWERS else 'STRING'}" for name in ANSWERS
)

SCHEMAS = {
    "price_bars": f"bar_id BIGINT, stock STRING, trade_date DATE, {PRICE_COLUMNS}, received_at TIMESTAMP",
    "price_downloads": "download_id BIGINT, ticker STRING, fetched_at TIMESTAMP, body STRING",
    "stock_labels": "stock STRING, labeled_on DATE, risk_level STRING",
    "survey_files": "file_id BIGINT, uploaded_at TIMESTAMP, body STRING",
    "survey_responses": f"response_id BIGINT, {TEXT_ANSWER_COLUMNS}",
    "labeled_investors": f"investor_id BIGINT, surveyed_on DATE, {TYPED_ANSWER_COLUMNS}, investor_risk_level STRING",
    "scoring_requests": "request_id BIGINT, investor_id BIGINT, requested_at TIMESTAMP, payload STRING",
    "prediction_log": (
        "prediction_id BIGINT, investor_id BIGINT, model_name STRING, data_split STRING, predicted_at TIMESTAMP, "
        "risk_level STRING, confidence DOUBLE, "
        "probabilities STRUCT<aggressive: DOUBLE, conservative: DOUBLE, moderate: DOUBLE>, actual_level STRING"
    ),
    "forest_trees": (
        "tree_id BIGINT, nodes ARRAY<STRUCT<feature: STRING, threshold: DOUBLE, "
        "left_child: INT, right_child: INT, class_counts: ARRAY<BIGINT>>>"
    ),
    "form_fields": "feature STRING, caption STRING, choices ARRAY<STRING>",
    "profile_rules": (
        "risk_level STRING, risk_description STRING, investment_horizon STRING, "
        "asset_allocation ARRAY<STRUCT<asset: STRING, pct: INT>>, recommended_sectors ARRAY<STRING>, "
        "investment_advice STRING"
    ),
    "sector_stocks": "sector STRING, stocks ARRAY<STRING>",
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table. Raises ``MissingInputError`` if it does not exist."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if not storage.exists(spark, path):
        raise MissingInputError(f"the table {name} is missing: nothing lies at {path}")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Raises an error if a column is missing, since the Parquet reader would silently fill it with nulls.
    """
    path = table_path(spark, data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if not storage.first_file_has_all_columns(df):
        require_columns(spark.read.parquet(path), df.columns, name)
    return df


def read_layer(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the output of an upstream job or stage, requiring its ``_SUCCESS`` marker."""
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        raise MissingInputError(
            f"{path} is missing or unfinished: run the job or stage that writes it"
        )
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
