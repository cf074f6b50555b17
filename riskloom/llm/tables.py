"""Readers for the corpus tables, and the train/holdout split of their labels."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.quality import require_columns
from riskloom.sources.tables import table_path

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}

# Hold out 20% of the ids from training for classifier evaluation.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 <=> 0"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *extra_columns: str
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and select its declared columns plus any ``extra_columns``."""
    df = spark.read.parquet(table_path(spark, data_dir, name))
    columns = (*TABLE_COLUMNS[name], *extra_columns)
    require_columns(df, columns, name)
    return df.select(*columns)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Return (doc_id, label) from ``label_column`` of the ``labels`` table, excluding the holdout set."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return labels_df.where(f"NOT ({HOLDOUT_PREDICATE})").selectExpr(
        "doc_id", f"{label_column} AS label"
    )
