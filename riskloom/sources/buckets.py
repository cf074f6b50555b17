"""Tables bucketed by stock, so that windows, aggregations and joins on stock avoid a shuffle.

Spark tracks bucketing only in its catalog. The bucket spec is therefore also saved in a sidecar file,
which lets any later session register the table in its own catalog without a metastore.
"""

import hashlib
import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.functions.sql import literal
from riskloom.runtime import get_shuffle_partitions
from riskloom.sources import storage
from riskloom.sources.sinks import write_json_summary
from riskloom.sources.staging import staged

_LAYOUT_FILE = "_buckets.json"


def write_by_stock(
    df: DataFrame, path: str, *sort_columns: str, buckets: int = 0
) -> DataFrame:
    """Write one file per stock bucket, sorted by stock and then ``sort_columns``, and return the written table.

    ``buckets`` defaults to the number of shuffle partitions. Each bucket is read by one task.
    """
    spark = df.sparkSession
    table_name = f"riskloom_draft_{uuid.uuid4().hex}"
    buckets = buckets or get_shuffle_partitions(spark)
    with staged(spark, path) as staging_path:
        writer = (
            df.repartition(buckets, "stock")
            .write.bucketBy(buckets, "stock")
            .sortBy("stock", *sort_columns)
        )
        writer.saveAsTable(table_name, "parquet", path=_location(spark, staging_path))
        # The table is external, so this drops the catalog entry but keeps the data files.
        spark.sql(f"DROP TABLE {table_name}")
        layout = {
            "schema": df.schema.toNullable().toDDL(),
            "buckets": buckets,
            "order": ["stock", *sort_columns],
        }
        write_json_summary(spark, f"{staging_path}/{_LAYOUT_FILE}", layout)
    return read_by_stock(spark, path)


def read_by_stock(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_by_stock``, registering it under a name derived from its location and layout."""
    if (layout_json := storage.read_text(spark, f"{path}/{_LAYOUT_FILE}")) is None:
        raise MissingInputError(
            f"{path} is no table bucketed by stock: run the job that writes it"
        )
    layout = json.loads(layout_json)
    location = _location(spark, path)
    table_name = f"riskloom_by_stock_{hashlib.sha256((location + layout_json).encode()).hexdigest()[:16]}"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({layout["schema"]}) USING parquet
        CLUSTERED BY (stock) SORTED BY ({", ".join(layout["order"])}) INTO {layout["buckets"]} BUCKETS
        LOCATION {literal(location)}"""
    )
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def _location(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against the warehouse directory."""
    return unquote(storage.qualify_path(spark, path))
