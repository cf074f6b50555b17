"""The end-to-end stock pipeline as one resumable job, from downloaded files to risk labels and a buy list."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import no_rows
from riskloom.operators import allocation, bars, stock_metrics, timeseries
from riskloom.operators.allocation import (
    DEFAULT_AMOUNT,
    DEFAULT_LEVEL,
    DEFAULT_LIST_LENGTH,
)
from riskloom.plans import inputs
from riskloom.plans.prices import land_downloads, publish_training_table
from riskloom.plans.stages import run_stages
from riskloom.plans.stock_risk import publish_buy_list, publish_cluster_labels
from riskloom.runtime import resolve_output_dir, repartition_if_small
from riskloom.sources import price_files, stock_folders
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_layer, read_table

_RESULT_SCHEMA = (
    "stock STRING, n_rows BIGINT, total_return_pct DOUBLE, annual_volatility_pct DOUBLE, score DOUBLE, "
    "latest_close DOUBLE, risk_level STRING, stock_rank INT, shares BIGINT"
)


@inputs.empty_on_insufficient_data(
    "not_empty", "enough_distinct_points", schema=_RESULT_SCHEMA
)
def stock_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage: str | None = None,
    resume: bool = False,
    level: str = DEFAULT_LEVEL,
    amount: float = DEFAULT_AMOUNT,
    length: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Run the stock pipeline stages: raw, cleaned, features, training, labelled and report.

    Each stage writes a layer under ``stock_chain/``. ``stage`` runs a single stage, and ``resume`` skips
    those completed by a previous run. Returns each stock's metrics, risk level and buy list rank, or an
    empty DataFrame if any stage is incomplete.
    """
    allocation.validate_buy_list_params(level, amount, length)
    base_dir = f"{resolve_output_dir(spark, output_dir)}/stock_chain"

    def load_layer(name: str) -> DataFrame:
        return read_layer(spark, f"{base_dir}/{name}")

    def clean_prices() -> None:
        landed_df = repartition_if_small(
            load_layer("landed").where("download_id IS NOT NULL"), "file_name"
        )
        parsed_df = price_files.parse_price_files(
            stock_folders.load_raw_files(landed_df, f"{base_dir}/raw")
        )
        write_table(price_files.explode_bars(parsed_df, "stock"), f"{base_dir}/cleaned")

    def build_features() -> None:
        write_table(
            timeseries.price_features(bars.filter_priced_bars(load_layer("cleaned"))),
            f"{base_dir}/features",
        )

    def build_report() -> None:
        metrics_df = stock_metrics.compute_stock_metrics(
            load_layer("labelled"), "risk_level"
        )
        buy_list_df = allocation.build_buy_list(metrics_df, level, amount, length)
        published_df = publish_buy_list(
            buy_list_df, f"{base_dir}/recommended_stocks.csv"
        ).selectExpr("stock", "stock_rank", "shares")
        write_table(
            metrics_df.join(published_df, "stock", "left"), f"{base_dir}/report"
        )

    stages = {
        "raw": lambda: land_downloads(
            read_table(spark, data_dir, "price_downloads"), base_dir
        ),
        "cleaned": clean_prices,
        "features": build_features,
        "training": lambda: publish_training_table(
            load_layer("features"), f"{base_dir}/training"
        ),
        "labelled": lambda: publish_cluster_labels(
            load_layer("training"), f"{base_dir}/labelled"
        ),
        "report": build_report,
    }
    completed = run_stages(spark, base_dir, stages, stage, resume)
    return (
        read_layer(spark, f"{base_dir}/report", _RESULT_SCHEMA)
        if "report" in completed
        else no_rows(spark, _RESULT_SCHEMA)
    )


JOBS = (stock_end_to_end,)
