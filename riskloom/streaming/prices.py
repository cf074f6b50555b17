"""Keep prices and each stock's latest indicators up to date, handling out-of-order and arbitrarily late bars."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate, with_columns
from riskloom.operators import bars, timeseries
from riskloom.runtime import run_concurrently, resolve_output_dir
from riskloom.sources.close_history import CloseHistory
from riskloom.sources.tables import PRICE_COLUMNS, SCHEMAS
from riskloom.sources.upsert_table import UpsertTable
from riskloom.streaming.runner import process_new_files
from riskloom.vocabulary import BAR_KEY

_RECEIVED_AT_AGGS = (
    "min(first_received) AS first_received",
    "max(last_received) AS last_received",
)
_LAST_BATCH_AGG = "max(batch_no) AS batch_no"
LATEST_VALUES = (
    "adj_close",
    *(name for name in timeseries.INDICATORS if name != "log_return"),
)


def price_bars_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream price bars into ``live_prices/``, keeping one complete bar per stock and day and quarantining incomplete rows."""
    folder = f"{resolve_output_dir(spark, output_dir)}/live_prices"
    prices = LivePrices(spark, folder)
    process_new_files(spark, data_dir, "price_bars", prices.consume, folder)
    return prices.bars.read()


def latest_features_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream price bars into ``latest_features/``: each stock's latest price, moving averages and volatility."""
    folder = f"{resolve_output_dir(spark, output_dir)}/latest_features"
    features = LatestFeatures(spark, folder)
    process_new_files(spark, data_dir, "price_bars", features.consume, folder)
    return features.latest.read()


class LivePrices:
    """Maintains ``bars``: the complete bar with the lowest id per stock and day, with first and last arrival times."""

    def __init__(self, spark: SparkSession, folder: str):
        self.bars = UpsertTable(
            spark,
            f"{folder}/bars",
            f"stock STRING, trade_date DATE, bar_id BIGINT, {PRICE_COLUMNS}, "
            "first_received TIMESTAMP, last_received TIMESTAMP",
            lambda versions: bars.deduplicate_bars(
                versions, *_RECEIVED_AT_AGGS, _LAST_BATCH_AGG
            ),
            dated_by="trade_date",
        )
        self.quarantine = UpsertTable(
            spark, f"{folder}/quarantine", SCHEMAS["price_bars"]
        )

    def consume(self, bars_df: DataFrame, batch_no: int) -> None:
        """Upsert one micro-batch of price bars."""
        complete_df = with_columns(
            bars_df.where(bars.IS_COMPLETE),
            first_received="received_at",
            last_received="received_at",
        )
        run_concurrently(
            bars_df.sparkSession,
            lambda: self.bars.upsert(
                bars.deduplicate_bars(complete_df, *_RECEIVED_AT_AGGS), batch_no
            ),
            lambda: self.quarantine.upsert(
                bars.filter_incomplete_bars(bars_df), batch_no
            ),
        )


class LatestFeatures:
    """Maintains one feature row per stock in ``latest``.

    A late bar can change all subsequent indicator values, so the close history is stored too. Each batch
    recomputes only the affected stocks, starting shortly before each stock's earliest bar in the batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._history = CloseHistory(spark, folder)
        value_fields = ", ".join(f"{name} DOUBLE" for name in LATEST_VALUES)
        schema = f"stock STRING, n_bars BIGINT, trade_date DATE, {value_fields}"
        self.latest = UpsertTable(
            spark, f"{folder}/latest", schema, _get_latest_with_bars
        )

    def consume(self, bars_df: DataFrame, batch_no: int) -> None:
        """Update the features from one micro-batch of price bars."""
        closes_df = bars.clean_bars(bars_df).selectExpr(*BAR_KEY, "bar_id", "adj_close")
        affected_df, recomputed_df = self._history.recompute(
            self._history.closes.upsert(closes_df, batch_no), batch_no
        )
        last_bar_agg = f"max(struct(bar_no AS n_bars, trade_date, {', '.join(LATEST_VALUES)})) AS bar"
        latest_df = aggregate(recomputed_df, ["stock"], last_bar_agg).selectExpr(
            "stock", "bar.*"
        )
        # A correction can remove a stock's only priced bar. A tombstone (n_bars = 0) then replaces its old row.
        tombstones_df = affected_df.selectExpr("stock", "0L AS n_bars")
        self.latest.upsert(
            latest_df.unionByName(tombstones_df, allowMissingColumns=True), batch_no
        )


def _get_latest_with_bars(versions: DataFrame) -> DataFrame:
    fields = ", ".join(("n_bars", "trade_date", *LATEST_VALUES))
    latest_df = aggregate(
        versions, ["stock"], f"max(struct(batch_no, {fields})) AS newest"
    )
    return latest_df.selectExpr("stock", "newest.*").where("n_bars > 0")


JOBS = (price_bars_stream, latest_features_stream)
