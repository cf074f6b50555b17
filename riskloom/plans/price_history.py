"""Stored prices and features that are kept current by upserts instead of rebuilds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate
from riskloom.operators import bars, timeseries
from riskloom.operators.timeseries import INDICATORS
from riskloom.plans import inputs
from riskloom.runtime import materialize, resolve_output_dir, repartition_if_small
from riskloom.sources.close_history import (
    CloseHistory,
    add_range_tombstones,
    latest_stretches,
)
from riskloom.sources.price_files import parse_downloaded_bars
from riskloom.sources.tables import PRICE_COLUMNS, read_table
from riskloom.sources.upsert_table import UpsertTable
from riskloom.vocabulary import BAR_KEY, PRICE_VALUES

# The initial load of the feature store includes the bars received before this timestamp.
INITIAL_LOAD_CUTOFF = "2025-12-01 00:00:00Z"

_PRICE_VALUES_STRUCT = f"struct({', '.join(PRICE_VALUES)})"


def price_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned feed to ``price_history/``, then upsert all downloads, keeping the latest per bar.

    ``outcome`` compares each merged bar with the feed's: inserted, updated, unchanged or kept.
    """
    history = PriceHistory(
        spark, f"{resolve_output_dir(spark, output_dir)}/price_history"
    )
    feed_bars = materialize(inputs.clean_bars(spark, data_dir))
    history.add_bars(feed_bars)
    history.merge_downloads(read_table(spark, data_dir, "price_downloads"))

    joined = history.read().join(
        feed_bars.selectExpr(*BAR_KEY, f"{_PRICE_VALUES_STRUCT} AS stored"),
        list(BAR_KEY),
        "left",
    )
    return joined.selectExpr(
        *BAR_KEY,
        *PRICE_VALUES,
        "download_id",
        f"""CASE WHEN download_id IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted'
            WHEN stored = {_PRICE_VALUES_STRUCT} THEN 'unchanged' ELSE 'updated' END AS outcome""",
    )


def price_features_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_load_until: str = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Load the feed into ``feature_store/`` as an initial load followed by an incremental load.

    The incremental load recomputes only the affected rows, and the result equals a full rebuild.
    ``refreshed`` flags the rows written after the initial load.
    """
    feed = read_table(spark, data_dir, "price_bars")
    store = FeatureStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/feature_store"
    )
    is_initial_load = feed["received_at"] < first_load_until
    store.load(feed.where(is_initial_load))
    store.load(feed.where(~is_initial_load))
    return store.read()


class PriceHistory:
    """Price table with one bar per stock and date.

    Downloads take precedence over the feed, and newer downloads over older ones, regardless of load order.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"stock STRING, trade_date DATE, {PRICE_COLUMNS}, download_id BIGINT, fetched_at TIMESTAMP"
        self._table = UpsertTable(
            spark, path, schema, _get_latest_download, dated_by="trade_date"
        )

    def add_bars(self, clean_bars: DataFrame) -> None:
        """Upsert new or changed feed bars without overwriting downloaded bars."""
        update_condition = (
            f"known.download_id IS NULL AND known.values != {_PRICE_VALUES_STRUCT}"
        )
        self._store(clean_bars.selectExpr(*BAR_KEY, *PRICE_VALUES), update_condition)

    def merge_downloads(self, downloads: DataFrame) -> None:
        """Clean raw downloads and upsert the bars that are missing or newer than those stored. Idempotent."""
        incoming_bars = materialize(
            _get_latest_download(
                parse_downloaded_bars(
                    repartition_if_small(downloads, "download_id"), "fetched_at"
                )
            )
        )
        self._store(
            incoming_bars,
            "struct(fetched_at, download_id) > struct(known.fetched_at, known.download_id)",
        )

    def read(self) -> DataFrame:
        """Return the current bars. ``download_id`` is null for bars from the feed."""
        return self._table.read()

    def _store(self, incoming_bars: DataFrame, update_condition: str) -> None:
        existing_expr = (
            f"struct(fetched_at, download_id, {_PRICE_VALUES_STRUCT} AS values)"
        )
        self._table.upsert(
            _select_bars_to_upsert(
                incoming_bars, self._table, existing_expr, update_condition
            )
        )


class FeatureStore:
    """Incrementally maintained price indicators for a feed whose batches may contain late-arriving bars.

    A bar affects only its own stock, from its trade date onward. A load therefore rewrites only that date
    range for each changed stock, reads a lookback of at most 100 bars, and leaves other stocks untouched.
    Features are partitioned by year, so compactions and reads of recent years skip the other partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._history = CloseHistory(spark, path)
        indicators_ddl = ", ".join(f"{name} DOUBLE" for name in INDICATORS)
        self._features = UpsertTable(
            spark,
            f"{path}/features",
            f"stock STRING, trade_date DATE, {indicators_ddl}, refreshed BOOLEAN, is_marker BOOLEAN",
            latest_stretches,
            dated_by="trade_date",
        )

    def load(self, feed: DataFrame) -> None:
        """Ingest a batch of feed rows and refresh the affected features. Reloading the same rows is a no-op."""
        closes = self._history.closes
        incoming_bars = materialize(
            bars.clean_bars(feed).select(*BAR_KEY, "bar_id", "adj_close")
        )
        closes.upsert(
            _select_bars_to_upsert(incoming_bars, closes, "bar_id", "bar_id < known")
        )
        self._refresh()

    def read(self, from_year: int | None = None) -> DataFrame:
        """Return the current feature rows, optionally only those from ``from_year`` onward."""
        return self._features.read(
            since=date(from_year, 1, 1) if from_year else None
        ).drop("is_marker")

    def _refresh(self) -> None:
        """Recompute features for all unprocessed bar changes, including those from an interrupted load."""
        closes = self._history.closes
        last_processed_batch = self._features.last_batch_no
        changes, recomputed = self._history.recompute(
            closes.versions(after_batch=last_processed_batch), closes.last_batch_no
        )
        affected = recomputed.where(timeseries.IS_WARMED_UP).where(
            "trade_date >= change_date"
        )
        feature_rows = affected.selectExpr(
            *BAR_KEY, *INDICATORS, f"{last_processed_batch >= 0} AS refreshed"
        )
        self._features.upsert(
            add_range_tombstones(feature_rows, changes, self._features.years()),
            closes.last_batch_no,
        )


def _select_bars_to_upsert(
    incoming_bars: DataFrame,
    table: UpsertTable,
    existing_expr: str,
    update_condition: str,
) -> DataFrame:
    """Return the incoming bars that are missing from ``table`` or satisfy ``update_condition``.

    ``existing_expr`` is evaluated on the stored bar and exposed to the condition as the ``known`` column.
    Dates before the earliest incoming bar are not read.
    """
    (min_trade_date,) = incoming_bars.selectExpr(
        "coalesce(min(trade_date), DATE'9999-12-31')"
    ).first()
    existing_bars = table.read(
        matching=incoming_bars.select("stock").distinct(), since=min_trade_date
    )
    joined = incoming_bars.join(
        existing_bars.selectExpr(*BAR_KEY, f"{existing_expr} AS known"),
        list(BAR_KEY),
        "left",
    )
    return joined.where(f"known IS NULL OR {update_condition}").drop("known")


def _get_latest_download(versions: DataFrame) -> DataFrame:
    """Return the latest version of each bar. Nulls sort first, so downloads take precedence over feed bars."""
    ordering_cols = [
        name
        for name in ("fetched_at", "download_id", "batch_no")
        if name in versions.columns
    ]
    latest = aggregate(
        versions,
        BAR_KEY,
        f"max(struct({', '.join([*ordering_cols, *PRICE_VALUES])})) AS bar",
    )
    return latest.selectExpr(*BAR_KEY, "bar.*")


JOBS = (price_history_merge, price_features_incremental)
