"""Price tables for downstream consumers: validated training table releases and a store bucketed by stock."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.errors import QualityError
from riskloom.frames import aggregate, no_rows, with_columns
from riskloom.operators import bars, stock_metrics, timeseries
from riskloom.plans import inputs
from riskloom.plans.prices import check_training_table
from riskloom.runtime import run_concurrently, materialize, resolve_output_dir
from riskloom.sources import storage
from riskloom.sources.buckets import read_by_stock, write_by_stock
from riskloom.sources.releases import Release, VersionedTable
from riskloom.sources.sinks import write_json_summary
from riskloom.sources.tables import read_table
from riskloom.vocabulary import BAR_KEY, PRICE_VALUES

# Sentinel cut-off for a run that reads the entire feed.
NO_CUT_OFF = "all"

# The third cut-off predates the feed, simulating a mistyped year.
REPLAYED_CUT_OFFS = ("2025-11-01", "2026-01-01", "2020-01-01", NO_CUT_OFF)

_CHANGES_SCHEMA = (
    "run_no INT, stock STRING, release_no INT, n_rows BIGINT, last_date DATE, mean_volatility DOUBLE, "
    "n_added BIGINT, n_revised BIGINT"
)

log = logging.getLogger(__name__)


def training_table_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut_off: str = NO_CUT_OFF,
) -> DataFrame:
    """Build the training table from bars received before ``cut_off`` and publish it if it passes validation.

    ``cut_off`` is an ISO date or timestamp, in UTC unless it has an offset. Consumers read ``training_releases/``
    through ``VersionedTable``. A rejected or failed run leaves the previous release in place; rejection reasons
    are recorded in ``runs/``. Returns per-stock row counts for the current release and the changes from this run.
    """
    table = _get_training_releases_table(spark, output_dir)
    previous_runs = (
        int(name.removesuffix(".json"))
        for name in storage.list_names(spark, f"{table.path}/runs")
    )
    return _run_release(
        read_table(spark, data_dir, "price_bars"),
        table,
        max(previous_runs, default=0) + 1,
        cut_off,
    )


def training_table_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut_offs: Sequence[str] = REPLAYED_CUT_OFFS,
) -> DataFrame:
    """Replay a series of training table releases and summarise the current release after each run.

    Performs one ``training_table_release`` run per cut-off. Releases superseded by later ones in the
    series are deleted at the end.
    """
    feed_df = read_table(spark, data_dir, "price_bars")
    table = _get_training_releases_table(spark, output_dir)
    change_dfs = [
        _run_release(feed_df, table, run_no, cut_off)
        for run_no, cut_off in enumerate(cut_offs, start=1)
    ]
    result_df = materialize(
        reduce(DataFrame.union, change_dfs, no_rows(spark, _CHANGES_SCHEMA))
    )
    table.remove_superseded()
    return result_df


def bucketed_stock_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = 0,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute each stock's return, volatility, maximum drawdown and reviewed risk level from bucketed tables.

    Clean bars and risk levels are written to ``stock_store/``, bucketed by stock, unless ``store_dir``
    points to an existing store. Windows, aggregations and the join then run per bucket without a shuffle.
    """
    if not store_dir:
        store_dir = f"{resolve_output_dir(spark, output_dir)}/stock_store"
        clean_df = inputs.clean_bars(spark, data_dir)
        labels_df = read_table(spark, data_dir, "stock_labels")
        run_concurrently(
            spark,
            lambda: write_by_stock(
                clean_df, f"{store_dir}/bars", "trade_date", buckets=buckets
            ),
            lambda: write_by_stock(
                stock_metrics.get_earliest_risk_levels(labels_df),
                f"{store_dir}/levels",
                buckets=buckets,
            ),
        )
    bars_df, levels_df = (
        read_by_stock(spark, f"{store_dir}/{name}") for name in ("bars", "levels")
    )
    returns_df = timeseries.with_returns(bars.filter_priced_bars(bars_df)).where(
        timeseries.IS_WARMED_UP
    )
    metrics_df = stock_metrics.compute_stock_metrics(
        timeseries.with_max_drawdown(returns_df), "max_drawdown_pct"
    )
    return metrics_df.join(levels_df.hint("merge"), "stock", "left")


def _get_training_releases_table(
    spark: SparkSession, output_dir: str | None
) -> VersionedTable:
    return VersionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/training_releases"
    )


def _run_release(
    feed_df: DataFrame, table: VersionedTable, run_no: int, cut_off: str
) -> DataFrame:
    """Attempt one release, record its outcome and return its changes as read back from storage."""
    if cut_off != NO_CUT_OFF:
        cut_off_ts = datetime.fromisoformat(cut_off)
        feed_df = feed_df.where(
            col("received_at")
            < (cut_off_ts if cut_off_ts.tzinfo else cut_off_ts.replace(tzinfo=UTC))
        )
    features_df = timeseries.price_features(
        bars.filter_priced_bars(
            bars.clean_bars(bars.range_partition_by_stock(feed_df))
        ),
        in_place=True,
    )
    previous, failures = table.current(), {}
    try:
        table.publish(features_df, run_no, check_training_table)
    except QualityError as exc:
        log.warning("run %d is refused: %s", run_no, exc)
        failures = exc.failures
    run_summary = {
        "cut_off": cut_off,
        "released": not failures,
        "failed_checks": failures,
    }
    write_json_summary(
        feed_df.sparkSession, f"{table.path}/runs/{run_no}.json", run_summary
    )
    current = table.current()
    return (
        _changes(table, previous, current, run_no)
        if current
        else no_rows(feed_df.sparkSession, _CHANGES_SCHEMA)
    )


def _changes(
    table: VersionedTable, previous: Release | None, current: Release, run_no: int
) -> DataFrame:
    """Return per-stock statistics with counts of rows added and revised since the previous release.

    Rows are compared by a 64-bit hash of their price values, so the values themselves are not shuffled.
    """
    stat_exprs = (
        "count(*) AS n_rows",
        "max(trade_date) AS last_date",
        "avg(rolling_volatility) AS mean_volatility",
    )
    current_df = table.read(current)
    hash_expr = f"xxhash64({', '.join(PRICE_VALUES)})"
    stats_df = aggregate(
        current_df,
        [
            f"int({run_no}) AS run_no",
            "stock",
            f"int({current.release_no}) AS release_no",
        ],
        *stat_exprs,
    )
    if previous in (None, current):
        return with_columns(
            stats_df, n_added="0L" if previous else "n_rows", n_revised="0L"
        )
    previous_df = table.read(previous).selectExpr(*BAR_KEY, f"{hash_expr} AS earlier")
    joined_df = current_df.selectExpr(*BAR_KEY, f"{hash_expr} AS later").join(
        previous_df, list(BAR_KEY), "left"
    )
    count_exprs = (
        "count_if(earlier IS NULL) AS n_added",
        "count_if(earlier != later) AS n_revised",
    )
    return stats_df.join(aggregate(joined_df, ["stock"], *count_exprs), "stock").select(
        *stats_df.columns, "n_added", "n_revised"
    )


JOBS = (training_table_release, training_table_releases, bucketed_stock_metrics)
