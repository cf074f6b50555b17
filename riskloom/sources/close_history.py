"""Closing price history, with the state needed to recompute indicators from any date without scanning earlier years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate, with_columns
from riskloom.functions.sql import transform_columns
from riskloom.operators import bars
from riskloom.operators.timeseries import (
    STOCK_DATE_WINDOW,
    STATE_COLUMNS,
    WARM_UP_BARS,
    with_indicators,
)
from riskloom.runtime import materialize
from riskloom.sources.upsert_table import UpsertTable
from riskloom.vocabulary import BAR_KEY


def open_close_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the year-partitioned table of adjusted closes, deduplicated to the lowest bar id per stock and date."""
    return UpsertTable(
        spark,
        path,
        "stock STRING, trade_date DATE, bar_id BIGINT, adj_close DOUBLE",
        lambda versions: bars.deduplicate_bars(versions, "max(batch_no) AS batch_no"),
        dated_by="trade_date",
    )


class CloseHistory:
    """Adjusted closes and restart points for incremental indicator computation.

    ``closes`` holds the adjusted close of the bar with the lowest id per stock and date.

    Every ``WARM_UP_BARS``-th bar of a stock is a restart point that stores the bar number and exponential
    moving averages. Resuming from the second-to-last point before a change refills all rolling windows
    before the change is reached.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.closes = open_close_table(spark, f"{path}/closes")
        ema_fields = ", ".join(f"{name} DOUBLE" for name in STATE_COLUMNS[1:])
        schema = f"stock STRING, trade_date DATE, bar_no BIGINT, {ema_fields}, is_marker BOOLEAN"
        self._points = UpsertTable(
            spark, f"{path}/restart_points", schema, latest_stretches
        )

    def recompute(
        self, changed_closes: DataFrame, batch_no: int
    ) -> tuple[DataFrame, DataFrame]:
        """Recompute indicators and restart points for ``changed_closes``, which are already stored. Idempotent per batch.

        Returns each changed stock's ``change_date``, and its priced bars with indicators, which are valid
        from the last bar before that date onward. Year partitions before the earliest restart point in use
        are pruned, and each stock's closes are shuffled only from its own restart point onward.
        """
        change_dates = aggregate(
            changed_closes, ["stock"], "min(trade_date) AS change_date"
        )
        restart_points = change_dates.join(
            self._points.read(matching=change_dates.select("stock")), "stock", "left"
        )
        prior_points_expr = f"collect_list(IF(trade_date < change_date, struct(trade_date, {', '.join(STATE_COLUMNS)}), NULL))"
        resume_states = aggregate(
            restart_points,
            ["stock", "change_date"],
            f"try_element_at(sort_array({prior_points_expr}), -2) AS resumed",
            "min(trade_date) AS first_date",
        )
        start_date_expr = (
            "coalesce(resumed.trade_date, least(first_date, change_date)) AS start_date"
        )
        start_points = materialize(
            resume_states.selectExpr("stock", "change_date", "resumed", start_date_expr)
        )
        (min_start_date,) = start_points.selectExpr(
            "coalesce(min(start_date), DATE'9999-12-31')"
        ).first()
        recent_bars = bars.filter_priced_bars(
            self.closes.read(
                matching=start_points.selectExpr("stock", "start_date AS since"),
                since=min_start_date,
            )
        )
        indicators_df = materialize(
            with_indicators(recent_bars.join(start_points, "stock"))
        )
        new_points = indicators_df.where(
            f"bar_no % {WARM_UP_BARS} = 1 AND trade_date >= change_date"
        ).select(*BAR_KEY, *STATE_COLUMNS)
        self._points.upsert(add_range_tombstones(new_points, start_points), batch_no)
        return start_points.select("stock", "change_date"), indicators_df


def add_range_tombstones(
    df: DataFrame, change_dates: DataFrame, years: Sequence[int] = ()
) -> DataFrame:
    """Append a tombstone per changed stock that invalidates its rows from earlier batches, from ``change_date`` onward.

    The tombstone is repeated at the start of each later year in ``years``, so that each year partition
    can be read and compacted independently.
    """
    tombstone_dates = transform_columns(
        [
            "change_date",
            *(f"greatest(change_date, make_date({year}, 1, 1))" for year in years),
        ]
    )
    tombstones = change_dates.selectExpr(
        "stock",
        f"explode(array_distinct({tombstone_dates})) AS trade_date",
        "true AS is_marker",
    )
    return with_columns(df, is_marker="false").unionByName(
        tombstones, allowMissingColumns=True
    )


def latest_stretches(versions: DataFrame) -> DataFrame:
    """Return the rows not invalidated by a later batch's tombstone, which applies even if no new rows replace them."""
    with_current_batch = with_columns(
        versions, current_batch=f"max(batch_no) OVER ({STOCK_DATE_WINDOW})"
    )
    return with_current_batch.where("batch_no = current_batch AND NOT is_marker").drop(
        "current_batch"
    )
