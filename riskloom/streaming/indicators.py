"""Maintain each stock's latest indicators in Spark's state store, falling back to stored closes for late bars."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate, with_columns
from riskloom.operators import bars
from riskloom.operators.timeseries import EMA_SPANS, smoothing, with_indicators
from riskloom.runtime import materialize, resolve_output_dir
from riskloom.sources.close_history import open_close_table
from riskloom.sources.upsert_table import UpsertTable
from riskloom.streaming import runner
from riskloom.streaming.prices import LATEST_VALUES
from riskloom.streaming.tails import AVERAGES, update_tails

_METRIC_COLUMNS = ("n_bars", "trade_date", *LATEST_VALUES)
_AVERAGE_DRIFT_FIELDS = ", ".join(f"{name}: DOUBLE" for name in AVERAGES)
_DRIFT_TYPE = f"STRUCT<n_bars: BIGINT, at_bar: BIGINT, is_unsafe: BOOLEAN, {_AVERAGE_DRIFT_FIELDS}>"


def live_indicators_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream price bars through Spark's state store into ``live_indicators/``, reading history only for late bars."""
    folder = f"{resolve_output_dir(spark, output_dir)}/live_indicators"
    indicators = LiveIndicators(spark, folder)
    updates_df = update_tails(
        runner.read_stream(spark, data_dir, "price_bars", folder, arrival="received_at")
    )
    runner.start(updates_df, indicators.consume, folder).awaitTermination()
    return indicators.read()


class LiveIndicators:
    """Micro-batch sink for the output of ``update_tails``.

    A stock with a bar older than its tail is recomputed from the stored closes. The result cannot be written back
    to the state store, so the drift between the two is saved in ``gap`` and used to correct all later updates.
    The drift in the bar count stays constant, while the drift in each EMA decays by a fixed factor per bar.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._closes = open_close_table(spark, f"{folder}/closes")
        value_fields = ", ".join(f"{name} DOUBLE" for name in LATEST_VALUES)
        schema = f"stock STRING, n_bars BIGINT, trade_date DATE, {value_fields}, gap {_DRIFT_TYPE}"
        self._latest = UpsertTable(
            spark, f"{folder}/latest", schema, _get_latest_per_stock
        )

    def read(self) -> DataFrame:
        """Return the latest bar and indicators for every stock with at least one priced bar."""
        return self._latest.read().where("n_bars > 0").drop("gap")

    def consume(self, updates_df: DataFrame, batch_no: int) -> None:
        """Process one micro-batch. It is materialized first, since each action would otherwise rerun the state update."""
        updates_df = materialize(updates_df)
        closes_df = updates_df.selectExpr(
            "stock",
            "inline(arrays_zip(days, bar_ids, closes)) AS (day, bar_id, adj_close)",
        )
        self._closes.upsert(
            with_columns(closes_df, trade_date="date_from_unix_date(day)").drop("day"),
            batch_no,
        )

        drift_df = self._latest.read(matching=updates_df.select("stock")).select(
            "stock", "gap"
        )
        joined_df = updates_df.drop("days", "bar_ids", "closes").join(
            drift_df, "stock", "left"
        )
        joined_df = materialize(
            with_columns(
                joined_df, needs_history="is_too_late OR gap.is_unsafe IS TRUE"
            )
        )
        corrected_df = _apply_corrections(joined_df.where("NOT needs_history"))
        late_df = joined_df.where("needs_history")
        self._latest.upsert(
            (
                corrected_df
                if late_df.isEmpty()
                else corrected_df.union(self._rebuilt(late_df))
            ),
            batch_no,
        )

    def _rebuilt(self, late_df: DataFrame) -> DataFrame:
        history_df = with_indicators(
            bars.filter_priced_bars(self._closes.read(matching=late_df.select("stock")))
        )
        last_bar_agg = f"max(struct(bar_no AS n_bars, trade_date, {', '.join(LATEST_VALUES)})) AS truth"
        return _with_drift(
            late_df.join(
                aggregate(history_df, ["stock"], last_bar_agg), "stock", "left"
            )
        )


def _apply_corrections(updates_df: DataFrame) -> DataFrame:
    corrections = {
        "n_bars": "state_bars + coalesce(gap.n_bars, 0)",
        "trade_date": "date_from_unix_date(day)",
    }
    for name, span in zip(AVERAGES, EMA_SPANS):
        corrections[name] = (
            f"{name} + coalesce(gap.{name} * pow({1 - smoothing(span)}D, state_bars - gap.at_bar), 0)"
        )
    fields = ", ".join(
        f"{corrections.get(name, name)} AS {name}" for name in _METRIC_COLUMNS
    )
    return _with_drift(with_columns(updates_df, truth=f"struct({fields})"))


def _with_drift(updates_df: DataFrame) -> DataFrame:
    """Return the ``truth`` values and their drift from the state, flagged unsafe if no bar up to the anchor remains."""
    n_bars = "coalesce(truth.n_bars, 0)"
    ema_drift = ", ".join(f"truth.{name} - {name}" for name in AVERAGES)
    drift_expr = f"CAST(struct({n_bars} - state_bars, state_bars, {n_bars} < tail_bars, {ema_drift}) AS {_DRIFT_TYPE}) AS gap"
    return updates_df.selectExpr(
        "stock",
        f"{n_bars} AS n_bars",
        *(f"truth.{name}" for name in _METRIC_COLUMNS[1:]),
        drift_expr,
    )


def _get_latest_per_stock(versions: DataFrame) -> DataFrame:
    latest_agg = (
        f"max_by(struct({', '.join(versions.columns[1:])}), batch_no) AS newest"
    )
    return aggregate(versions, ["stock"], latest_agg).select("stock", "newest.*")


JOBS = (live_indicators_stream,)
