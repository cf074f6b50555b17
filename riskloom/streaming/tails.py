"""Incrementally update each stock's indicators in Spark's state store, which holds only its most recent bars (the tail).

The first bar in the tail is the anchor: its bar number and EMAs summarize all earlier history.
New or revised bars dated after the anchor are applied exactly. Any others are only flagged as late.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.operators.bars import IS_COMPLETE
from riskloom.operators.timeseries import (
    INDICATORS,
    STATE_COLUMNS,
    WARM_UP_BARS,
    compute_indicator_arrays,
)

# Number of priced bars kept in a tail: the warm-up window plus a margin for bars invalidated by corrections.
TAIL_BARS = WARM_UP_BARS + 30

# Number of rows each task buffers for map-side deduplication before the shuffle.
DEDUP_BUFFER_ROWS = 2**20

AVERAGES = STATE_COLUMNS[1:]

_BAR_FIELDS = "days ARRAY<INT>, bar_ids ARRAY<BIGINT>, closes ARRAY<DOUBLE>"
_TAIL_SCHEMA = f"{_BAR_FIELDS}, anchor_no BIGINT, averages ARRAY<DOUBLE>"
_UPDATE_SCHEMA = ", ".join(
    [
        f"stock STRING, {_BAR_FIELDS}, is_too_late BOOLEAN, tail_bars BIGINT, state_bars BIGINT, day INT, adj_close DOUBLE"
    ]
    + [f"{name} DOUBLE" for name in INDICATORS]
)


def update_tails(bars_df: DataFrame) -> DataFrame:
    """Emit one row per stock and micro-batch, with its incoming bars as arrays and its latest indicator values.

    ``state_bars`` counts the stock's priced bars and ``tail_bars`` those in the tail. The values exclude bars that
    arrived too late for the tail. ``is_too_late`` flags such bars, or a trimmed tail too short to fill the windows.
    """
    closes_df = bars_df.where(IS_COMPLETE).selectExpr(
        "stock", "unix_date(trade_date) AS day", "bar_id", "adj_close"
    )
    by_stock = closes_df.mapInArrow(_deduplicate_batches, closes_df.schema).groupBy(
        "stock"
    )
    return by_stock.applyInPandasWithState(
        _update_state,
        _UPDATE_SCHEMA,
        _TAIL_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


class Bars(NamedTuple):
    """One stock's daily bars as parallel arrays."""

    days: np.ndarray = np.zeros(0, np.int32)
    bar_ids: np.ndarray = np.zeros(0, np.int64)
    closes: np.ndarray = np.zeros(0)

    def take(self, indexer: np.ndarray) -> "Bars":
        return Bars(*(column[indexer] for column in self))

    def merged(self, other: "Bars") -> "Bars":
        """Return the union of both sets of bars, keeping the lowest bar id per day."""
        combined = Bars(*map(np.concatenate, zip(self, other)))
        combined = combined.take(np.lexsort([combined.bar_ids, combined.days]))
        return combined.take(np.unique(combined.days, return_index=True)[1])


class Tail(NamedTuple):
    """A stock's most recent bars. ``anchor_no`` is 0 while the tail still holds the full history."""

    bars: Bars = Bars()
    anchor_no: int = 0
    averages: tuple[float, ...] = ()

    def advanced(self, new_bars: Bars) -> tuple["Tail", dict]:
        """Merge in ``new_bars`` and return the updated tail and the metrics at its last priced bar."""
        is_late = (
            new_bars.days <= self.bars.days[0]
            if self.anchor_no
            else np.zeros(len(new_bars.days), bool)
        )
        bars = self.bars.merged(new_bars.take(~is_late))
        days, _, prices = bars.take(bars.closes > 0)
        n_bars = len(prices) + max(self.anchor_no - 1, 0)
        metrics = {
            "is_too_late": is_late.any()
            or (self.anchor_no > 0 and len(prices) <= WARM_UP_BARS),
            "tail_bars": min(len(prices), TAIL_BARS),
            "state_bars": n_bars,
        }
        if not len(prices):
            return Tail(bars), metrics | dict.fromkeys(
                ("day", "adj_close", *INDICATORS), np.nan
            )
        initial_emas = self.averages or [prices[0]] * len(AVERAGES)
        series = dict(
            zip(
                INDICATORS,
                compute_indicator_arrays(
                    prices, np.arange(1, len(prices) + 1), initial_emas
                ),
            )
        )
        metrics |= {
            name: values[-1]
            for name, values in {"day": days, "adj_close": prices, **series}.items()
        }
        if len(prices) <= TAIL_BARS:
            return self._replace(bars=bars), metrics
        anchor_emas = tuple(series[name][-TAIL_BARS].item() for name in AVERAGES)
        return (
            Tail(
                bars.take(bars.days >= days[-TAIL_BARS]),
                n_bars - TAIL_BARS + 1,
                anchor_emas,
            ),
            metrics,
        )


def _update_state(
    key: tuple[str], chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    new_bars, tail = Bars(), Tail()
    for chunk in chunks:
        new_bars = new_bars.merged(
            Bars(*(chunk[name].to_numpy() for name in ("day", "bar_id", "adj_close")))
        )
    if state.exists:
        *columns, anchor_no, averages = state.get
        tail = Tail(Bars(*map(np.array, columns)), anchor_no, tuple(averages))
    tail, metrics = tail.advanced(new_bars)
    state.update(
        (
            *(column.tolist() for column in tail.bars),
            tail.anchor_no,
            list(tail.averages),
        )
    )
    yield pd.DataFrame([{"stock": key[0], **new_bars._asdict(), **metrics}])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each buffer to one bar per stock and day before the shuffle, limiting skew from repeated bars."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= DEDUP_BUFFER_ROWS:
            yield from _keep_first_bars(buffer)
            buffer = []
    yield from _keep_first_bars(buffer) if buffer else ()


def _keep_first_bars(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).sort_by("bar_id")
    deduplicated = table.group_by(["stock", "day"], use_threads=False).aggregate(
        [("bar_id", "first"), ("adj_close", "first")]
    )
    return deduplicated.rename_columns(table.column_names).to_batches()
