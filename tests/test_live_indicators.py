"""Tests comparing stateful streaming indicators with a full recomputation from all bars."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.sources.upsert_table import UpsertTable
from riskloom.streaming import results_sql
from riskloom.streaming.indicators import LiveIndicators, live_indicators_stream
from riskloom.streaming.tails import TAIL_BARS, Bars, Tail
from tests.samples import NOON, bar, history, walk
from tests.support import to_arrow_table, assert_same_rows, run_sql, write_tables


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a source file, restarts the stream and checks it against a full recomputation."""
    (source_dir := tmp_path / "price_bars.parquet").mkdir()
    all_rows = []

    def append_and_verify(rows):
        if rows:
            pq.write_table(
                to_arrow_table("price_bars", rows),
                source_dir / f"{len(all_rows)}.parquet",
            )
            all_rows.extend(rows)
        expected = run_sql(
            "",
            results_sql.LATEST_FEATURES,
            price_bars=to_arrow_table("price_bars", all_rows),
        )
        assert_same_rows(
            live_indicators_stream(spark, str(tmp_path), f"{tmp_path}/out"), expected
        )

    return append_and_verify


def test_tail_matches_pandas_on_new_and_revised_bars_with_bounded_state():
    rng, tail, closes = random.Random(0), Tail(), {}
    for step in range(1, 120):
        days = sorted({3 * step + 2, *(3 * step - rng.randrange(25) for _ in range(3))})
        prices = [rng.choice([-1.0, *[rng.uniform(1, 9)] * 9]) for _ in days]
        closes |= dict(zip(days, prices))
        tail, indicators = tail.advanced(
            Bars(np.array(days), np.full(len(days), -step), np.array(prices))
        )
        valid_closes = pd.Series(
            [price for _, price in sorted(closes.items()) if price > 0]
        )
        expected = (
            len(valid_closes),
            valid_closes.ewm(span=26, adjust=False).mean().iloc[-1],
            valid_closes.rolling(50).mean().iloc[-1],
        )
        assert (
            indicators["state_bars"],
            indicators["ema_26"],
            indicators["sma_50"],
        ) == pytest.approx(expected, nan_ok=True)
        assert (
            not indicators["is_too_late"]
            and np.count_nonzero(tail.bars.closes > 0) <= TAIL_BARS
        )


def test_stored_closes_are_read_only_for_bars_older_than_tail(deliver, tmp_path):
    deliver(
        history("A", walk(100, 1)) + history("B", walk(30, 2)) + [bar("ONCE", 0, 5.0)]
    )
    # Use extreme prices so that they still affect the moving averages 100 bars later.
    deliver(
        [bar("A", 15, 1e9, bar_id=1), bar("A", -4, 1e8), bar("ONCE", 0, -5.0, bar_id=2)]
    )
    # Corrupt the stored closes on purpose so that any attempt to read them fails.
    assert [
        path.write_bytes(b"gone")
        for path in tmp_path.glob("out/live_indicators/closes/*/*/*.parquet")
    ]
    deliver(
        history("A", walk(7, 3), 100)
        + history("B", walk(70, 4), 30)
        + [bar("A", 95, 0.0, bar_id=3)]
    )


def test_stream_handles_retracted_bars_and_recovers_from_mid_batch_failure(
    deliver, monkeypatch
):
    def make_retractions(stock, days):
        return [bar(stock, day, -1.0, bar_id=-day - 1000 * len(stock)) for day in days]

    def fail_latest_features_upsert(table, rows, batch_no, upsert=UpsertTable.upsert):
        if "gap" in rows.columns:
            raise OSError("the storage went away")
        return upsert(table, rows, batch_no)

    deliver(
        [
            row
            for stock in ("HEAD", "TAILS", "ALL")
            for row in history(stock, walk(90, len(stock)))
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(UpsertTable, "upsert", fail_latest_features_upsert)
        deliver(
            make_retractions("HEAD", range(11))
            + make_retractions("TAILS", range(55, 90))
            + make_retractions("ALL", range(90))
        )
    deliver(
        [bar("HEAD", 11, 1e9, bar_id=1), bar("TAILS", 95, 3.0), bar("ALL", 95, 3.0)]
    )


@pytest.mark.parametrize("n_days", [200, 0])
def test_single_file_is_replayed_in_arrival_order_without_rebuild(
    spark, tmp_path, monkeypatch, n_days
):
    rows = [
        bar("A", day, price, received_at=NOON + timedelta(day))
        for day, price in enumerate(walk(200, 1)[:n_days])
    ]
    data_dir = write_tables(tmp_path, price_bars=rows[::-1])
    monkeypatch.delattr(LiveIndicators, "_rebuilt")
    assert_same_rows(
        live_indicators_stream(spark, data_dir),
        run_sql(data_dir, results_sql.LATEST_FEATURES),
    )
