"""Tests for price operators against pandas and brute-force references, and for price job outputs."""

import csv
import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskloom.errors import (
    MissingInputError,
    OutputConflictError,
    QualityError,
    SchemaError,
)
from riskloom.frames import create_local_df
from riskloom.operators import allocation, correlation, timeseries
from riskloom.plans import (
    inputs,
    inputs_sql,
    price_exploration,
    price_exploration_sql,
    prices,
    stock_risk,
)
from riskloom.sources import stock_folders
from riskloom.sources.sinks import write_table
from riskloom.vocabulary import STOCK_LEVELS
from tests.samples import bar, make_download, history, make_price_file, walk
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    plan_of,
    run_sql,
    write_tables,
)


def test_indicators_match_pandas_on_long_history(spark):
    series = {
        "LONG": walk(9000, 1),
        "SPIKED": [*walk(40, 2), 1e15, *walk(300, 3)],
        "TINY": [1.0, 2.0],
    }
    table = to_arrow_table(
        "price_bars",
        [
            row
            for stock, closes in series.items()
            for row in reversed(history(stock, closes))
        ],
    )
    bars_df = spark.createDataFrame(table).select("stock", "trade_date", "adj_close")
    actual = timeseries.with_indicators(bars_df).toPandas().sort_values("trade_date")
    for stock, closes in series.items():
        price = pd.Series(closes)
        expected = {
            "daily_return": price.pct_change(),
            "sma_20": price.rolling(20).apply(np.mean, raw=True),
            "sma_50": price.rolling(50).apply(np.mean, raw=True),
            "ema_12": price.ewm(span=12, adjust=False).mean(),
            "ema_26": price.ewm(span=26, adjust=False).mean(),
            "rolling_volatility": price.pct_change()
            .rolling(30)
            .apply(lambda x: x.std(ddof=1), raw=True),
        }
        for name, values in expected.items():
            np.testing.assert_allclose(
                actual[actual.stock == stock][name], values, rtol=1e-11
            )


def test_correlations_are_independent_of_block_size(spark, small_dir):
    bars_df = inputs.clean_bars(spark, small_dir)
    assert_same_rows(
        correlation.compute_price_correlations(bars_df, block_stocks=2),
        run_sql(small_dir, price_exploration_sql.PRICE_CORRELATION_MATRIX),
    )


def standardize(points):
    return (points - points.mean(axis=0)) / points.std(axis=0)


def test_short_buy_list_allocates_full_amount(spark):
    metrics_df = create_local_df(
        spark,
        [
            ("B", "Low Risk", 20.0, 10.0, 2.0, 300.0, 300.0),
            ("A", "Low Risk", 10.0, 5.0, 2.0, 0.0, 1.0),
            ("C", "High Risk", 90.0, 10.0, 9.0, 1.0, 1.0),
        ],
        "stock STRING, risk_level STRING, annual_return_pct DOUBLE, annual_volatility_pct DOUBLE, score DOUBLE, "
        "latest_close DOUBLE, latest_adj_close DOUBLE",
    )
    buy_list_df = allocation.build_buy_list(metrics_df, "Low Risk", 2000, 5)
    columns = (
        "stock_rank",
        "stock",
        "allocated",
        "shares",
        "remaining_cash",
        "expected_value",
    )
    assert sorted(buy_list_df.select(*columns).collect()) == [
        (1, "A", 1000, None, None, 1100),
        (2, "B", 1000, 3, 100, 1200),
    ]


def test_allocate_splits_amount_equally_in_whole_shares(spark):
    rows = [(3, 1888.10, 23.369617), (3, 1016.90, 22.069650), (3, 3892.10, 21.501463)]
    top_stocks_df = create_local_df(
        spark, rows, "n_stocks INT, latest_close DOUBLE, annual_return_pct DOUBLE"
    )
    allocated_df = allocation.allocate(top_stocks_df, "100000")
    rounded = allocated_df.selectExpr(
        "shares", "round(remaining_cash, 2)", "round(expected_value, 2)"
    ).collect()
    assert rounded == [
        (17, 1235.63, 41123.21),
        (32, 792.53, 40689.88),
        (8, 2196.53, 40500.49),
    ]


@pytest.mark.parametrize(
    "order",
    [{"level": "Tiny Risk"}, {"amount": 0}, {"amount": float("nan")}, {"length": 0}],
)
def test_recommendations_reject_invalid_order(spark, small_dir, order):
    with pytest.raises(ValueError):
        stock_risk.stock_recommendations(spark, small_dir, **order)


def test_buy_list_is_written_in_rank_order(spark, small_dir, tmp_path):
    buy_list_df = stock_risk.stock_recommendations(
        spark, small_dir, str(tmp_path), level="Low Risk", amount=500, length=2
    )
    with open(tmp_path / "recommended_stocks.csv") as report:
        written = [
            (row["stock_rank"], row["stock"], row["allocated"])
            for row in csv.DictReader(report)
        ]
    assert written == [
        (str(rank), row.stock, "250.0")
        for rank, row in enumerate(buy_list_df.collect(), start=1)
    ]


def test_insufficient_history_publishes_no_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", price_bars=history("NEW", walk(49, 1)), stock_labels=[]
    )
    for job in (
        stock_risk.stock_recommendations,
        stock_risk.stock_risk_clusters,
        prices.stock_training_table,
    ):
        assert job(spark, data_dir, str(tmp_path)).collect() == []
    assert not {"recommended_stocks.csv", "labelled_stocks", "stock_training"} & {
        p.name for p in tmp_path.iterdir()
    }


def test_landing_writes_latest_valid_download_unchanged(spark, tmp_path):
    old_body = make_price_file("2025-01-02,1,1,1,1,1,1")
    new_body = make_price_file("2025-01-03,2,2,2,2,2, é", end="\r\n").rstrip()
    downloads = [
        make_download("A.B", old_body),
        make_download("A.B", "<html>", hours=9),
        make_download("C.D", None),
    ]
    output_dir = tmp_path / "a b"
    for rows, body in (
        (downloads, old_body),
        ([*downloads, make_download("A.B", new_body, hours=1)], new_body),
    ):
        prices.price_download_landing(
            spark, write_tables(tmp_path / "in", price_downloads=rows), str(output_dir)
        )
        assert {
            path.name: path.read_bytes() for path in (output_dir / "raw").iterdir()
        } == {"A_B.csv": body.encode()}


def test_cleaning_counts_succeeded_and_failed_files(spark, tmp_path):
    rows = [
        make_download(
            "A.B", make_price_file("2025-01-03,1,1,1,1,1,1", "2025-01-02,2,2,2,2,2,2")
        ),
        make_download("C.D", "oops"),
    ]
    prices.price_files_clean(
        spark, write_tables(tmp_path / "in", price_downloads=rows), str(tmp_path)
    )
    assert json.loads((tmp_path / "file_prices.json").read_text()) == {
        "succeeded": 1,
        "failed": 1,
    }
    assert pq.read_table(tmp_path / "file_prices")["volume"].to_pylist() == [2, 1]


def test_failed_quality_checks_leave_published_bars_unchanged(spark, tmp_path):
    valid_rows = history("A", [1.0, 2.0])
    for rows, should_pass in (
        (valid_rows, True),
        ([*valid_rows, bar("A", 0, 3.0)], False),
    ):
        checks_df = prices.price_bars_checks(
            spark, write_tables(tmp_path / "in", price_bars=rows), str(tmp_path)
        )
        assert all(check.passed for check in checks_df.collect()) == should_pass
        assert pq.read_table(tmp_path / "checked_bars").num_rows == 2


def test_features_are_partitioned_by_stock_and_overwrite_previous_run(spark, tmp_path):
    for stocks in ("ABCD", "CDE"):
        rows = [
            row for stock in stocks for row in reversed(history(stock, walk(55, 1)))
        ]
        prices.price_features(
            spark, write_tables(tmp_path / "in", price_bars=rows), str(tmp_path)
        )
    file_pdfs = [
        pq.read_table(path).to_pandas()
        for path in (tmp_path / "price_features").glob("*.parquet")
    ]
    assert sorted(stock for pdf in file_pdfs for stock in pdf.stock.unique()) == list(
        "CDE"
    )
    assert all(
        pdf.equals(pdf.sort_values(["stock", "trade_date"])) for pdf in file_pdfs
    )
    prices.price_features(
        spark, str(tmp_path / "in"), str(tmp_path), folder_per_stock=True
    )
    assert pq.read_table(tmp_path / "price_features" / "stock=E").num_rows == 6


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("years of work")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(OutputConflictError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "years of work"


def test_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="price_bars"):
        prices.price_features(spark, str(tmp_path))
    write_tables(
        tmp_path, price_bars=to_arrow_table("price_bars", []).drop_columns("adj_close")
    )
    with pytest.raises(SchemaError, match="adj_close"):
        prices.price_features(spark, str(tmp_path))


def test_corrupt_stock_file_is_reported_and_skipped(spark, tmp_path):
    table = to_arrow_table(
        "price_bars", history("A/1", [1.0, 2.0]) + history("B", [3.0])
    )
    bars_df = spark.createDataFrame(table).select("stock", "trade_date", "adj_close")
    files_dir = str(tmp_path / "files")
    manifest_df = write_table(
        stock_folders.save_stock_files(bars_df, files_dir), str(tmp_path / "list")
    )
    # Deliberately corrupt one file.
    (tmp_path / "files" / "B.parquet").write_bytes(b"not parquet")
    rows = stock_folders.load_stock_files(
        manifest_df, files_dir, bars_df.drop("stock").schema
    ).collect()
    assert sorted((row.stock, row.adj_close) for row in rows if not row.read_error) == [
        ("A/1", 1.0),
        ("A/1", 2.0),
    ]
    assert [row.stock for row in rows if row.read_error] == ["B"]


def test_training_table_validation_reports_all_failures_and_writes_nothing(
    spark, tmp_path
):
    rows = [
        bar("A", 0, 1.0),
        bar("A", 0, 2.0),
        bar("A", None, 1.0),
        bar("A", 1, 1.0, volume=float("nan")),
    ]
    features_df = spark.createDataFrame(to_arrow_table("price_bars", rows))
    with pytest.raises(SchemaError, match="received_at"):
        prices.publish_training_table(features_df, str(tmp_path / "table"))
    with pytest.raises(QualityError) as exc_info:
        prices.publish_training_table(
            features_df.drop("received_at"), str(tmp_path / "table")
        )
    assert exc_info.value.failures == {
        "no_missing_values": 1,
        "valid_dates": 1,
        "no_duplicate_keys": 1,
    }
    assert not (tmp_path / "table").exists()


def test_cluster_labels_are_joined_to_every_feature_row(spark, small_dir, tmp_path):
    levels = (
        stock_risk.stock_risk_clusters(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index("stock")
        .risk_level
    )
    labelled_pdf = pq.read_table(tmp_path / "labelled_stocks").to_pandas()
    assert labelled_pdf.risk_level.equals(labelled_pdf.stock.map(levels))
    level_counts = pd.read_csv(
        tmp_path / "labelled_stocks_per_level.csv", index_col="risk_level"
    )
    assert (
        level_counts.n_rows.to_dict()
        == labelled_pdf.risk_level.value_counts().to_dict()
    )
    assert level_counts.n_stocks.to_dict() == levels.value_counts().to_dict()


def test_stocks_are_due_for_review_unless_reviewed_and_cluster_levels_match(
    spark, small_dir
):
    reviewed_levels = (
        run_sql(small_dir, inputs_sql.STOCK_LEVELS)
        .to_pandas()
        .set_index("stock")
        .risk_level
    )
    cluster_rows = stock_risk.stock_risk_clusters(spark, small_dir).collect()
    all_stocks = [
        (row.stock, reviewed_levels.get(row.stock), row.risk_level)
        for row in cluster_rows
    ]
    due_stocks = {
        row[:3] for row in stock_risk.stocks_due_for_review(spark, small_dir).collect()
    }
    assert due_stocks == {
        (stock, review, cluster)
        for stock, review, cluster in all_stocks
        if review != cluster
    }
    assert 0 < len(due_stocks) < len(all_stocks)


def test_exploration_report_returns_row_count_per_section(spark, small_dir, tmp_path):
    row_counts = dict(
        price_exploration.stock_exploration_report(
            spark, small_dir, str(tmp_path)
        ).collect()
    )
    sections = {
        path.name: pq.read_table(path)
        for path in (tmp_path / "stock_exploration").iterdir()
    }
    assert row_counts == {name: table.num_rows for name, table in sections.items()}
    assert len(row_counts) == 10 and all(row_counts.values())
    assert_same_rows(
        sections["return_box_statistics"],
        run_sql(small_dir, price_exploration_sql.RETURN_BOX_STATS),
    )


def test_buy_list_plan_prunes_scan_and_limits_each_level_before_shuffle(
    spark, small_dir
):
    plan = plan_of(stock_risk.allocation_totals(spark, small_dir))
    assert "received_at" not in plan and "IsNotNull(trade_date)" in plan
    assert "partial_min_by" in plan and "row_number(), 5, Partial" in plan
