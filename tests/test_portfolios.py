"""Tests for portfolio rules on hand-written tables, and for the output of the portfolio and metrics jobs."""

import json

import pyarrow.parquet as pq

from riskloom.operators.portfolios import with_stock_picks
from riskloom.plans import model_metrics, portfolios
from riskloom.sources.imports import import_json
from riskloom.sources.tables import read_table
from tests.support import plan_of, read_input, read_json_records


def test_stock_picks_are_round_robin_and_skip_duplicates_and_unknown_sectors(
    spark, tmp_path
):
    stocks_by_sector = {
        "x": ["A", "B", "C"],
        "y": ["A", "D", "E"],
        "z": ["F"],
        "empty": [],
    }
    sectors_by_level = {
        "Aggressive": ["x", "unknown", "y", "z"],
        "Moderate": ["z", "empty"],
        "Conservative": [],
        "Bold": ["x"],
    }
    tables = {
        "profile_rules": [
            {"risk_level": level, "recommended_sectors": sectors}
            for level, sectors in sectors_by_level.items()
        ],
        "sector_stocks": [
            {"sector": name, "stocks": stocks}
            for name, stocks in stocks_by_sector.items()
        ],
    }
    for name, rows in tables.items():
        (tmp_path / "rows.json").write_text(json.dumps(rows, indent=2))
        import_json(spark, str(tmp_path / "rows.json"), str(tmp_path), name)

    picks_df = with_stock_picks(
        *(read_table(spark, str(tmp_path), name) for name in tables)
    )
    actual = dict(picks_df.select("risk_level", "recommended_stocks").collect())
    assert actual == {
        "Aggressive": ["A", "F", "B", "D", "C"],
        "Moderate": ["F"],
        "Conservative": [],
    }


def test_every_prediction_gets_a_portfolio_or_is_rejected(spark, small_dir, tmp_path):
    portfolios.rule_based_portfolios(spark, small_dir, str(tmp_path))
    accepted_ids = [
        record["prediction_id"] for record in read_json_records(tmp_path / "portfolios")
    ]
    rejected_ids = pq.read_table(tmp_path / "refused_predictions")[
        "prediction_id"
    ].to_pylist()
    logged_ids = read_input(small_dir, "prediction_log")["prediction_id"].to_pylist()
    assert sorted(accepted_ids + rejected_ids) == sorted(set(logged_ids))


def test_stock_filter_is_pushed_down_to_price_scan(spark, small_dir):
    plan_lines = plan_of(
        portfolios.profile_pick_performance(spark, small_dir)
    ).splitlines()
    assert any(
        line.startswith("PushedFilters") and "trade_date" in line and "In(stock" in line
        for line in plan_lines
    )


def test_classification_report_is_written_as_json_and_text(spark, small_dir, tmp_path):
    rows = model_metrics.classification_report(
        spark, small_dir, str(tmp_path)
    ).collect()
    report_dir = tmp_path / "classification_report"
    assert sorted(
        tuple(record.values()) for record in read_json_records(report_dir / "json")
    ) == sorted(rows)
    lines = [
        line.split()
        for path in (report_dir / "text").glob("*.txt")
        for line in path.read_text().splitlines()
    ]
    for model_name, class_name, *scores, n_actual, _ in rows:
        assert [model_name] in lines
        assert [
            *class_name.split(),
            *(f"{score:.4f}" for score in scores),
            str(n_actual),
        ] in lines
