"""Tests for jobs that ingest external files, and for the ordering and completeness of job output."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from riskloom.errors import QualityError
from riskloom.frames import create_local_df
from riskloom.plans import prices, surveys
from riskloom.sources import stock_folders
from tests.samples import make_download, history, make_price_file, upload, walk
from tests.support import read_json_records, write_tables

FEATURE_HEADER = (
    "Date,Open,High,Low,Close,Adj Close,Volume,Daily Return,Log Return,SMA_20,EMA_12,EMA_26,Month,Quarter,Day of Week,"
    "SMA_50,Rolling Volatility"
)


def make_feature_line(day: str, sma_50: str = "1", volatility: str = "0.5") -> str:
    return ",".join([day, *"1" * 14, sma_50, volatility])


def test_stock_is_sorted_by_date_across_output_files(spark, tmp_path):
    body = make_price_file(
        *(f"2025-01-{day:02},1,1,1,1,1,1" for day in range(28, 0, -1))
    )
    data_dir = write_tables(
        tmp_path / "in", price_downloads=[make_download("HOT", body) for _ in range(12)]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        prices.price_files_clean(spark, data_dir, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "file_prices").glob("*.parquet"))
    days = [
        day for file in files for day in pq.read_table(file)["trade_date"].to_pylist()
    ]
    assert len(files) > 1 and len(days) == 12 * 28 and days == sorted(days)


def test_missing_file_is_reported_but_io_error_fails_task(spark, tmp_path):
    listing_df = create_local_df(spark, [("A.parquet",)], "file_name STRING")
    schema = StructType.fromDDL("x INT")
    assert (
        "A.parquet"
        in stock_folders.load_stock_files(listing_df, str(tmp_path), schema)
        .first()
        .read_error
    )
    (tmp_path / "A.parquet").mkdir()
    with pytest.raises(PythonException, match="OSError"):
        stock_folders.load_stock_files(listing_df, str(tmp_path), schema).collect()


def test_merging_existing_feature_files_skips_corrupt_file(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        price_bars=history("A", walk(55, 1)) + history("B", walk(52, 2)),
    )
    prices.stock_training_table(spark, data_dir, str(tmp_path))
    # The file is corrupted on purpose.
    (tmp_path / "feature_files" / "B.parquet").write_bytes(b"not parquet")
    summary_df = prices.stock_training_table(
        spark, "", f"{tmp_path}/again", features_dir=f"{tmp_path}/feature_files"
    )
    assert summary_df.select("stock", "n_rows").collect() == [("A", 6)]
    assert [
        record["stock"]
        for record in read_json_records(tmp_path / "again/unreadable_feature_files")
    ] == ["B"]


def test_merge_report_includes_every_input_csv_file(spark, tmp_path):
    valid_lines = [
        make_feature_line("2025-01-03"),
        make_feature_line("2025-01-01", ""),
        make_feature_line("2025-01-02", volatility="1.5"),
    ]
    # The last four files are corrupted on purpose.
    files = {
        "GOOD.csv": "\r\n".join([FEATURE_HEADER, *valid_lines]),
        "_BARE.csv": f"{FEATURE_HEADER}\n",
        "UNENDED.csv": FEATURE_HEADER,
        "notes.txt": "no feature file",
        "EMPTY.csv": "",
        "RAW.csv": make_price_file("2025-01-02,1,1,1,1,1,1"),
        "PAGE.csv": "<html>\n</html>",
        "WORDY.csv": f"{FEATURE_HEADER}\n{make_feature_line('2025-01-03', sma_50='many')}",
    }
    (input_dir := tmp_path / "in").mkdir()
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())
    report = {
        row.stock: row[1:]
        for row in prices.feature_files_merge(
            spark, str(input_dir), str(tmp_path)
        ).collect()
    }
    assert report == {
        "GOOD": (True, 3, 1, 2, date(2025, 1, 2), date(2025, 1, 3), 1.0),
        **dict.fromkeys(("_BARE", "UNENDED"), (True, 0, 0, 0, None, None, None)),
        **dict.fromkeys(("EMPTY", "RAW", "PAGE", "WORDY"), (False, *[None] * 6)),
    }
    assert pq.read_table(tmp_path / "stock_training")[
        "rolling_volatility"
    ].to_pylist() == [1.5, 0.5]
    assert {
        path.name: path.read_bytes().decode() for path in input_dir.iterdir()
    } == files

    (input_dir / "TWICE.csv").write_text(
        "\n".join([FEATURE_HEADER, valid_lines[0], valid_lines[0]])
    )
    with pytest.raises(QualityError, match="no_duplicate_keys"):
        prices.feature_files_merge(spark, str(input_dir), f"{tmp_path}/again")
    assert not (tmp_path / "again/stock_training").exists()


def test_merge_from_hadoop_only_filesystem_reports_empty_files(spark, tmp_path):
    (input_dir := tmp_path / "in").mkdir()
    valid_csv = f"{FEATURE_HEADER}\n{make_feature_line('2025-01-03')}"
    for name, text in {
        "M&M 1+1%41.csv": valid_csv,
        "B.csv": valid_csv,
        "EMPTY 1+1.csv": "",
        "_HIDDEN.csv": valid_csv,
    }.items():
        (input_dir / name).write_text(text)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./handed_over", input_dir.as_uri()
    )
    report_df = prices.feature_files_merge(
        spark, "viewfs://lake/handed_over", str(tmp_path)
    )
    row_counts = dict(report_df.select("stock", "rows_out").collect())
    assert row_counts == {"M&M 1+1%41": 1, "B": 1, "EMPTY 1+1": None, "_HIDDEN": None}


def test_discovery_distributes_files_across_partitions_and_handles_special_names(
    spark, tmp_path
):
    contents = {
        f"{name}.csv": name.encode() * (len(name) % 3)
        for name in [*map(str, range(150)), "", "A:B", "_a=b"]
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    listing_df, files_df = stock_folders.discover_files(spark, str(tmp_path), ".csv")
    assert sorted(listing_df.collect()) == [(name,) for name in sorted(contents)]
    rows = files_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert (
        sorted(row[:2] for row in rows) == sorted(contents.items())
        and len({row.task for row in rows}) > 3
    )


def test_missing_answers_score_zero_and_yes_no_mapping_is_per_file(spark, tmp_path):
    header = "Equity Market,remark,STOCK_MARKET"
    files = [
        upload("4,x,y", "", "4,x,y", header=header),
        upload("4,,y", "NA,,maybe", header=header),
    ]
    files.append(upload("1", header="unrelated"))
    scores_df = surveys.partial_survey_scores(
        spark, write_tables(tmp_path / "in", survey_files=files), str(tmp_path)
    )
    # An equity rating of 4 scores 8 for preference, 0.5 for diversification, and 6 for the market (7.5 with a yes).
    rows = sorted(scores_df.collect())
    assert [(row.record_no, row.raw_score, row.advisor_confidence) for row in rows] == [
        (1, 16, "High"),
        (2, 16, "High"),
        (1, 14.5, "High"),
        (2, 0, "Low"),
    ]
    assert len(rows[0].absent_columns) == 9 and rows[0].absent_columns[:3] == [
        "age",
        "duration",
        "expect",
    ]
    report = pq.read_table(tmp_path / "partial_survey_files").sort_by("file_id")
    assert report["accepted"].to_pylist() == [True, True, False]


def test_input_feature_table_allows_missing_columns_and_aliases(spark, tmp_path):
    write_tables(
        tmp_path,
        features=pa.table({"person": ["p"], "ppf": [6], "diversification_score": [2]}),
    )
    row = surveys.partial_survey_scores(
        spark, "", features_path=f"{tmp_path}/features.parquet"
    ).first()
    assert (row.person, row.raw_score, row.rule_score) == ("p", -2, pytest.approx(-1.5))
    assert "preferred_safe_assets" in row.absent_columns
    assert "investment_diversification_score" not in row.absent_columns
