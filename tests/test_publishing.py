"""Tests for staged writes, versioned releases and bucketed tables, including job and task failures."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from riskloom import cli
from riskloom.errors import MissingInputError, QualityError
from riskloom.operators.quality import enforce_quality_checks
from riskloom.plans import price_tables
from riskloom.sources import stock_folders, storage
from riskloom.sources.buckets import read_by_stock, write_by_stock
from riskloom.sources.releases import VersionedTable
from riskloom.sources.sinks import write_table
from riskloom.sources.staging import staged_files
from riskloom.sources.upsert_table import UpsertTable
from tests.samples import NOON, bar, history, walk
from tests.support import assert_same_rows, plan_of, write_tables


def snapshot_folder(folder: Path) -> dict:
    return {path: path.is_file() and path.read_bytes() for path in folder.rglob("*")}


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "IF(id < 90, id, raise_error('the input is broken')) AS id"
    )


def has_rows(table):
    enforce_quality_checks("the table", not_empty=table.isEmpty())


def test_overwrite_is_atomic_and_archives_previous_table(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/table")
    before = snapshot_folder(tmp_path)
    with pytest.raises(PySparkException):
        write_table(make_failing_df(spark), f"{tmp_path}/table")
    assert snapshot_folder(tmp_path) == before
    assert write_table(spark.range(5), f"{tmp_path}/table").count() == 5
    assert [
        pq.read_table(path).num_rows for path in (tmp_path / "_superseded").iterdir()
    ] == [3]


def test_failed_commit_rolls_back_to_previous_table(spark, tmp_path, monkeypatch):
    def fail_staging_rename(session, path, new_path, rename=storage.rename):
        if "_draft-" in path:
            raise OSError("the storage went away")
        rename(session, path, new_path)

    write_table(spark.range(3), f"{tmp_path}/table")
    monkeypatch.setattr(storage, "rename", fail_staging_rename)
    with pytest.raises(OSError, match="went away"):
        write_table(spark.range(5), f"{tmp_path}/table")
    assert pq.read_table(tmp_path / "table").num_rows == 3


def test_raw_files_are_written_atomically(spark, tmp_path):
    def make_files_df(ids_df):
        return ids_df.selectExpr("id || '.csv' AS file_name", "'text' AS body")

    stock_folders.save_raw_files(make_files_df(spark.range(1)), f"{tmp_path}/raw")
    before = snapshot_folder(tmp_path)
    with pytest.raises(PySparkException):
        stock_folders.save_raw_files(
            make_files_df(make_failing_df(spark)), f"{tmp_path}/raw"
        )
    assert (
        snapshot_folder(tmp_path)
        == before
        == {tmp_path / "raw": False, tmp_path / "raw/0.csv": b"text"}
    )


def test_crashed_task_leaves_no_files(spark, tmp_path):
    def write_and_crash(_):
        staging_dir.write("A.csv", b"text")
        os._exit(1)

    with pytest.raises((PySparkException, Py4JJavaError)), staged_files(
        spark, f"{tmp_path}/raw", "*.csv"
    ) as staging_dir:
        spark.range(0, 1, 1, 1).mapInArrow(write_and_crash, "id BIGINT").collect()
    assert snapshot_folder(tmp_path) == {}


def test_readers_see_consistent_release_across_successful_rejected_and_failed_runs(
    spark, tmp_path
):
    writer, reader = (VersionedTable(spark, str(tmp_path)) for _ in range(2))
    with pytest.raises(MissingInputError):
        reader.read()
    first_release = writer.publish(spark.range(3), 1, has_rows)
    first_release_df = reader.read()
    before = snapshot_folder(tmp_path)
    for df, expected_error in (
        (spark.range(0), QualityError),
        (make_failing_df(spark), PySparkException),
    ):
        with pytest.raises(expected_error):
            writer.publish(df, 2, has_rows)
        assert snapshot_folder(tmp_path) == before

    validation_counts = []
    writer.publish(
        spark.range(5),
        4,
        lambda staged_df: validation_counts.append(
            (staged_df.count(), reader.read().count())
        ),
    )
    assert (validation_counts, first_release_df.count(), reader.read().count()) == (
        [(5, 3)],
        3,
        5,
    )
    assert [release.release_no for release in reader.history()] == [1, 4]

    reader.remove_superseded()
    assert reader.read(first_release).count() == 3
    writer.remove_superseded()
    assert reader.leftovers() == [] and reader.read().count() == 5
    with pytest.raises(MissingInputError):
        reader.read(first_release)


def test_conflicting_publish_fails_and_earlier_release_can_be_restored(spark, tmp_path):
    slow_writer, fast_writer = (VersionedTable(spark, str(tmp_path)) for _ in range(2))
    first_release = slow_writer.publish(spark.range(1), 1, has_rows)
    with pytest.raises(OSError, match="could not be renamed"):
        slow_writer.publish(
            spark.range(2),
            2,
            lambda _: fast_writer.publish(spark.range(3), 3, has_rows),
        )
    assert slow_writer.read().count() == 3 and len(slow_writer.leftovers()) == 1
    slow_writer.restore(first_release)
    slow_writer.remove_superseded()
    assert fast_writer.read().count() == 1 and [
        release.release_no for release in fast_writer.history()
    ] == [1, 3, 1]


def test_release_runs_report_change_counts_and_failed_checks(spark, tmp_path):
    received_at = NOON + timedelta(days=9)
    changes = [
        bar("A", 50, 7.0, bar_id=1, received_at=received_at),
        bar("A", 60, 8.0, received_at=received_at),
    ]
    data_dir = write_tables(
        tmp_path / "in", price_bars=history("A", walk(52, 1)) + changes
    )

    def run_release(cut_off):
        result_df = price_tables.training_table_release(
            spark, data_dir, str(tmp_path), cut_off=cut_off
        )
        return result_df.select(
            "run_no", "release_no", "n_rows", "n_added", "n_revised"
        ).collect()

    assert list(
        map(
            run_release,
            ["2025-06-01T12:00", "2025-06-01T12:01", "2020-01-01", "all", "all"],
        )
    ) == [
        [],
        [(2, 2, 3, 3, 0)],
        [(3, 2, 3, 0, 0)],
        [(4, 4, 4, 1, 1)],
        [(5, 5, 4, 0, 0)],
    ]
    assert json.loads((tmp_path / "training_releases/runs/3.json").read_text())[
        "failed_checks"
    ] == {"not_empty": 1}


def test_leftovers_command_lists_only_superseded_and_orphaned_paths(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("riskloom.sources.upsert_table.SNAPSHOT_EVERY", 1)
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    versioned_table = VersionedTable(spark, f"{tmp_path}/released")
    for run_no in (1, 2):
        write_table(spark.range(run_no), f"{tmp_path}/job/table")
        versioned_table.publish(spark.range(run_no), run_no, has_rows)
        UpsertTable(spark, f"{tmp_path}/live/bars", "id BIGINT").upsert(
            spark.range(run_no)
        )
    for orphaned_dir in ("_draft-0", "released/_releases/3-0"):
        (tmp_path / orphaned_dir).mkdir()

    assert cli.main(["leftovers", "--output", str(tmp_path)]) == 0
    listed = [
        line.removeprefix(f"file:{tmp_path}/").split("-")[0]
        for line in capsys.readouterr().out.splitlines()
    ]
    superseded = [
        "job/_superseded/table",
        f"live/bars/{0:012d}",
        "released/_releases/1",
    ]
    assert listed == ["_draft", *superseded, "released/_releases/3"]


def test_bucketed_metrics_avoid_shuffle_after_catalog_reset(spark, small_dir, tmp_path):
    expected = price_tables.bucketed_stock_metrics(
        spark, small_dir, f"{tmp_path}/a b", buckets=5
    ).toArrow()
    assert len(list(tmp_path.glob("a b/stock_store/bars/*.parquet"))) == 5
    for table in spark.catalog.listTables(pattern="riskloom_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reloaded_df = price_tables.bucketed_stock_metrics(
        spark, "", store_dir=f"{tmp_path}/a b/stock_store"
    )
    assert (
        "Exchange" not in plan_of(reloaded_df)
        and plan_of(reloaded_df).count("Bucketed: true") == 2
    )
    assert_same_rows(reloaded_df, expected)
    assert "SelectedBucketsCount: 1 out of 5" in plan_of(
        reloaded_df.where("stock = 'FLAT'")
    )


def test_bucketed_table_can_be_overwritten_with_different_rows_or_bucket_count(
    spark, tmp_path
):
    with pytest.raises(MissingInputError):
        read_by_stock(spark, f"{tmp_path}/table")
    for n_stocks, n_buckets in ((9, 2), (7, 2), (20, 3)):
        df = spark.range(60).selectExpr(f"string(id % {n_stocks}) AS stock")
        assert (
            write_by_stock(df, f"{tmp_path}/table", buckets=n_buckets)
            .distinct()
            .count()
            == n_stocks
        )
