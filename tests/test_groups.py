"""Tests for salted aggregates, lookup joins and running totals against plain SQL, and for scratch storage cleanup."""

from pathlib import Path

import pytest

from riskloom.operators.groups import (
    salted_lookup_join,
    with_group_totals,
    with_running_total,
)
from riskloom.runtime import materialize, scratch_tables
from riskloom.sources import storage
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(900).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 40 END AS key"
    )


def test_group_totals_match_window_aggregates(skewed):
    actual_df = with_group_totals(
        skewed, "key", "id", total=("sum", "id"), least=("min", "id")
    )
    expected_df = skewed.selectExpr(
        "*",
        "sum(id) OVER (PARTITION BY key) total",
        "min(id) OVER (PARTITION BY key) least",
    )
    assert_same_rows(actual_df, expected_df)


def test_salted_lookup_join_keeps_unmatched_rows_and_is_null_safe(spark, skewed):
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (None, "none"), (77, "unused")], "key BIGINT, name STRING"
    )
    expected_df = skewed.selectExpr(
        "*", "CASE WHEN key = 0 THEN 'hot' WHEN key IS NULL THEN 'none' END AS name"
    )
    assert_same_rows(salted_lookup_join(skewed, lookup_df, "key", "id"), expected_df)


def test_running_totals_accumulate_across_range_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual_df = with_running_total(skewed, ["id"], "id % 5", "total", within="key")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(
        actual_df,
        skewed.selectExpr(
            "*", "sum(id % 5) OVER (PARTITION BY key ORDER BY id) AS total"
        ),
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as store:
        scratch_df = store(spark.range(5))
        files = [Path(uri.removeprefix("file:")) for uri in scratch_df.inputFiles()]
        result_df = materialize(scratch_df)
        assert all(file.exists() for file in files)
    assert result_df.count() == 5 and not any(file.exists() for file in files)


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("years of work")
    with storage.temporary_folder(spark, str(tmp_path)) as temp_dir:
        storage.write_note(spark, f"{temp_dir}/draft", "")
    assert [path.name for path in tmp_path.iterdir()] == ["thesis.txt"]
