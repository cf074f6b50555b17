"""Scalability tests for forest training.

Shuffle and storage volume must not grow with rows times trees, and limiting it must not change the fitted trees.
"""

import numpy as np
import pytest

from riskloom.forest import blocks
from riskloom.runtime import (
    SHUFFLE_CLEANUP_SETTING,
    eager_shuffle_cleanup,
    running_table,
)
from riskloom.sources import storage


@pytest.fixture(scope="module")
def many_rows(spark):
    """Return a DataFrame whose training blocks total 10 MB."""
    return spark.range(10**6).selectExpr(
        "id", "id % 7 AS x", "IF(id % 7 < 3, 'a', 'b') AS label"
    )


def with_batch_size_limit(max_bytes, unpack=blocks.unpack):
    def check_batch_size(batch):
        assert batch.get_total_buffer_size() <= max_bytes
        return batch

    return lambda batches, layout: unpack(map(check_batch_size, batches), layout)


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    first_context = eager_shuffle_cleanup(spark)
    second_context = eager_shuffle_cleanup(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value


def test_running_table_retains_only_latest_version(spark):
    with running_table(spark) as store:
        first_df = store(spark.range(3))
        second_df = store(first_df.selectExpr("id + 1 AS id"))
        assert not storage.exists(spark, first_df.inputFiles()[0])
        assert sorted(second_df.collect()) == [(1,), (2,), (3,)]
    assert not storage.exists(spark, second_df.inputFiles()[0])
