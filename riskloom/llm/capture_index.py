"""Build a web archive index of all captures, ordered by URL key and time, using an external merge sort.

Each task that reads archives sorts its captures into a run. The runs are range-partitioned, and each
partition merges its slice of every run with a loser tree (Knuth, volume 3, 5.4.1).
Partitioning uses the full sort key, so the captures of a heavily crawled URL can span many partitions.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    trim,
    when,
)
from pyspark.sql.types import StructType

from riskloom.frames import aggregate, with_columns
from riskloom.llm.arrays import changes
from riskloom.llm.texts import columns_except
from riskloom.operators.quality import require_columns
from riskloom.runtime import broadcast_if_small, materialize

CAPTURES_PER_RANGE = 100_000

_DERIVED_COLUMNS = (
    "url_key",
    "position",
    "capture_no",
    "changed",
    "sort_key",
    "key_range",
)
_URL_PARTS_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)\.?(:\d+)?(?=[/?#]|\z)([^?#]*)\??([^#]*)"
)


def build_capture_histories(
    captures_df: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Number the captures from ``read_archives`` in order of ``url_key`` and fetch time.

    Adds ``position`` (global row number) and ``capture_no`` (row number per URL key), both 1-based, and
    ``changed``, which is true for a URL's first capture and whenever the payload differs from the previous one.
    Ties are broken by archive and offset. A null URL gets an empty key, and other nulls sort first.
    All rows are preserved, including duplicates. The ``payload`` column is dropped, and existing columns
    with the same names as the added ones are overwritten. Empty input returns an empty DataFrame.
    """
    require_columns(
        captures_df,
        ["url", "fetched_at", "archive", "offset", "payload_digest"],
        "the captures",
    )
    passthrough_cols = columns_except(captures_df, "payload", *_DERIVED_COLUMNS)
    sort_key = (
        f"struct(url_key, coalesce(unix_micros(fetched_at), {-(2**63) + 1}) AS time, "
        "coalesce(archive, '') AS archive, coalesce(offset, -1) AS offset)"
    )
    keyed_df = with_columns(
        captures_df.select(*passthrough_cols, url_key(col("url")).alias("url_key")),
        sort_key=sort_key,
    )
    runs_df = materialize(keyed_df.sortWithinPartitions("sort_key"))
    n_ranges = max(
        math.ceil(runs_df.count() / captures_per_range),
        runs_df.sparkSession.sparkContext.defaultParallelism,
    )
    added_fields = StructType.fromDDL(
        "position BIGINT, capture_no BIGINT, changed BOOLEAN"
    )
    schema = StructType([*keyed_df.drop("sort_key").schema, *added_fields])
    ranges_df = runs_df.repartitionByRange(n_ranges, "sort_key").mapInArrow(
        _merge_range, schema
    )
    merged_df = materialize(with_columns(ranges_df, key_range="spark_partition_id()"))

    # Aggregate to one row per partition to get the offsets and last capture from the preceding partitions.
    summary_df = aggregate(
        merged_df,
        ["key_range"],
        "count(*) AS n",
        "max_by(struct(url_key, capture_no, payload_digest), position) AS tail",
    )
    cumulative_df = with_columns(
        summary_df,
        history="sum(tail.capture_no) OVER (PARTITION BY tail.url_key ORDER BY key_range)",
    )
    offsets_df = cumulative_df.selectExpr(
        "key_range",
        "sum(n) OVER (ORDER BY key_range) - n AS captures",
        "lag(struct(tail.url_key, tail.payload_digest, history)) OVER (ORDER BY key_range) AS tail",
    )
    joined_df = merged_df.alias("own").join(
        broadcast_if_small(offsets_df).alias("earlier"), "key_range"
    )
    is_same_url = "own.url_key <=> earlier.tail.url_key"
    digest_changed = "NOT own.payload_digest <=> earlier.tail.payload_digest"
    return joined_df.selectExpr(
        "own.position + earlier.captures AS position",
        "own.url_key",
        f"own.capture_no + IF({is_same_url}, earlier.tail.history, 0) AS capture_no",
        f"IF({is_same_url} AND own.position = 1, {digest_changed}, own.changed) AS changed",
        *(f"own.{name}" for name in passthrough_cols),
    )


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL: ``https://www.Example.org:443/a/?y=2&x=1#top`` is ``org,example)/a?x=1&y=2``."""
    host, port, path, query = (
        regexp_extract(lower(trim(url)), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    sorted_query = array_join(array_sort(split(query, "&")), "&")
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")/"),
        regexp_replace(path, r"^/|/\z", ""),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )
    return coalesce(key, lit(""))


def loser_tree_merge(keys: Sequence, runs: Sequence[tuple[int, int]]) -> Iterator[int]:
    """Merge sorted runs, given as (start, stop) bounds, and yield indices in key order. Ties go to the lower index.

    Each internal node stores the run that lost the comparison at that node. After the winning run advances,
    only the comparisons on its path to the root are repeated.
    """
    heads = [start for start, _ in runs]
    n_runs = len(runs)

    def precedes(run_a: int, run_b: int) -> bool:
        if heads[run_a] == runs[run_a][1] or heads[run_b] == runs[run_b][1]:
            return heads[run_a] < runs[run_a][1]
        return (keys[heads[run_a]], heads[run_a]) < (keys[heads[run_b]], heads[run_b])

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in reversed(range(1, n_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if runs else None
    for _ in range(sum(stop - start for start, stop in runs)):
        yield heads[winner]
        heads[winner] += 1
        node = n_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge and number a partition. The shuffle preserves order within runs, so a decreasing key starts a new run."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    keys = list(zip(*(column.to_pylist() for column in table["sort_key"].flatten())))
    run_starts = [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
    merged = table.drop_columns("sort_key").take(
        list(loser_tree_merge(keys, list(pairwise([0, *run_starts, len(keys)]))))
    )
    positions = np.arange(1, len(merged) + 1)
    is_new_url = changes(merged["url_key"].to_numpy())
    merged = merged.append_column("position", [positions])
    merged = merged.append_column(
        "capture_no", [positions - np.maximum.accumulate(positions * is_new_url) + 1]
    )
    yield from merged.append_column(
        "changed", [is_new_url | changes(merged["payload_digest"].to_numpy())]
    ).to_batches()
