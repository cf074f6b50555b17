"""Exact order statistics for arbitrarily large columns, without sorting or collecting the values.

Spark's ``percentile`` moves all values of a group into one task. Here each pass only builds a
histogram, which identifies the bucket containing a target rank; the next pass subdivides that
bucket. Each pass is partially aggregated before the shuffle and returns a bounded number of
buckets. Millions of rows take two passes, and a trillion about four.
"""

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.frames import aggregate, create_local_df, with_columns
from riskloom.functions.numbers import magnitude_bucket
from riskloom.functions.sql import array_of, quoted

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

FIRST_PASS_BITS = 8
MAX_PARTS = 2**14
BUCKETS_PER_PASS = 2**20
# Safe for small buckets: at any resolution, the row count bounds the number of non-empty sub-buckets.
MAX_BUCKET_RESOLUTION = 2**50

_FIRST_BUCKET = f"IF(isnan(value), NULL, {magnitude_bucket('value', FIRST_PASS_BITS)})"
_BUCKET_AGGREGATES = ("count(*) AS n", "min(value) AS low", "max(value) AS high")


@dataclass(frozen=True)
class _ValueRange:
    """A range of ``n`` values in a group, from ``low`` to ``high``. The smallest has rank ``first_rank``."""

    group_no: int
    low: float
    high: float
    n: int
    first_rank: int


class Distributions:
    """Distributions of a numeric value for a small, known list of groups. Nulls and NaNs count as missing.

    The constructor runs the first pass. Later passes rescan the input, so materialize it if it is expensive.
    """

    def __init__(self, indexed_df: DataFrame, groups: Sequence[Hashable]):
        """``indexed_df`` must have a ``value`` column and a ``group_no`` column that indexes into ``groups``."""
        self._numbered = indexed_df
        self._groups = list(groups)
        bucket_expr = f"{_FIRST_BUCKET} AS bucket"
        histogram = aggregate(
            indexed_df,
            ["group_no", bucket_expr],
            *_BUCKET_AGGREGATES,
            "avg(value) AS centre",
            "var_pop(value) AS variance",
        ).toArrow()
        null_buckets = histogram.filter(histogram["bucket"].is_null())
        self._missing = dict(
            zip(null_buckets["group_no"].to_pylist(), null_buckets["n"].to_pylist())
        )
        buckets = (
            histogram.filter(histogram["bucket"].is_valid())
            .to_pandas()
            .sort_values("low")
        )
        self._buckets = {
            group: buckets[buckets.group_no == i] for i, group in enumerate(groups)
        }

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> "Distributions":
        """Build one distribution per column."""
        casts = ", ".join(f"double({quoted(name)})" for name in columns)
        return cls(
            df.selectExpr(f"posexplode(array({casts})) AS (group_no, value)"), columns
        )

    @classmethod
    def by_group(
        cls, df: DataFrame, group_expr: str, groups: Sequence[str], value: str
    ) -> "Distributions":
        """Build one distribution of ``value`` for each of ``groups``, the possible values of ``group_expr``."""
        group_no = f"int(array_position({array_of(groups)}, {group_expr})) - 1"
        return cls(
            df.selectExpr(f"coalesce({group_no}, -1) AS group_no", f"{value} AS value"),
            groups,
        )

    def buckets(self, group: Hashable) -> pd.DataFrame:
        """Return the group's non-empty buckets in ascending order, each with ``n``, ``low`` and ``high``."""
        return self._buckets[group]

    def size(self, group: Hashable) -> int:
        """Return the number of non-missing values in the group."""
        return int(self._buckets[group].n.sum())

    def missing(self, group: Hashable) -> int:
        """Return the number of missing values in the group."""
        return self._missing.get(self._groups.index(group), 0)

    def mean(self, group: Hashable) -> float | None:
        """Return the group's mean, or None if it has no values."""
        buckets = self._buckets[group]
        return (
            float(np.average(buckets.centre, weights=buckets.n))
            if len(buckets)
            else None
        )

    def std(self, group: Hashable) -> float | None:
        """Return the group's sample standard deviation, or None if it has fewer than two values."""
        buckets = self._buckets[group]
        size = self.size(group)
        if size < 2:
            return None
        if buckets.low.iloc[0] == buckets.high.iloc[-1]:
            return 0.0
        squared_deviations = buckets.n * (
            buckets.variance + (buckets.centre - self.mean(group)) ** 2
        )
        return math.sqrt(squared_deviations.sum() / (size - 1))

    def quantiles(
        self, probabilities: Sequence[Fraction | int]
    ) -> dict[Hashable, list[float | None]]:
        """Return each group's quantiles, linearly interpolated at position ``(n - 1) * probability``."""
        group_positions = {
            group: [
                (self.size(group) - 1) * probability for probability in probabilities
            ]
            for group in self._groups
            if self.size(group)
        }
        values = self.at_ranks(
            {
                group: [
                    round_fn(pos)
                    for pos in positions
                    for round_fn in (math.floor, math.ceil)
                ]
                for group, positions in group_positions.items()
            }
        )

        def interpolate(group: Hashable, pos: Fraction) -> float:
            lower = values[group, math.floor(pos)]
            upper = values[group, math.ceil(pos)]
            return lower if lower == upper else lower + (upper - lower) * float(pos % 1)

        results = {
            group: [interpolate(group, pos) for pos in positions]
            for group, positions in group_positions.items()
        }
        return {
            group: results.get(group, [None] * len(probabilities))
            for group in self._groups
        }

    def at_ranks(
        self, ranks: Mapping[Hashable, Iterable[int]]
    ) -> dict[tuple[Hashable, int], float]:
        """Return the values at each group's given 0-based ranks, keyed by (group, rank)."""
        resolved = {}
        searches = [
            (
                self._groups.index(group),
                _get_bucket_stats(self._buckets[group]),
                0,
                target_ranks,
            )
            for group, target_ranks in ranks.items()
        ]
        while True:
            unresolved: dict[_ValueRange, set[int]] = {}
            for group_no, buckets, first_rank, target_ranks in searches:
                for rank in set(target_ranks):
                    value_range = _find_range_for_rank(
                        rank, buckets, group_no, first_rank
                    )
                    if (
                        value_range.low == value_range.high
                        or rank == value_range.first_rank
                    ):
                        resolved[self._groups[group_no], rank] = value_range.low
                    elif rank == value_range.first_rank + value_range.n - 1:
                        resolved[self._groups[group_no], rank] = value_range.high
                    else:
                        unresolved.setdefault(value_range, set()).add(rank)
            if not unresolved:
                return resolved
            sub_buckets = self._divide(list(unresolved))
            indices_by_range = sub_buckets.groupby("span_no").indices
            bucket_stats = _get_bucket_stats(sub_buckets)
            searches = [
                (
                    value_range.group_no,
                    [stat[indices_by_range[i]] for stat in bucket_stats],
                    value_range.first_rank,
                    target_ranks,
                )
                for i, (value_range, target_ranks) in enumerate(unresolved.items())
            ]

    def _divide(self, ranges: list[_ValueRange]) -> pd.DataFrame:
        """Count the rows in equal-width sub-buckets of each range. There is at most one range per target rank."""
        value_type = self._numbered.schema["value"].dataType.simpleString()
        n_sub_buckets = min(MAX_PARTS, max(BUCKETS_PER_PASS // len(ranges), 2))
        bounds = create_local_df(
            self._numbered.sparkSession,
            [
                (
                    i,
                    value_range.group_no,
                    value_range.low,
                    value_range.high,
                    (
                        n_sub_buckets
                        if value_range.n > n_sub_buckets
                        else MAX_BUCKET_RESOLUTION
                    ),
                )
                for i, value_range in enumerate(ranges)
            ],
            f"span_no INT, group_no INT, start {value_type}, stop {value_type}, parts BIGINT",
        )
        # Each range lies within one first-pass bucket, so using the bucket as a join key limits the fan-out.
        values = with_columns(self._numbered, bucket=_FIRST_BUCKET)
        bounds = with_columns(bounds, bucket=magnitude_bucket("start", FIRST_PASS_BITS))
        in_range = values.join(broadcast(bounds), ["group_no", "bucket"]).where(
            "value >= start AND value <= stop"
        )
        keys = ["span_no", "floor((value - start) / (stop - start) * parts) AS part"]
        return (
            aggregate(in_range, keys, *_BUCKET_AGGREGATES)
            .toArrow()
            .to_pandas()
            .sort_values("low")
        )


def _get_bucket_stats(buckets: pd.DataFrame) -> list[np.ndarray]:
    return [buckets[name].to_numpy() for name in ("low", "high", "n")]


def _find_range_for_rank(
    rank: int, buckets: list[np.ndarray], group_no: int, first_rank: int
) -> _ValueRange:
    end_ranks = first_rank + buckets[-1].cumsum()
    index = np.searchsorted(end_ranks, rank, side="right")
    low, high, n = (column[index].item() for column in buckets)
    return _ValueRange(group_no, low, high, n, int(end_ranks[index]) - n)
