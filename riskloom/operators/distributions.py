"""Distribution statistics for histograms, box plots and density curves."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.frames import (
    aggregate,
    collect_at_most,
    create_local_df,
    no_rows,
    with_columns,
)
from riskloom.functions.sql import literal

MAX_LARGE_GROUPS = 10_000
FENCE_FACTOR = 1.5
MIN_DENSITY = 1e-12


def compute_large_group_histogram(
    df: DataFrame, group_col: str, value_col: str, n_bins: int
) -> DataFrame:
    """Compute equal-width bins between each group's min and max, for a few string-keyed groups of any size.

    The input rows are scanned twice but never shuffled. Returns the group column, bin_no, bin_low, bin_high and n.
    """
    non_null = df.where(f"{value_col} IS NOT NULL")
    min_max = aggregate(non_null, [group_col], f"min({value_col})", f"max({value_col})")
    bounds = create_local_df(
        df.sparkSession,
        collect_at_most(min_max, MAX_LARGE_GROUPS, "the list of groups"),
        f"{group_col} STRING, low DOUBLE, high DOUBLE",
    )
    return _count_bins(
        non_null.join(broadcast(bounds), group_col), group_col, value_col, n_bins
    )


def compute_small_group_histogram(
    df: DataFrame, group_col: str, value_col: str, n_bins: int
) -> DataFrame:
    """Compute equal-width bins for any number of groups that each fit in one task, such as a stock's daily rows."""
    over = f"OVER (PARTITION BY {group_col})"
    with_bounds = with_columns(
        df.where(f"{value_col} IS NOT NULL"),
        low=f"min({value_col}) {over}",
        high=f"max({value_col}) {over}",
    )
    return _count_bins(with_bounds, group_col, value_col, n_bins)


def compute_box_statistics(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the row count, quartiles, whiskers and outlier count per group. Each group must fit in one task."""
    return aggregate(
        _with_fences(df, group_col, value_col),
        [group_col],
        "count(*) AS n",
        *(f"min({quartile}) AS {quartile}" for quartile in ("q25", "q50", "q75")),
        f"min(least(q25, IF({value_col} >= low_fence, {value_col}, NULL))) AS whisker_low",
        f"max(greatest(q75, IF({value_col} <= high_fence, {value_col}, NULL))) AS whisker_high",
        f"count_if({value_col} < low_fence OR {value_col} > high_fence) AS n_outliers",
    )


def find_outliers(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the rows outside their group's Tukey fences, with the ``side`` and the ``fence`` crossed."""
    outliers = _with_fences(df, group_col, value_col).where(
        f"{value_col} < low_fence OR {value_col} > high_fence"
    )
    return outliers.selectExpr(
        *df.columns,
        f"IF({value_col} < low_fence, 'low', 'high') AS side",
        f"IF({value_col} < low_fence, low_fence, high_fence) AS fence",
    )


def estimate_kernel_density(df: DataFrame, value_col: str, n_points: int) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth, at evenly spaced points from min to max.

    Equal values share one weighted kernel. The result is empty if there are fewer than two distinct values.
    """
    non_null = df.where(f"{value_col} IS NOT NULL")
    n, stddev, low, high = non_null.selectExpr(
        *(f"{func}({value_col})" for func in ("count", "stddev", "min", "max"))
    ).first()
    if low == high or not stddev:
        return no_rows(
            df.sparkSession, f"point_no INT, {value_col} DOUBLE, density DOUBLE"
        )
    bandwidth = stddev * n**-0.2
    last_idx = n_points - 1
    position_expr = f"IF(point_no = {last_idx}, {literal(high)}, {literal(low)} + point_no * {literal((high - low) / last_idx)})"
    kernels = aggregate(non_null, [f"{value_col} AS centre"], "count(*) AS n")
    kernel_points = with_columns(kernels, point_no=f"explode(sequence(0, {last_idx}))")
    kernel_expr = (
        f"n * exp(-0.5D * pow(({position_expr} - centre) / {literal(bandwidth)}, 2))"
    )
    normalizer = n * bandwidth * math.sqrt(math.tau)
    return aggregate(
        kernel_points,
        ["point_no"],
        f"sum({kernel_expr}) / {literal(normalizer)} AS height",
    ).selectExpr(
        "point_no",
        f"{position_expr} AS {value_col}",
        f"IF(height < {literal(MIN_DENSITY)}, 0D, height) AS density",
    )


def _count_bins(
    df: DataFrame, group_col: str, value_col: str, n_bins: int
) -> DataFrame:
    """Count rows per bin. The last bin includes the max; a constant group gets a range of width 1 around its value."""
    bin_expr = f"IF(low = high, {n_bins // 2}, int(least({n_bins - 1}, floor({n_bins} * ({value_col} - low) / (high - low)))))"
    bound_aggs = ("min(low) AS low", "max(high) AS high")
    counts = aggregate(
        df, [group_col, f"{bin_expr} AS bin_no"], *bound_aggs, "count(*) AS n"
    )
    groups = aggregate(
        counts,
        [group_col],
        *bound_aggs,
        "map_from_entries(collect_list(struct(bin_no, n))) AS counts",
    )
    all_bins = groups.selectExpr(
        group_col,
        "IF(low = high, low - 0.5D, low) AS start",
        "IF(low = high, high + 0.5D, high) AS stop",
        f"posexplode(transform(sequence(0, {n_bins - 1}), i -> coalesce(counts[i], 0))) AS (bin_no, n)",
    )
    return all_bins.selectExpr(
        group_col,
        "bin_no",
        f"start + bin_no * (stop - start) / {n_bins} AS bin_low",
        f"start + (bin_no + 1) * (stop - start) / {n_bins} AS bin_high",
        "n",
    )


def _with_fences(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    quartiles_expr = f"percentile({value_col}, array(0.25D, 0.5D, 0.75D)) OVER (PARTITION BY {group_col})"
    with_quartiles = with_columns(
        df.where(f"{value_col} IS NOT NULL"), quartiles=quartiles_expr
    )
    scaled_iqr = f"{literal(FENCE_FACTOR)} * (quartiles[2] - quartiles[0])"
    return with_columns(
        with_quartiles,
        q25="quartiles[0]",
        q50="quartiles[1]",
        q75="quartiles[2]",
        low_fence=f"quartiles[0] - {scaled_iqr}",
        high_fence=f"quartiles[2] + {scaled_iqr}",
    )
