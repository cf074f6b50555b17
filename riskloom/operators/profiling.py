"""Column profiling: summary statistics, distinct and missing counts, value counts and crosstabs."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate, create_local_df, melt, with_columns
from riskloom.functions.sql import array_of, literal, is_in, quoted, struct_of
from riskloom.operators.quality import is_missing_expr, get_text_columns
from riskloom.operators.quantiles import QUARTILES, Distributions
from riskloom.runtime import materialize_as_table

# A string column is categorical if its ratio of distinct values to rows is at most this threshold.
MAX_CATEGORY_DISTINCT_RATIO = 0.5

# Sketch sizes: quantile rank error is at most 1/5000 of the rows; distinct-count error is about 0.8%.
QUANTILE_ACCURACY = 5000
DISTINCT_SKETCH_BITS = 14

CROSSTAB_STRIPES = 64


def aggregate_summary_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]], *group_cols: str
) -> DataFrame:
    """Compute one row per mapping of named aggregates, in a single pass.

    Rows are computed per group or, without ``group_cols``, over the whole table even if it is empty.
    """
    summaries = aggregate(
        df, group_cols, f"array({', '.join(map(struct_of, row_exprs))}) AS summaries"
    )
    return summaries.selectExpr(*group_cols, "inline_outer(summaries)")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact counts, mean, sample standard deviation, min, max and quartiles for each numeric column."""
    return build_statistics_table(
        df.sparkSession, Distributions.of_columns(df, columns), columns
    )


def describe_small_groups(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return exact statistics per group and column. Each group must fit in one task, e.g. a stock's daily bars."""

    def summary_exprs(name: str) -> dict[str, str]:
        value_expr = f"double({quoted(name)})"
        percentiles = (
            f"percentile({value_expr}, {array_of(map(float, (0, *QUARTILES, 1)))})"
        )
        return {
            "column_name": literal(name),
            "n_values": f"count({value_expr})",
            "mean_value": f"avg({value_expr})",
            "std_value": f"stddev_samp({value_expr})",
            **{
                stat: f"{percentiles}[{i}]"
                for i, stat in enumerate(
                    ("min_value", "q25", "q50", "q75", "max_value")
                )
            },
        }

    return aggregate_summary_rows(
        df.repartition(group_col), map(summary_exprs, columns), group_col
    )


def build_statistics_table(
    spark: SparkSession, distributions: Distributions, groups: Sequence[str]
) -> DataFrame:
    """Return one row of exact statistics per group, with the group name in ``column_name``."""
    quantiles = distributions.quantiles([0, *QUARTILES, 1])
    stat_fns = (
        distributions.size,
        distributions.missing,
        distributions.mean,
        distributions.std,
    )
    return create_local_df(
        spark,
        [
            (group, *(stat_fn(group) for stat_fn in stat_fns), *quantiles[group])
            for group in groups
        ],
        "column_name STRING, n_values BIGINT, n_missing BIGINT, mean_value DOUBLE, std_value DOUBLE, "
        "min_value DOUBLE, q25 DOUBLE, q50 DOUBLE, q75 DOUBLE, max_value DOUBLE",
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact count, min and max and its approximate quartiles, in a single pass."""

    def summary_exprs(name: str) -> dict[str, str]:
        value_expr = f"double({quoted(name)})"
        return {
            "column_name": literal(name),
            "n_values": f"count({value_expr})",
            "min_value": f"min({value_expr})",
            "max_value": f"max({value_expr})",
            "quartiles": f"percentile_approx({value_expr}, {array_of(map(float, QUARTILES))}, {QUANTILE_ACCURACY})",
        }

    quartiles = (
        f"quartiles[{i}] AS q{100 * fraction}" for i, fraction in enumerate(QUARTILES)
    )
    summaries = aggregate_summary_rows(df, map(summary_exprs, columns))
    return summaries.selectExpr(
        "column_name", "n_values", "min_value", *quartiles, "max_value"
    )


def profile_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's 1-based position, exact row, null and distinct counts, and whether it is categorical."""
    casts = ", ".join(f"string({quoted(name)})" for name in columns)
    frequencies = aggregate(
        df.selectExpr(f"posexplode(array({casts})) AS (i, value)"),
        ["i", "value"],
        "count(*) AS n",
    )
    column_counts = aggregate(
        frequencies,
        ["i"],
        "sum(n) AS n_rows",
        "sum(IF(value IS NULL, n, 0)) AS n_missing",
        "count(value) AS n_distinct",
    )
    profile = column_counts.selectExpr(
        f"{array_of(columns)}[i] AS column_name", "i + 1 AS column_no", "* EXCEPT (i)"
    )
    return with_columns(profile, is_category=_is_category_expr(df, "n_distinct"))


def approx_profile_distinct_values(df: DataFrame) -> DataFrame:
    """Return each column's row, non-missing and approximate distinct counts and a categorical flag, in one pass."""

    def summary_exprs(name: str) -> dict[str, str]:
        hash_expr = f"IF({is_missing_expr(df, name)}, NULL, xxhash64({quoted(name)}))"
        return {
            "column_name": literal(name),
            "n_rows": "count(*)",
            "n_values": f"count_if(NOT {is_missing_expr(df, name)})",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {DISTINCT_SKETCH_BITS}))",
        }

    return with_columns(
        aggregate_summary_rows(df, map(summary_exprs, df.columns)),
        is_category=_is_category_expr(df, "approx_distinct"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and the ``share`` of rows for each value in each column, including null."""
    counts = aggregate(melt(df, columns), ["column_name", "value"], "count(*) AS n")
    return counts.withColumn("share", counts["n"] / df.selectExpr("count(*)").scalar())


def cell_counts(df: DataFrame, columns: Sequence[str], against: str) -> DataFrame:
    """Return the non-empty cells of each column's crosstab with ``against``, in long format. Nulls are excluded."""
    pairs = melt(df, columns, against).where(
        f"value IS NOT NULL AND {against} IS NOT NULL"
    )
    return aggregate(pairs, ["column_name", "value", against], "count(*) AS n")


def crosstabs(df: DataFrame, columns: Sequence[str], against: str) -> DataFrame:
    """Return each column's crosstab with ``against`` in long format, including empty cells. Nulls are excluded.

    The output requires the full grid of cells. The join that builds it is salted by a hash of the value,
    so that even the grid of two high-cardinality columns is spread across many tasks.
    """
    cell_keys = ["column_name", "value", against]
    counts = materialize_as_table(cell_counts(df, columns, against))
    salt = f"pmod(hash(value), {CROSSTAB_STRIPES})"
    row_labels = with_columns(
        counts.selectExpr("column_name", "value").distinct(), stripe=salt
    )
    column_labels = with_columns(
        counts.selectExpr("column_name", against).distinct(),
        stripe=f"explode(sequence(0, {CROSSTAB_STRIPES - 1}))",
    )
    grid = row_labels.join(column_labels, ["column_name", "stripe"]).selectExpr(
        *cell_keys, "0L AS n"
    )
    return aggregate(grid.union(counts), cell_keys, "sum(n) AS n")


def _is_category_expr(df: DataFrame, distinct_count_col: str) -> str:
    return f"{is_in('column_name', get_text_columns(df))} AND {distinct_count_col} <= {MAX_CATEGORY_DISTINCT_RATIO} * n_rows"
