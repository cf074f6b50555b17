"""Measures association between categorical columns using sparse contingency tables.

The dense table for two free-text columns grows quadratically with the row count, so it is never materialized.
An empty cell's expected count and its contribution to each statistic can be derived from the marginal totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns
from riskloom.operators.groups import with_group_totals
from riskloom.operators.profiling import cell_counts
from riskloom.operators.quality import require_columns
from riskloom.runtime import broadcast_if_small, materialize_as_table


def build_sparse_crosstabs(
    df: DataFrame, columns: Sequence[str], outcome_col: str
) -> DataFrame:
    """Cross-tabulate each column against ``outcome_col`` and return the non-empty cells (column_name, value, outcome).

    Each cell has its count ``n``, the marginal totals ``n_value``, ``n_outcome`` and ``n_table``, the ``expected``
    count under independence, and the adjusted ``residual``, which is approximately standard normal for independent
    columns. The residual is null if a row or column total equals the table total. Rows with a null value or outcome
    are excluded. The cells of a frequent value are spread across tasks to avoid skew.
    """
    require_columns(df, [*columns, outcome_col], "the table to tabulate")
    cells_df = materialize_as_table(
        cell_counts(df, columns, outcome_col).toDF(
            "column_name", "value", "outcome", "n"
        )
    )
    totals_df = broadcast_if_small(
        aggregate(cells_df, ["column_name"], "sum(n) AS n_table")
    )
    for axis, other_axis in (("value", "outcome"), ("outcome", "value")):
        keyed_df = with_columns(cells_df, line=f"struct(column_name, {axis})")
        cells_df = with_group_totals(
            keyed_df, "line", other_axis, **{f"n_{axis}": ("sum", "n")}
        ).drop("line")
    expected_df = with_columns(
        cells_df.join(totals_df, "column_name"),
        expected="n_value / n_table * n_outcome",
    )
    variance_expr = (
        "expected * ((n_table - n_value) / n_table) * ((n_table - n_outcome) / n_table)"
    )
    return with_columns(
        expected_df, residual=f"try_divide(n - expected, sqrt({variance_expr}))"
    )


def compute_association_statistics(cells_df: DataFrame) -> DataFrame:
    """Compute the shape and statistics of each table from ``build_sparse_crosstabs``, accounting for empty cells.

    ``chi_square`` is Pearson's statistic without continuity correction. ``cramers_v`` normalizes it to [0, 1] and is
    null if there is only one value or outcome. ``mutual_information`` is in bits. Columns with no cells are omitted.
    """
    # Observed and expected counts have the same total, so sum((n - e)^2 / e) equals sum(n * (n - e) / e).
    stats_df = aggregate(
        cells_df,
        ["column_name"],
        "sum(n) AS n_rows",
        "count(DISTINCT value) AS n_values",
        "count(DISTINCT outcome) AS n_outcomes",
        "count(*) AS n_filled_cells",
        "greatest(sum(n * (n - expected) / expected), 0) AS chi_square",
        "greatest(sum(n / n_table * log2(n / expected)), 0) AS mutual_information",
    )
    return with_columns(
        stats_df,
        degrees_of_freedom="(n_values - 1) * (n_outcomes - 1)",
        cramers_v="sqrt(try_divide(chi_square / n_rows, least(n_values, n_outcomes) - 1))",
    )
