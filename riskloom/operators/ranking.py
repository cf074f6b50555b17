"""Row numbering within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from riskloom.frames import aggregate, with_columns
from riskloom.runtime import materialize


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add ``row_number() OVER (PARTITION BY group ORDER BY order)`` as the bigint column ``name``.

    A window would sort each group in one task. Here the rows are sorted across all partitions,
    numbered where they lie, and moved up by the group's rows in earlier partitions. ``order``
    must break all ties.
    """
    sorted_df = df.orderBy(group_col, *order_by)
    indexed = materialize(
        with_columns(
            sorted_df,
            _part="spark_partition_id()",
            _place="monotonically_increasing_id()",
        )
    )
    partition_counts = aggregate(
        indexed,
        [f"{group_col} AS _group", "_part AS _run"],
        "count(*) AS n",
        "min(_place) AS first_place",
    )
    offsets = partition_counts.selectExpr(
        "_group",
        "_run",
        "sum(n) OVER (PARTITION BY _group ORDER BY _run) - n - first_place + 1 AS _shift",
    )
    joined = indexed.join(
        offsets,
        indexed[group_col].eqNullSafe(offsets["_group"])
        & (indexed["_part"] == offsets["_run"]),
    )
    return joined.selectExpr(*df.columns, f"_place + _shift AS {output_col}")
