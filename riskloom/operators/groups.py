"""Window aggregates, running totals and lookup joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.frames import aggregate, with_columns
from riskloom.runtime import materialize, get_shuffle_partitions


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, **aggs: tuple[str, str]
) -> DataFrame:
    """Add ``func(expr) OVER (PARTITION BY key)`` for each named (func, expr), where func is sum, min or max.

    A plain window would shuffle all of a key's rows to one task. Instead, rows are salted by the
    expressions in ``salt_by``, and only one partial aggregate per salt is merged.
    """
    salted = _with_salt(df, salt_by)
    subtotals = aggregate(
        salted,
        [key, "_salt"],
        *(f"{func}({expr}) AS {name}" for name, (func, expr) in aggs.items()),
    )
    merge_exprs = (
        f"{func}({name}) OVER (PARTITION BY {key}) AS {name}"
        for name, (func, _) in aggs.items()
    )
    return _join_on_salted_key(
        salted, subtotals.selectExpr(key, "_salt", *merge_exprs), key
    ).drop("_salt")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a lookup table of any size whose ``key`` is unique, using null-safe equality.

    Rows are salted by the expressions in ``salt_by``, and each distinct key and salt pair is looked up once.
    """
    salted = _with_salt(df, salt_by)
    salted_keys = salted.select(key, "_salt").distinct()
    salted_lookup = salted_keys.join(
        lookup_df.withColumnRenamed(key, "_known"), F.expr(f"{key} <=> _known"), "left"
    )
    return _join_on_salted_key(salted, salted_lookup.drop("_known"), key).drop("_salt")


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
    within: str = "true",
) -> DataFrame:
    """Add ``sum(value_expr) OVER (PARTITION BY within ORDER BY order_by)`` as ``output_col``. Ties are not allowed.

    Rows are range-partitioned. Each partition computes a local running sum, offset by the total of earlier partitions.
    """
    partitioned = with_columns(df, _group=within).repartitionByRange(
        "_group", *order_by
    )
    salted = materialize(with_columns(partitioned, _salt="spark_partition_id()"))
    subtotals = aggregate(salted, ["_group", "_salt"], f"sum({value_expr}) AS _own")
    offsets = with_columns(
        subtotals, _shift="sum(_own) OVER (PARTITION BY _group ORDER BY _salt) - _own"
    )
    local_sum = f"sum({value_expr}) OVER (PARTITION BY _group, _salt ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    return _join_on_salted_key(salted, offsets, "_group").selectExpr(
        *df.columns, f"_shift + {local_sum} AS {output_col}"
    )


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return with_columns(
        df,
        _salt=f"int(pmod(xxhash64({salt_by}), {get_shuffle_partitions(df.sparkSession)}))",
    )


def _join_on_salted_key(
    salted: DataFrame, salted_lookup: DataFrame, key: str
) -> DataFrame:
    renamed = salted_lookup.withColumnsRenamed({key: "_key", "_salt": "_key_salt"})
    return salted.join(renamed, F.expr(f"{key} <=> _key AND _salt = _key_salt")).drop(
        "_key", "_key_salt"
    )
