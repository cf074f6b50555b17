"""Hash-partition documents into shards of a few megabytes for operators that make multiple passes over the text.

Each shard pre-aggregates content shared by its documents before any further shuffle, so a passage found in
a third of all documents costs only one row per shard. All passes read the same shuffle of the texts,
and shard assignment is a deterministic function of document content, so failed tasks can be retried safely.
"""

import math
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.texts import columns_except
from riskloom.operators.quality import require_columns
from riskloom.runtime import get_shuffle_partitions

SHARD_BYTES = 4 * 2**20
ROW_OVERHEAD_BYTES = 64

Columns = Mapping[str, object]


class ShardedCorpus:
    """A corpus whose ``rows`` have ``shard``, ``doc_id``, ``text`` and ``rest`` (a struct of all non-text columns).

    Each pass receives a shard's rows sorted by ``doc_id`` (nulls last), then by text.
    """

    def __init__(self, docs: DataFrame):
        require_columns(docs, ["doc_id", "text"], "the documents")
        passthrough_struct = struct(*columns_except(docs, "text")).alias("rest")
        rows = docs.select(
            expr("bigint(doc_id) AS doc_id"),
            expr("string(text) AS text"),
            passthrough_struct,
        )
        total_bytes = rows.selectExpr(
            f"coalesce(sum(octet_length(text)), 0) + {ROW_OVERHEAD_BYTES} * count(*)"
        ).first()[0]
        self.count = max(
            math.ceil(total_bytes / SHARD_BYTES),
            get_shuffle_partitions(docs.sparkSession),
        )
        self.rows = rows.selectExpr(
            f"int(pmod(xxhash64(doc_id, text), {self.count})) AS shard", "*"
        )

    def scan(self, func: Callable[[pa.Table], Columns], columns: str) -> DataFrame:
        """Apply ``func`` to each shard's rows and return a ``shard`` column followed by the output ``columns``."""
        schema = _schema_with_shard(columns)

        def scan_shard(rows: pa.Table) -> pa.Table:
            return _build_result_table(rows, func(_sort_rows(rows)), schema)

        return self.rows.groupBy("shard").applyInArrow(scan_shard, schema)

    def scan_with(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        columns: str | StructType,
    ):
        """Like ``scan``, but cogroup on ``shard`` so that ``func`` also receives the matching ``side_input`` rows."""
        schema = _schema_with_shard(columns)

        def scan_shard(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            return _build_result_table(rows, func(_sort_rows(rows), side_rows), schema)

        return (
            self.rows.groupBy("shard")
            .cogroup(side_input.groupBy("shard"))
            .applyInArrow(scan_shard, schema)
        )

    def rewrite(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        columns: str,
    ) -> DataFrame:
        """Return the documents with ``columns`` replacing the text and any existing columns of the same name."""
        new_fields = StructType.fromDDL(columns)
        schema = StructType([self.rows.schema["rest"], *new_fields])
        rewritten = self.scan_with(
            side_input,
            lambda rows, side_rows: {"rest": rows["rest"], **func(rows, side_rows)},
            schema,
        )
        passthrough_cols = columns_except(self.rows.select("rest.*"), *new_fields.names)
        return rewritten.select(
            *(f"rest.{name}" for name in passthrough_cols), *new_fields.names
        )


def _schema_with_shard(columns: str | StructType) -> StructType:
    fields = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    return StructType([*StructType.fromDDL("shard INT"), *fields]).toNullable()


def _sort_rows(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _build_result_table(
    rows: pa.Table, columns: Columns, schema: StructType
) -> pa.Table:
    table = pa.table(dict(columns))
    table = table.append_column("shard", pa.repeat(rows["shard"][0], len(table)))
    return table.select(schema.names).cast(to_arrow_schema(schema))
