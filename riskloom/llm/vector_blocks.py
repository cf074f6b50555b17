"""Labelled integer vectors stored as Parquet blocks in Hilbert order, each with a zone map.

The Hilbert curve preserves locality, so each block has a small bounding box. The zone map records that
box as the minimum and maximum of every dimension and of the label. Zone maps are stored in separate
columns, so they can be read without the vectors. Consecutive blocks form a segment, sized to fit one
task. The segments in one range of the curve form a part, stored in its own partition directory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.frames import aggregate
from riskloom.llm.arrays import changes
from riskloom.llm.hilbert import HilbertCurve
from riskloom.llm.products import to_padded_matrix
from riskloom.operators.quality import require_columns
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_layer

BLOCK_ROWS = 256
SEGMENT_CELLS = 2**21
MAX_PARTITION_CELLS = 2**25

# The curve covers the first CURVE_DIMENSIONS dimensions, within CURVE_DEVIATIONS standard deviations of each mean.
CURVE_DIMENSIONS = 64
CURVE_DEVIATIONS = 3

ZONE_MAP_COLUMNS = (
    "part",
    "segment",
    "block_no",
    "width",
    "lows",
    "highs",
    "least_label",
    "most_label",
)
_SORT_COLUMNS = ("width", "place", "vec_id")
_BLOCKS_SCHEMA = (
    "part INT, segment INT, block_no INT, width INT, lows ARRAY<BIGINT>, highs ARRAY<BIGINT>, least_label BIGINT, "
    "most_label BIGINT, vec_ids ARRAY<BIGINT>, labels ARRAY<BIGINT>, cell_type STRING, cells BINARY"
)


@dataclass(frozen=True)
class VectorBlocks:
    """Persisted vector table with one row per block."""

    table: DataFrame

    @classmethod
    def build(
        cls, vectors_df: DataFrame, path: str, block_rows: int = BLOCK_ROWS
    ) -> "VectorBlocks":
        """Write all valid (vec_id, label, vector) rows to ``path``, overwriting blocks from a previous run.

        Vectors of different lengths never share a block, so a long vector does not force padding on others.
        The range partitioning key includes the id, so a heavily duplicated vector is spread across tasks.
        """
        parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
        partitioned_df = partition_by_space_filling_curve(
            filter_valid_vectors(vectors_df, "the candidates"),
            MAX_PARTITION_CELLS,
            "width",
            parallelism,
        )
        schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))
        blocks_df = partitioned_df.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
            lambda batches: _split_into_blocks(batches, block_rows, schema),
            _BLOCKS_SCHEMA,
        )
        return cls(write_table(blocks_df, path, "part"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorBlocks":
        """Load the blocks written by a previous run."""
        return cls(read_layer(spark, path, _BLOCKS_SCHEMA))

    def zone_maps(self) -> DataFrame:
        """Return the ``ZONE_MAP_COLUMNS`` of every block."""
        return self.table.select(*ZONE_MAP_COLUMNS)

    def read(self, wanted: DataFrame) -> DataFrame:
        """Join the rows of ``wanted`` to the blocks they reference. Partition pruning skips unreferenced parts."""
        parts = [part for (part,) in wanted.select("part").distinct().collect()]
        return self.table.where(col("part").isin(parts)).join(
            wanted, ["part", "segment", "block_no"]
        )


def filter_valid_vectors(vectors_df: DataFrame, description: str) -> DataFrame:
    """Return ``vec_id``, ``label``, ``vector`` and its ``width``, dropping rows with a null field or vector element."""
    require_columns(vectors_df, ["vec_id", "label", "vector"], description)
    # Wrapping the vector in a generator stops Catalyst from re-evaluating it in the filter.
    vector_expr = "explode(array(CAST(vector AS ARRAY<BIGINT>))) AS vector"
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "bigint(label) AS label", vector_expr
    )
    valid_df = typed_df.where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_df.withColumn("width", size("vector"))


def unpack_block(
    blocks: pa.Table, place: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, labels and vectors of the block at row index ``place``."""
    ids, labels = (
        blocks[name][place].values.to_numpy() for name in ("vec_ids", "labels")
    )
    cells = np.frombuffer(
        blocks["cells"][place].as_buffer(), blocks["cell_type"][place].as_py()
    )
    return ids, labels, cells.reshape(len(ids), blocks["width"][place].as_py())


def partition_by_space_filling_curve(
    df: DataFrame, partition_capacity: int, load: str, min_partitions: int = 1
) -> DataFrame:
    """Fit a Hilbert curve to the vectors, add their keys as ``place``, and range-partition into about equal ``load``."""
    cells_df = df.selectExpr(
        f"{load} AS load",
        f"posexplode(slice(vector, 1, {CURVE_DIMENSIONS})) AS (axis, x)",
    )
    axis_stats = aggregate(
        cells_df,
        ["axis"],
        "avg(double(x))",
        f"{CURVE_DEVIATIONS} * stddev_pop(x)",
        "sum(load)",
    ).collect()
    _, means, spreads, loads = np.array(sorted(axis_stats) or [[0] * 4], float).T
    curve = HilbertCurve(means - spreads, means + spreads)
    n_partitions = max(math.ceil(loads[0] / partition_capacity), min_partitions)
    hilbert_key_udf = arrow_udf(
        lambda column: curve.keys(to_padded_matrix(column, len(curve.lows))), "binary"
    )
    return df.withColumn("place", hilbert_key_udf("vector")).repartitionByRange(
        n_partitions, *_SORT_COLUMNS
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    segment = 0
    block_no = 0
    segment_cells = 0
    segment_width = None
    for batch in batches:
        widths, blocks = batch["width"].to_numpy(), []
        for start, stop in pairwise(
            [*np.flatnonzero(changes(widths)).tolist(), len(widths)]
        ):
            width = int(widths[start])
            rows_per_block = max(min(block_rows, SEGMENT_CELLS // (width + 1)), 1)
            for rows in (
                batch[first : min(first + rows_per_block, stop)]
                for first in range(start, stop, rows_per_block)
            ):
                if width != segment_width or segment_cells >= SEGMENT_CELLS:
                    segment = segment + 1
                    segment_cells = 0
                    segment_width = width
                block_no = block_no + 1
                segment_cells = segment_cells + len(rows) * (width + 1)
                blocks.append(
                    {
                        "part": part,
                        "segment": segment,
                        "block_no": block_no,
                        **_build_block(rows),
                    }
                )
        yield pa.RecordBatch.from_pylist(blocks, schema)


def _build_block(rows: pa.RecordBatch) -> dict:
    vectors = to_padded_matrix(rows["vector"])
    labels = rows["label"].to_numpy()
    cell_type = np.min_scalar_type(
        min(int(vectors.min(initial=-1)), -1 - int(vectors.max(initial=0)))
    )
    return {
        "width": vectors.shape[1],
        "lows": vectors.min(axis=0),
        "highs": vectors.max(axis=0),
        "least_label": labels.min(),
        "most_label": labels.max(),
        "vec_ids": rows["vec_id"].to_numpy(),
        "labels": labels,
        "cell_type": cell_type.str,
        "cells": vectors.astype(cell_type).tobytes(),
    }
