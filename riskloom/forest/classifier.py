"""A random forest classifier with the feature names, class labels and category codes needed to score a table.

Scoring does not shuffle the input rows. Tasks load the forest one size-limited bundle of trees at a time,
which works because votes and Shapley values are both additive across trees.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.forest.blocks import bootstrap_key, feature_array
from riskloom.forest.growth import bootstrap_counts
from riskloom.forest.trees import Forest, to_list_array, to_matrix
from riskloom.frames import aggregate, with_columns
from riskloom.functions.sql import array_of
from riskloom.operators.encoding import CategoryCodes
from riskloom.operators.quality import require_columns
from riskloom.runtime import map_batches, materialize, small_arrow_batches
from riskloom.sources.shelf import SharedArrowStore, new_shelf
from riskloom.vocabulary import SEED

# Soft limit on the nodes in a bundle (about 30 MB). The bundle's last tree may exceed it.
NODES_PER_BUNDLE = 2**19

# Approximate bytes of rows and sums that a task buffers per pass over the bundles, and the maximum sums per chunk.
HELD_BYTES = 2**25
MAX_SUMS_PER_BATCH = 2**18

# Probabilities within this tolerance differ only by floating-point error and are treated as tied.
TIE_TOLERANCE = 1e-13

# Adds an explanation column to a DataFrame that has feature ``values`` and a predicted ``class_no``.
Explainer = Callable[[DataFrame], DataFrame]

_PREDICTION_SCHEMA = "n_trees INT, probabilities ARRAY<DOUBLE>, class_no INT"


@dataclass(frozen=True)
class Classifier:
    """A forest of ``n_trees`` trees, held as the ``trees`` table and as ``bundles`` that tasks call to load sub-forests.

    ``base_values`` are the prior class probabilities, used when no feature is known.
    """

    features: Sequence[str]
    classes: Sequence[str]
    codes: CategoryCodes
    trees: DataFrame
    n_trees: int
    bundles: Sequence[Callable[[], Forest]]
    base_values: Sequence[float]

    @classmethod
    def of_trees(
        cls, trees: DataFrame, features: Sequence[str], classes: Sequence[str]
    ) -> "Classifier":
        """Build a classifier for numeric features from a stored table of trees."""
        tree_stats = sorted(
            trees.selectExpr(
                "tree_id", "size(nodes.class_counts)", "nodes[0].class_counts"
            ).collect()
        )
        if not tree_stats:
            raise MissingInputError("the saved forest has no trees")
        tree_ids, node_counts, root_counts = zip(*tree_stats)
        assignments = zip(
            (
                offset // NODES_PER_BUNDLE
                for offset in accumulate(node_counts, initial=0)
            ),
            tree_ids,
        )
        bundle_tree_ids = [
            [tree_id for _, tree_id in group]
            for _, group in groupby(assignments, lambda pair: pair[0])
        ]
        if len(bundle_tree_ids) > 1 and (store := new_shelf(trees.sparkSession)):
            _write_trees_to_store(trees, store)
            bundles = [
                partial(_load_forest_from_store, store, ids, features)
                for ids in bundle_tree_ids
            ]
        else:
            bundles = [
                _BroadcastBundle(
                    trees.where(trees["tree_id"].between(ids[0], ids[-1])), features
                )
                for ids in bundle_tree_ids
            ]
        base_values = np.mean(
            root_counts / np.sum(root_counts, axis=1, keepdims=True), axis=0
        ).tolist()
        return cls(
            features,
            classes,
            CategoryCodes({}),
            trees,
            len(tree_stats),
            bundles,
            base_values,
        )

    def predict(
        self,
        rows: DataFrame,
        keep_columns: Sequence[str],
        explainers: Sequence[Explainer] = (),
    ) -> DataFrame:
        """Return ``keep_columns``, class ``probabilities``, any explanations, ``predicted_level`` and ``confidence``.

        Ties are broken in favor of the first class.
        """
        return self._score(rows, keep_columns, None, explainers).drop("n_trees")

    def predict_out_of_bag(
        self,
        rows: DataFrame,
        keep_columns: Sequence[str],
        key: Sequence[str],
        seed: int = SEED,
    ) -> DataFrame:
        """Like ``predict``, but score each training row with only the ``n_trees`` trees for which it is out-of-bag.

        Bootstrap samples are recomputed from the training ``key`` and ``seed``, so they never need to be stored.
        ``predicted_level`` is null for a row that is in every tree's sample.
        """
        return self._score(rows, keep_columns, bootstrap_key(key, seed), ())

    def importances(self) -> list[tuple[str, float, int]]:
        """Return (feature, importance, rank) tuples. Importance is the mean share of a tree's Gini impurity decrease."""
        features = self.features

        def compute_impurity_shares(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                shares = Forest.from_arrow(pa.table(tree), features).impurity_shares(
                    len(features)
                )
                yield pa.record_batch({"feature": list(features), "share": shares})

        tree_shares = self.trees.mapInArrow(
            compute_impurity_shares, "feature STRING, share DOUBLE"
        )
        with small_arrow_batches(self.trees.sparkSession):
            sums = dict(aggregate(tree_shares, ["feature"], "sum(share)").collect())
        total = sum(sums.values())
        ranked = enumerate(
            sorted(features, key=lambda name: (-sums[name], name)), start=1
        )
        return [
            (name, sums[name] / total if total else 1 / len(features), rank)
            for rank, name in ranked
        ]

    def sum_over_trees(
        self,
        rows: DataFrame,
        column_ddl: str,
        width: int,
        terms: Callable[[Forest, pa.RecordBatch], np.ndarray],
        finalize: Callable[[np.ndarray, pa.RecordBatch], pa.Array] | None = None,
    ) -> DataFrame:
        """Sum ``terms`` over all bundles, where ``terms`` returns a ``width``-column matrix for a bundle and a batch.

        The new column, defined by ``column_ddl``, holds the sums or the result of applying ``finalize`` to them. This
        takes one pass unless several bundles are broadcast. A task would then keep them all in memory, so the rows
        are materialized between bundles.
        """
        chunk_rows = max(MAX_SUMS_PER_BATCH // width, 1)
        buffer_bytes = HELD_BYTES

        def apply_bundles(
            rows: DataFrame,
            bundles: Sequence[Callable[[], Forest]],
            column_ddl: str,
            finalize: Callable | None,
        ):
            result_schema = StructType.fromDDL(column_ddl)
            has_partial_sums = "so_far" in rows.columns
            passthrough_schema = rows.drop("so_far").schema

            def add_terms(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                cached_forest = bundles[0]() if len(bundles) == 1 else None
                chunks = (
                    batch[start : start + chunk_rows]
                    for batch in batches
                    for start in range(0, len(batch), chunk_rows)
                )
                for buffer in _group_batches_by_size(
                    chunks, width, 0 if cached_forest else buffer_bytes
                ):
                    sums = [
                        (
                            to_matrix(chunk["so_far"])
                            if has_partial_sums
                            else np.zeros((len(chunk), 1))
                        )
                        for chunk in buffer
                    ]
                    for bundle in bundles:
                        forest = cached_forest or bundle()
                        for i, chunk in enumerate(buffer):
                            sums[i] = sums[i] + terms(forest, chunk)
                    for chunk_sums, chunk in zip(sums, buffer):
                        result = (
                            finalize(chunk_sums, chunk)
                            if finalize
                            else to_list_array(chunk_sums)
                        )
                        yield chunk.select(passthrough_schema.names).append_column(
                            result_schema.names[0], result
                        )

            return map_batches(
                rows,
                add_terms,
                StructType([*passthrough_schema, *result_schema]).toNullable(),
            )

        pending = list(self.bundles)
        while len(pending) > 1 and isinstance(pending[0], _BroadcastBundle):
            rows = materialize(
                apply_bundles(rows, [pending.pop(0)], "so_far ARRAY<DOUBLE>", None)
            )
        return apply_bundles(rows, pending, column_ddl, finalize)

    def _score(
        self,
        rows: DataFrame,
        keep_columns: Sequence[str],
        sample_key: str | None,
        explainers: Sequence[Explainer],
    ) -> DataFrame:
        require_columns(rows, self.features, "the table to score")
        passthrough_exprs = [
            f"struct({', '.join(keep_columns)}) AS kept",
            *([f"{sample_key} AS sample_key"] if sample_key else []),
        ]
        encoded = self.codes.apply(rows.selectExpr(*passthrough_exprs, *self.features))
        inputs = with_columns(encoded, values=feature_array(self.features)).drop(
            *self.features
        )
        votes = self.sum_over_trees(
            inputs, "tally ARRAY<DOUBLE>", len(self.classes) + 1, _sum_votes
        )
        predictions = map_batches(
            votes,
            _predict_from_votes,
            StructType(
                [*inputs.schema, *StructType.fromDDL(_PREDICTION_SCHEMA)]
            ).toNullable(),
        )
        explained = reduce(lambda df, explainer: explainer(df), explainers, predictions)
        return explained.selectExpr(
            "kept.*",
            "n_trees",
            "probabilities",
            *explained.columns[len(predictions.columns) :],
            f"get({array_of(self.classes)}, class_no) AS predicted_level",
            "get(probabilities, class_no) AS confidence",
        )


class _BroadcastBundle:
    """A bundle held in a broadcast variable, used when the forest has one bundle or no shared store is available."""

    def __init__(self, trees: DataFrame, features: Sequence[str]):
        self._arrays = trees.sparkSession.sparkContext.broadcast(
            vars(Forest.from_arrow(trees.toArrow(), features))
        )

    def __call__(self) -> Forest:
        return Forest(**self._arrays.value)


def _write_trees_to_store(trees: DataFrame, shelf: SharedArrowStore) -> None:
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, tree_id in enumerate(batch["tree_id"].to_pylist()):
                shelf.put(tree_id, pa.table(batch[i : i + 1]))
            yield batch.select(["tree_id"])

    trees.mapInArrow(write_batches, trees.select("tree_id").schema).count()


def _load_forest_from_store(
    shelf: SharedArrowStore, tree_ids: Sequence[int], features: Sequence[str]
) -> Forest:
    return Forest.from_arrow(pa.concat_tables(map(shelf.get, tree_ids)), features)


def _group_batches_by_size(
    batches: Iterator[pa.RecordBatch], width: int, n_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into lists of about ``n_bytes``, counting ``width`` extra doubles per row."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.nbytes + 8 * width * len(batch)
        if size >= n_bytes:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _sum_votes(forest: Forest, rows: pa.RecordBatch) -> np.ndarray:
    """Return each row's class probabilities summed over the voting trees, with the tree count in the last column.

    All trees vote unless the rows have a ``sample_key``, in which case only trees for which the row is out-of-bag do.
    """
    values = to_matrix(rows["values"])
    if "sample_key" not in rows.schema.names:
        return np.column_stack(
            [forest.votes(values), np.full(len(rows), len(forest.roots))]
        )
    votes = 0
    oob_masks = bootstrap_counts(rows["sample_key"].to_numpy(), forest.tree_ids) == 0
    for leaves, is_oob in zip(forest.leaves(values), oob_masks):
        votes += forest.shares.take(leaves, axis=0) * is_oob[:, None]
    return np.column_stack([votes, oob_masks.sum(axis=0)])


def _predict_from_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``tally`` with the prediction columns in the Python worker, so explainers can run in the same worker."""
    for batch in batches:
        vote_sums = to_matrix(batch["tally"])
        n_trees = vote_sums[:, -1].astype(np.int32)
        probabilities = vote_sums[:, :-1] / np.maximum(vote_sums[:, -1:], 1)
        predicted_class = (
            (probabilities >= probabilities.max(axis=1, keepdims=True) - TIE_TOLERANCE)
            .argmax(axis=1)
            .astype(np.int32)
        )
        yield (
            batch.drop_columns("tally")
            .append_column("n_trees", pa.array(n_trees))
            .append_column("probabilities", to_list_array(probabilities))
            .append_column("class_no", pa.array(predicted_class, mask=n_trees == 0))
        )
