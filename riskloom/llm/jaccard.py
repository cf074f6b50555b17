"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Documents are first deduplicated by shingle set. Sets that may have a match are partitioned into small
blocks of similar sets, each with its own inverted index. A set probes the blocks that share one of its
prefix shingles (``riskloom.llm.shingle_profiles``) and pass the sketch filter (``riskloom.llm.sketches``),
and finds its matches there by T-occurrence search (``riskloom.llm.divide_skip``).

Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle yields a
single shingle. A null, empty or blank text has no shingles and matches nothing. Texts are never
truncated. Shingles are compared by 64-bit hash. Rows that share a ``doc_id`` are treated as one
document, which can match through any of its texts, and rows with a null id match nothing.
Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from riskloom.frames import aggregate, with_columns
from riskloom.llm.components import connected_components
from riskloom.llm.divide_skip import InvertedIndex
from riskloom.llm.shingle_profiles import build_shingle_profiles, shingle_sets
from riskloom.llm.sketches import PROBE_SCHEMA, screen
from riskloom.llm.texts import slice_by_bytes
from riskloom.operators.groups import with_group_totals
from riskloom.operators.quality import require_columns
from riskloom.runtime import (
    materialize,
    eager_shuffle_cleanup,
    scratch_tables,
    get_shuffle_partitions,
)

# Number of sets per block, and of probes per search batch. A large set counts once per SET_SIZE_UNIT shingles.
SETS_PER_BLOCK = 256
SET_SIZE_UNIT = 4096

# Bitmask columns that mark which of a block's sets probe another block, with one bit per slot (``seat``).
_SLOT_MASK_COLUMNS = [f"seats_{word}" for word in range(SETS_PER_BLOCK // 64)]
_SLOT_MASK_AGGS = [
    f"bit_or(IF(seat DIV 64 = {n}, shiftleft(1L, seat), 0)) AS {name}"
    for n, name in enumerate(_SLOT_MASK_COLUMNS)
]

_LINK_COLUMNS = ("row", "doc_id", "partner_row", "partner_id", "shared", "united")


def find_near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) for each row.

    Two documents are linked if their similarity is at least ``threshold``. Cost is linear in the size of a
    near-duplicate cluster: each set first probes the most central sets of its posting lists, and sets that
    match the same center are never compared with each other. A second pass finds all links among the
    rest. See the module docstring for edge cases.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as store, eager_shuffle_cleanup(spark):
        join = _SimilaritySelfJoin(docs, shingle_words, threshold, store)
        center_links = store(join.links_to_centres())
        with_centers = join.sets.join(
            center_links.select("row", "partner_row"), "row", "left"
        )
        labelled = with_columns(with_centers, label="coalesce(partner_row, row)")
        with_label_sizes = store(
            with_group_totals(labelled, "label", "block", label_size=("sum", "1"))
        )
        cross_links = store(join.links_between(with_label_sizes))
        edges = join.copies().union(
            center_links.union(cross_links.select(*_LINK_COLUMNS)).select(
                "doc_id", "partner_id"
            )
        )
        roots = connected_components(
            edges.toDF("node", "neighbour"), join.profiles.count()
        )
        joined = join.profiles.join(roots, expr("doc_id = node"), "left")
        return materialize(
            joined.selectExpr(
                "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
            )
        )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and the documents with duplicate sets.

    Each set is represented by its smallest ``doc_id``. Returns (doc_id, partner_id, jaccard) with the
    smaller representative first, and (doc_id, representative_id) for every other document with the same set.
    See the module docstring for edge cases.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as store, eager_shuffle_cleanup(spark):
        join = _SimilaritySelfJoin(docs, shingle_words, threshold, store)
        links = join.links_between(with_columns(join.sets, label="row", label_size="1"))
        pair_keys = [
            "least(doc_id, partner_id) AS doc_id",
            "greatest(doc_id, partner_id) AS partner_id",
        ]
        pairs = aggregate(
            links.where("doc_id != partner_id"),
            pair_keys,
            "max(shared / united) AS jaccard",
        )
        return materialize(pairs), materialize(join.copies().distinct())


class _SimilaritySelfJoin:
    """Self-join state: ``profiles`` has a ``row`` id per document, and ``sets`` has each distinct set that may match."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        store: Callable[[DataFrame], DataFrame],
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        require_columns(docs, ["doc_id", "text"], "the documents")
        self._shingle_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._store = store
        profiles = build_shingle_profiles(docs, shingle_words, self._threshold)
        self.profiles = store(
            with_columns(profiles, row="monotonically_increasing_id()")
        )
        self._candidates = self.profiles.where(
            "digest IS NOT NULL AND doc_id IS NOT NULL"
        )
        self.sets = store(self._in_blocks())

    def copies(self) -> DataFrame:
        """Return (doc_id, representative_id) for documents with the same shingle set as a document with a smaller id."""
        digests = self._candidates.select("doc_id", "digest")
        with_representatives = with_group_totals(
            digests, "digest", "doc_id", representative_id=("min", "doc_id")
        )
        return with_representatives.where("doc_id != representative_id").drop("digest")

    def links_to_centres(self) -> DataFrame:
        """Link each set to its most central match in the blocks that hold the most central sets of its posting lists."""
        center_expr = "struct(centrality, row, block, n_shingles, reach)"
        postings = with_group_totals(
            _postings(self.sets), "shingle", "block", centre=("max", center_expr)
        )
        overlap_filter = f"{self._overlap('n_shingles', 'centre.n_shingles')} <= least(reach, centre.reach)"
        candidates = postings.where(f"centre.row != row AND {overlap_filter}")
        block_pairs = aggregate(
            candidates, ["block AS home", "centre.block AS block"], *_SLOT_MASK_AGGS
        )
        links = self._search(
            block_pairs,
            with_columns(self.sets, label="-1L"),
            with_columns(self.sets, label="0L"),
        )
        rank_expr = "row_number() OVER (PARTITION BY row ORDER BY centrality DESC, partner_row DESC)"
        return (
            with_columns(links, place=rank_expr)
            .where("place = 1")
            .select(*_LINK_COLUMNS)
        )

    def links_between(self, sets: DataFrame) -> DataFrame:
        """For each pair of similar sets with different labels, return a link from one set to the other's ``label``.

        In each posting list, the label with the largest ``label_size`` is dominant: only sets with other labels probe.
        """
        postings = _postings(sets)
        stat_exprs = (
            "IF(min(label) = max(label), min(label), -1)",
            "min(n_shingles)",
            "max(reach)",
        )
        index_aggs = map(
            " AS ".join, zip(stat_exprs, ("only_label", "least_size", "most_reach"))
        )
        block_stats = aggregate(
            postings,
            ["shingle", "block"],
            "max(struct(label_size, label)) AS vote",
            *index_aggs,
        )
        dominant_expr = "(max(vote) OVER (PARTITION BY shingle)).label"
        is_mixed_expr = "min(only_label) OVER (PARTITION BY shingle) < greatest(max(only_label) OVER (PARTITION BY shingle), 0)"
        targets = self._store(
            with_columns(block_stats, prevailing=dominant_expr, mixed=is_mixed_expr)
            .where("mixed")
            .drop("vote")
        )
        mixed_postings = postings.join(
            targets.select("shingle", "block", "prevailing"), ["shingle", "block"]
        )
        probe_aggs = map(" AS ".join, zip(stat_exprs, ("label", "n_shingles", "reach")))
        probe_groups = aggregate(
            mixed_postings.where("label != prevailing"),
            ["shingle", "block AS home"],
            *probe_aggs,
            *_SLOT_MASK_AGGS,
        )
        overlap_filter = (
            f"{self._overlap('n_shingles', 'least_size')} <= least(reach, most_reach)"
        )
        candidates = probe_groups.join(targets, "shingle").where(
            f"(label != only_label OR label = -1) AND {overlap_filter}"
        )
        block_pairs = aggregate(
            candidates,
            ["home", "block"],
            *(f"bit_or({name}) AS {name}" for name in _SLOT_MASK_COLUMNS),
        )
        return self._search(block_pairs, sets, sets)

    def _in_blocks(self) -> DataFrame:
        copy_no_expr = "row_number() OVER (PARTITION BY digest ORDER BY doc_id, row)"
        numbered = with_columns(self._candidates.drop("text"), copy_no=copy_no_expr)
        sets = numbered.where("copy_no = 1").orderBy("min_hash", "row")
        weight_expr = (
            f"shiftleft(1L, int(ceil(log2(ceil(n_shingles / {SET_SIZE_UNIT})))))"
        )
        weighted = with_columns(
            sets, weight=weight_expr, place="monotonically_increasing_id()"
        )
        n_slots = f"greatest({SETS_PER_BLOCK} DIV weight, 1)"
        slot_exprs = (
            f"xxhash64(weight, place DIV {n_slots}) AS block",
            f"int(place % {n_slots}) AS seat",
        )
        return weighted.selectExpr(
            "row",
            *slot_exprs,
            "weight",
            "n_shingles",
            "n_shared",
            "centrality",
            "prefix",
            "sketch",
        )

    def _overlap(self, size: str, other_size: str) -> str:
        """Build a SQL expression for the minimum overlap of two similar sets with at least the given sizes."""
        num, denom = self._threshold.as_integer_ratio()
        size_bound = f"({num} * {size} + {denom - 1}) DIV {denom}"
        pair_bound = (
            f"({num} * ({size} + {other_size}) + {num + denom - 1}) DIV {num + denom}"
        )
        return f"greatest({size_bound}, {pair_bound})"

    def visits(
        self, block_pairs: DataFrame, probe_sets: DataFrame, indexed_sets: DataFrame
    ) -> DataFrame:
        """Return the probes that pass the sketch filter, among the slots routed from a ``home`` block to a target ``block``."""
        sets_agg = (
            "collect_list(struct(seat, row, weight, label, n_shingles, sketch)) AS sets"
        )
        slot_filter = f"own -> getbit(array({', '.join(_SLOT_MASK_COLUMNS)})[int(own.seat DIV 64)], own.seat % 64) = 1"
        probe_groups = block_pairs.join(
            aggregate(probe_sets, ["block AS home"], sets_agg), "home"
        )
        probes = probe_groups.selectExpr(
            "block", f"filter(sets, {slot_filter}) AS sets", "true AS is_visiting"
        )
        combined = with_columns(
            aggregate(indexed_sets, ["block"], sets_agg), is_visiting="false"
        ).union(probes)
        by_block = combined.repartition(
            get_shuffle_partitions(combined.sparkSession), "block"
        )
        sorted_blocks = by_block.sortWithinPartitions("block", "is_visiting")
        apply_sketch_filter = partial(screen, self._threshold)
        return self._store(
            sorted_blocks.mapInArrow(
                lambda batches: apply_sketch_filter(batches), PROBE_SCHEMA
            )
        )

    def _search(
        self, block_pairs: DataFrame, probe_sets: DataFrame, indexed_sets: DataFrame
    ) -> DataFrame:
        """Group each block's texts with those of its probes and search them. Blocks with many probes are salted."""
        with_loads = with_group_totals(
            self.visits(block_pairs, probe_sets, indexed_sets),
            "block",
            "row",
            load=("sum", "weight"),
        )
        salt_expr = f"pmod(xxhash64(row), ceil(load / {SETS_PER_BLOCK})) AS turn"
        probes = self._store(
            with_loads.selectExpr("block", salt_expr, "row", "label", "overlap")
        )
        indexed = (
            probes.select("block", "turn")
            .distinct()
            .join(indexed_sets.select("block", "row", "label"), "block")
        )
        texts = self._candidates.select("row", "doc_id", "centrality", "text")
        grouped = (
            probes.unionByName(indexed, allowMissingColumns=True)
            .join(texts, "row")
            .groupBy("block", "turn")
        )
        schema = ", ".join(
            [*(f"{name} BIGINT" for name in _LINK_COLUMNS), "centrality DOUBLE"]
        )
        search = partial(_search_block, self._shingle_words, self._threshold)
        return grouped.applyInArrow(lambda meeting: search(meeting), schema)


def _postings(sets: DataFrame) -> DataFrame:
    """Return one row per prefix shingle. ``reach`` is the maximum overlap if that shingle is the first one shared."""
    exploded = sets.select("*", posexplode("prefix").alias("position", "shingle"))
    return with_columns(exploded, reach="n_shared - position").drop(
        "prefix", "position", "n_shared", "sketch"
    )


def _search_block(
    shingle_words: int, threshold: Fraction, meeting: pa.Table
) -> pa.Table:
    """Link each probe (a row with a non-null ``overlap``) to its most central indexed match in every other label."""
    is_probe = meeting["overlap"].is_valid()
    sort_keys = [
        ("label", "ascending"),
        ("centrality", "descending"),
        ("row", "descending"),
    ]
    probes = meeting.filter(is_probe)
    indexed = meeting.filter(pc.invert(is_probe)).sort_by(sort_keys)
    labels = indexed["label"].to_numpy()
    overlaps = probes["overlap"].to_pylist()
    index = InvertedIndex(shingle_sets(indexed["text"], shingle_words), labels)
    same_label_ranges = list(
        map(
            range,
            *(
                np.searchsorted(labels, probes["label"].to_numpy(), side)
                for side in ("left", "right")
            ),
        )
    )
    matches = [
        (probe_idx, match_idx, n_common, len(query) + index.sizes[match_idx] - n_common)
        for rows in slice_by_bytes(probes["text"])
        for probe_idx, query in enumerate(
            shingle_sets(probes["text"][rows], shingle_words), rows.start
        )
        for match_idx, n_common in index.similar(
            query, threshold, overlaps[probe_idx], same_label_ranges[probe_idx]
        )
    ]
    probe_indices, match_indices, intersection_sizes, union_sizes = (
        np.array(matches, np.int64).reshape(-1, 4).T
    )
    left = probes.drop_columns("text").take(probe_indices)
    right = indexed.drop_columns("text").take(match_indices)
    columns = [
        left["row"],
        left["doc_id"],
        right["row"],
        right["doc_id"],
        intersection_sizes,
        union_sizes,
        right["centrality"],
    ]
    return pa.table(columns, [*_LINK_COLUMNS, "centrality"])
