"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source is a queue of its documents in shuffled order, repeated for up to ``max_epochs`` epochs.
A document's virtual finish time is the running word count of its queue, including the document, divided
by the source's target. Sorting by that time interleaves the queues so that every contiguous range of the
output has the target proportions (Demers, Keshav and Shenker, 1989). The output is truncated at the budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from riskloom.frames import aggregate, create_local_df
from riskloom.functions.sql import array_of, literal, quoted
from riskloom.operators.groups import salted_lookup_join, with_running_total
from riskloom.operators.quality import require_columns
from riskloom.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class SourceMix:
    """A weighted mix of ``docs``. ``queued`` has one row per input row, and ``schedule`` one per sampled copy."""

    docs: DataFrame
    seed: int
    queued: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, ``taken`` (words sampled) and source for every input row."""
        taken_df = aggregate(self.schedule, ["row"], "sum(size) AS taken")
        return self.queued.join(taken_df, "row", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy in training order, with ``size``, ``epoch`` and ``words_before`` added."""
        added_cols = ("size", "epoch", "words_before")
        doc_struct = struct(
            *(
                quoted(name)
                for name in self.docs.columns
                if name.lower() not in added_cols
            )
        )
        keyed_df = self.docs.select(
            expr(f"{_shuffle_key(self.seed)} AS draw"), doc_struct.alias("document")
        )
        copies_df = keyed_df.dropDuplicates(["draw"]).join(self.schedule, "draw")
        return copies_df.select("document.*", *added_cols).orderBy("words_before")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> SourceMix:
    """Sample ``budget`` words (default: the corpus size) across ``source`` values in proportion to ``weights``.

    ``weights`` is a mapping from source to weight, or a DataFrame with ``source`` and ``weight`` columns. Targets are
    capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources by weight.
    Documents are never split, so a source may miss its target by less than one document, and other sources may
    use the remaining budget. Sampling depends only on the seed and row content, so reruns are deterministic.

    Words are delimited by ASCII whitespace. Null or blank texts have size 0 and are never sampled, nor are sources
    without a positive weight. A null source is treated like any other, and ``doc_id`` may be null. Duplicate rows count
    separately. Ties in finish time are broken by source. Other columns are ignored. Empty input gives empty output.
    Texts are never truncated, so one that exceeds its source's target is sampled only if enough budget remains.
    """
    require_columns(docs, ["doc_id", "source", "text"], "the documents")
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError("max_epochs must be at least 1, and the budget at least 0")
    if not isinstance(weights, DataFrame):
        rows = ((source, float(weight)) for source, weight in weights.items())
        weights = create_local_df(
            docs.sparkSession, rows, "source STRING, weight DOUBLE"
        )
    size_expr = (
        f"bigint(coalesce(regexp_count(text, {literal(WORD_PATTERN)}), 0)) AS size"
    )
    doc_sizes_df = materialize(
        docs.selectExpr(
            "monotonically_increasing_id() AS row",
            "doc_id",
            "source",
            size_expr,
            f"{_shuffle_key(seed)} AS draw",
        )
    )
    targets_df, budget = _compute_source_targets(
        doc_sizes_df, weights, budget, max_epochs
    )

    shuffled_df = with_running_total(
        doc_sizes_df, ["draw", "row"], "size", "queued_words", within="source"
    )
    queued_df = materialize(
        salted_lookup_join(shuffled_df, targets_df, "source", "row")
    )
    epoch_expr = f"explode(sequence(0, int(least(ceil(target / source_size), {max_epochs})) - 1)) AS epoch"
    copies_df = queued_df.where("size > 0 AND target > 0").selectExpr("*", epoch_expr)
    finish_times_df = copies_df.selectExpr(
        "row",
        "draw",
        "source",
        "size",
        "epoch",
        "(epoch * source_size + queued_words) / target AS finish",
    )
    interleaved_df = with_running_total(
        finish_times_df, ["finish", "source", "epoch", "draw", "row"], "size", "served"
    )
    within_budget_df = interleaved_df.where(f"served <= {budget}")
    schedule_df = within_budget_df.selectExpr(
        "row", "draw", "size", "epoch", "served - size AS words_before"
    )
    return SourceMix(docs, seed, queued_df, schedule_df)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``pattern`` round-robin to the sources in code point order, nulls last."""
    sources_df = docs.selectExpr("source", "source IS NULL AS unnamed").distinct()
    numbered_df = with_running_total(sources_df, ["unnamed", "source"], "1", "number")
    return numbered_df.selectExpr(
        "source",
        f"double({array_of(pattern)}[int((number - 1) % {len(pattern)})]) AS weight",
    )


def _shuffle_key(seed: int) -> str:
    """Return SQL for a row's pseudorandom sort key, which is also the join key back to its document."""
    return f"unhex(md5(to_json(struct({seed} AS seed, doc_id, source, xxhash64(text) AS text))))"


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> tuple[DataFrame, int]:
    """Return (source, source_size, target) and the budget, by water-filling until no more sources reach their cap."""
    source_sizes_df = aggregate(doc_sizes_df, ["source"], "sum(size) AS source_size")
    valid_weights_df = aggregate(
        weights.where("weight > 0 AND NOT isnan(weight)"),
        ["source AS named"],
        "sum(weight) AS weight",
    )
    joined_df = source_sizes_df.join(valid_weights_df, expr("source <=> named"), "left")
    cap_expr = f"IF(weight IS NULL, 0, {max_epochs} * source_size) AS ceiling"
    sources_df = materialize(
        joined_df.selectExpr(
            "source", "source_size", "double(coalesce(weight, 0)) AS weight", cap_expr
        )
    )
    words_per_weight = 0.0
    while True:
        is_capped = f"{literal(words_per_weight)} * weight >= ceiling"
        total_words, capped_words, uncapped_weight = sources_df.selectExpr(
            "coalesce(sum(source_size), 0)",
            f"sum(IF({is_capped}, ceiling, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        budget = total_words if budget is None else budget
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            target_expr = f"least({literal(words_per_weight)} * weight, double(ceiling)) AS target"
            return sources_df.selectExpr("source", "source_size", target_expr), budget
        words_per_weight = (budget - capped_words) / uncapped_weight
