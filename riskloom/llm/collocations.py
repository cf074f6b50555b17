"""Collocation mining: find phrases that occur far more often than the frequencies of their parts predict."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from riskloom.frames import aggregate, with_columns, with_columns_evaluated_once
from riskloom.llm.phrase_counts import find_frequent_phrases
from riskloom.operators.groups import salted_lookup_join
from riskloom.operators.ranking import with_row_number
from riskloom.runtime import eager_shuffle_cleanup, scratch_tables


def mine_collocations(
    docs_df: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    absorb_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` collocations per language as (lang, rank, phrase, a, l, r, n, score).

    A candidate is a phrase of 2 to ``max_words`` words within a text segment (see ``riskloom.llm.phrase_counts``)
    whose count ``a`` is at least ``min_count``. ``n`` is the total word count of its language. A split into
    parts with counts ``l`` and ``r`` scores exactly ``floor(1000 * a * n / (l * r))``. The lowest-scoring split
    is used, or the first one on a tie. A candidate is dropped if a longer candidate containing it has at least
    ``absorb_percent`` percent of its count. Ranking ties are broken by ``a`` descending, then by phrase byte order.

    ``docs_df`` has ``doc_id``, ``text`` and ``lang`` columns; others are ignored. Null text is treated as empty,
    a null language as ``und``, and the ID may be null. Texts are never truncated, and duplicate rows are all
    counted. Languages without candidates produce no rows, and empty input returns an empty DataFrame.
    """
    if min_count < 1 or max_words < 2 or top < 1:
        raise ValueError(
            "min_count and top must be at least 1, and max_words at least 2"
        )
    spark = docs_df.sparkSession
    with scratch_tables(spark) as save_table:
        with eager_shuffle_cleanup(spark):
            phrases_df = save_table(
                find_frequent_phrases(docs_df, min_count, max_words)
            )
        tokenized_df = phrases_df.selectExpr(
            "lang", "phrase", "occurrences AS a", "split(phrase, ' ') AS words"
        )
        candidates_df = _drop_absorbed_candidates(
            tokenized_df.where("size(words) > 1"), absorb_percent
        )
        ranked_df = with_row_number(
            _score_weakest_splits(candidates_df, phrases_df),
            "lang",
            [desc("score"), desc("a"), "phrase"],
            "rank",
        )
        return ranked_df.where(f"rank <= {top}").select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score"
        )


def _drop_absorbed_candidates(
    candidates_df: DataFrame, absorb_percent: int
) -> DataFrame:
    """Drop candidates subsumed by a longer phrase.

    A phrase never occurs more often than its subphrases, so only candidates one word longer need to be checked.
    """
    subphrases = "array(array_join(slice(words, 1, size(words) - 1), ' '), substr(phrase, instr(phrase, ' ') + 1))"
    subphrases_df = candidates_df.where("size(words) > 2").selectExpr(
        "lang", f"explode({subphrases}) AS phrase", "a"
    )
    max_counts_df = aggregate(subphrases_df, ["lang", "phrase"], "max(a) AS longer")
    return candidates_df.join(max_counts_df, ["lang", "phrase"], "left").where(
        f"(100 * longer >= {absorb_percent} * a) IS NOT TRUE"
    )


def _score_weakest_splits(candidates_df: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring split.

    Looks up the counts of the empty phrase (the total word count) and of both parts of every split.
    The join is salted because common parts cause skew.
    """
    split_parts = "array(substring_index(phrase, ' ', k), substring_index(phrase, ' ', k - size(words)))"
    all_parts = f"array_prepend(flatten(transform(sequence(1, size(words) - 1), k -> {split_parts})), '')"
    parts_df = candidates_df.selectExpr(
        "lang", "phrase", "a", f"posexplode({all_parts}) AS (place, part)"
    )
    lookup_df = phrases_df.selectExpr(
        "struct(lang, phrase AS part) AS wanted", "occurrences"
    )
    joined_df = salted_lookup_join(
        with_columns(parts_df, wanted="struct(lang, part)"),
        lookup_df,
        "wanted",
        "phrase",
    )
    ordered_counts = (
        "sort_array(collect_list(struct(place, occurrences))).occurrences AS counts"
    )
    counts_df = aggregate(joined_df, ["lang", "phrase", "a"], ordered_counts)
    left_count = "counts[2 * k - 1]"
    right_count = "counts[2 * k]"
    scored_split = f"struct({split_score('a', 'counts[0]', left_count, right_count)} AS score, k AS k, {left_count} AS l, {right_count} AS r)"
    scored_df = with_columns_evaluated_once(
        counts_df,
        cut=f"array_min(transform(sequence(1, size(counts) DIV 2), k -> {scored_split}))",
    )
    return scored_df.selectExpr(
        "lang", "phrase", "a", "cut.l", "cut.r", "counts[0] AS n", "cut.score"
    )


def split_score(
    phrase_count: str, n_words: str, left_count: str, right_count: str
) -> str:
    """Build the score expression for a split. Decimals keep the products exact where BIGINT would overflow."""
    phrase_count, n_words, left_count, right_count = (
        f"CAST({count} AS DECIMAL(17, 0))"
        for count in (phrase_count, n_words, left_count, right_count)
    )
    return f"({phrase_count} * {n_words} * 1000) DIV ({left_count} * {right_count})"
