"""Detects toxic passages with maximum-scoring segment search and uses them to score documents.

Each word is scored by the toxic-to-clean log-odds of the word or its stem under a Dirichlet prior
(Monroe, Colaresi and Quinn, 2008). Words with no significant toxic association share a slightly
negative background score. A single linear scan finds all maximal segments of a text (Ruzzo and Tompa,
1999). In clean text the maximum segment score follows an extreme value distribution (Karlin and
Altschul, 1990), which gives the significance of a passage for a given text length. A short insult in
a long text is therefore detected, while length alone does not count as evidence of toxicity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.frames import aggregate
from riskloom.functions.sql import literal, total
from riskloom.llm.arrays import changes, find
from riskloom.llm.learning import LogisticModel, fit_logistic, sample_labelled_documents
from riskloom.llm.texts import ALPHANUMERIC_TABLE, WordIndex, annotate, slice_by_bytes
from riskloom.runtime import materialize

STEM_BYTES = 6
PRIOR_TEXTS = 1.0
MIN_LOG_ODDS = 1.5
MIN_DEVIANCE = 16.0
MIN_PENALTY = 0.01
SIGNIFICANCE = 0.05
CERTAIN_LOG_ODDS = 20.0

_PASSAGES = (
    "ARRAY<STRUCT<start: BIGINT, stop: BIGINT, log_odds: DOUBLE, e_value: DOUBLE>>"
)
_FEATURES = ("best_surprise", "total_surprise", "log_words")


class Lexicon(NamedTuple):
    """Sorted hashes of toxic words and stems, their log-odds, and the background score for all other words."""

    tokens: np.ndarray
    log_odds: np.ndarray
    background: float


class ExtremeValueDistribution(NamedTuple):
    """Null model: ``n`` clean words have an expected ``rate * n * exp(-decay * x)`` passages scoring at least ``x``."""

    decay: float
    rate: float

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log of the expected passage count (the E-value)."""
        return self.decay * scores - np.log(self.rate * (n_words + 1))


class Passages:
    """Maximal segments for a batch of texts, each with its text index, word range and score."""

    def __init__(self, texts: pa.Array, lexicon: Lexicon):
        self.words = WordIndex(texts, ALPHANUMERIC_TABLE, fold_case=True)
        word_hashes, stem_hashes = _hash_words_and_stems(self.words)
        log_odds = np.append(lexicon.log_odds, 0)
        scores = np.maximum(
            log_odds[find(lexicon.tokens, word_hashes)],
            log_odds[find(lexicon.tokens, stem_hashes)],
        )
        # Consecutive repeats of a word add no evidence, so only the first one counts.
        hits = np.flatnonzero(
            (scores > 0)
            & (
                changes(word_hashes)
                | np.isin(np.arange(len(word_hashes)), self.words.offsets)
            )
        )
        segments = []
        for first, stop in pairwise(
            [*np.flatnonzero(changes(self.words.owners(hits))), len(hits)]
        ):
            text_hits = hits[first:stop]
            cumulative = np.cumsum(scores[text_hits]) + lexicon.background * (
                text_hits - text_hits[0] - np.arange(len(text_hits))
            )
            text_segments = find_maximal_segments(
                (cumulative - scores[text_hits]).tolist(), cumulative.tolist()
            )
            segments += [
                (text_hits[start], text_hits[last] + 1, score)
                for start, last, score in text_segments
            ]
        firsts, stops, self.scores = np.array(segments, float).reshape(-1, 3).T
        self.firsts = firsts.astype(np.int64)
        self.stops = stops.astype(np.int64)
        self.owners = self.words.owners(self.firsts)

    def best(self) -> np.ndarray:
        """Return the maximum passage score for each text, or 0 if it has no passages."""
        max_scores = np.zeros(len(self.words.counts))
        np.maximum.at(max_scores, self.owners, self.scores)
        return max_scores

    def weigh(
        self, distribution: ExtremeValueDistribution
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the ``_FEATURES`` values and the list of significant passages for each text."""
        n_words = self.words.counts
        surprise = distribution.surprise(self.scores, n_words[self.owners])
        is_significant = surprise >= -np.log(SIGNIFICANCE)
        total_surprise = np.bincount(
            self.owners[is_significant], surprise[is_significant], len(n_words)
        )
        best_surprise = np.minimum(
            distribution.surprise(self.best(), n_words), CERTAIN_LOG_ODDS
        )
        features = np.column_stack(
            [best_surprise, np.log1p(total_surprise), np.log1p(n_words)]
        )
        starts = self.words.starts[self.firsts[is_significant]]
        stops = self.words.stops[self.stops[is_significant] - 1]
        spans = self.words.texts.span_lists(
            starts,
            stops,
            log_odds=self.scores[is_significant],
            e_value=np.exp(-surprise[is_significant]),
        )
        return features, spans


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier made up of a lexicon, a null distribution of passage scores and a calibration model."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    calibration: LogisticModel

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the toxic ``passages``, the toxicity probability ``score``, and ``predicted`` (1 if score >= threshold).

        Only ``text`` is read, and it is never truncated. Null text is scored as empty and has no passages.
        All rows are preserved, including duplicates, and empty input gives empty output. Existing columns
        with the same names are replaced.
        """

        def score_batch(texts: pa.Array) -> dict:
            features, passages = Passages(texts, self.lexicon).weigh(self.law)
            return {
                "score": self.calibration.probabilities(features),
                "passages": passages,
            }

        scored_df = annotate(
            docs, f"score DOUBLE, passages {_PASSAGES}", lambda: score_batch
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 30_000, seed: int = 0
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` of the ``labels`` (doc_id, label), where 1 is toxic and 0 is clean.

    Texts are not truncated, and every word and stem with a significant toxic association is added to the lexicon.
    Calibration uses leave-one-out scores, which exclude each text from the counts. Invalid labels are dropped as
    described in ``sample_labelled_documents``. With only one class, all scores are biased towards that class;
    with no labels, all texts score 0.5.
    """
    sample_df = sample_labelled_documents(docs, labels, max_rows, seed)
    partial_counts_df = sample_df.mapInArrow(
        _count_document_frequencies, "token BIGINT, clean BIGINT, toxic BIGINT"
    )
    counts_df = materialize(
        aggregate(
            partial_counts_df, ["token"], "sum(clean) AS clean", "sum(toxic) AS toxic"
        )
    )
    n_clean, n_toxic = counts_df.selectExpr(
        "coalesce(sum(clean), 0) + 1", "coalesce(sum(toxic), 0) + 1"
    ).first()
    candidates_df = counts_df.where(
        f"toxic > 1 AND toxic / {n_toxic} > exp({MIN_LOG_ODDS}) * (clean - 1) / {n_clean}"
    )
    token_table = (
        candidates_df.where(_significance_prefilter_expr(n_toxic / (n_clean + n_toxic)))
        .toArrow()
        .sort_by("token")
    )
    tokens, clean_counts, toxic_counts = (
        column.to_numpy() for column in token_table.columns
    )
    leave_one_out_lexicons = [
        _build_lexicon(
            tokens, np.maximum(clean_counts - 1, 0), toxic_counts, n_clean, n_toxic
        ),
        _build_lexicon(tokens, clean_counts, toxic_counts - 1, n_clean, n_toxic),
    ]

    def compute_max_scores(texts: pa.Array) -> dict:
        passages = Passages(texts, leave_one_out_lexicons[0])
        return {"best": passages.best(), "n_words": passages.words.counts}

    clean_scores_df = annotate(
        sample_df.where("label = 0"),
        "best DOUBLE, n_words BIGINT",
        lambda: compute_max_scores,
    )
    distribution = fit_extreme_value_distribution(
        *(
            column.to_numpy()
            for column in clean_scores_df.select("best", "n_words").toArrow().columns
        )
    )

    def build_features(label: int) -> DataFrame:
        def extract_batch_features(texts: pa.Array) -> dict:
            return dict(
                zip(
                    _FEATURES,
                    Passages(texts, leave_one_out_lexicons[label])
                    .weigh(distribution)[0]
                    .T,
                )
            )

        feature_schema = ", ".join(f"{name} DOUBLE" for name in _FEATURES)
        return annotate(
            sample_df.where(f"label = {label}"),
            feature_schema,
            lambda: extract_batch_features,
        )

    feature_table = build_features(0).union(build_features(1)).drop("text").toArrow()
    features = np.column_stack([feature_table[name].to_numpy() for name in _FEATURES])
    calibration = fit_logistic(features, feature_table["label"].to_numpy())
    return ToxicityModel(
        _build_lexicon(tokens, clean_counts, toxic_counts, n_clean, n_toxic),
        distribution,
        calibration,
    )


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Return (first, last, score) for each maximal segment, given the cumulative sums around each positive score.

    Each segment on the stack points to the nearest earlier one with a lower starting sum, which keeps the scan linear.
    """
    stack: list[_Segment] = []
    for index, (low, high) in enumerate(zip(sums_before, sums_after)):
        first, lower = index, len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].low >= low:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].high >= high:
                break
            extended = stack[lower]
            del stack[lower:]
            first = extended.first
            low = extended.low
            lower = extended.lower
        stack.append(_Segment(first, index, low, high, lower))
    return [
        (segment.first, segment.last, segment.high - segment.low) for segment in stack
    ]


def fit_extreme_value_distribution(
    max_scores: np.ndarray, n_words: np.ndarray
) -> ExtremeValueDistribution:
    """Fit a Gumbel distribution to the maximum scores of clean texts by maximum likelihood.

    Texts with no passages are treated as left-censored at ``MIN_LOG_ODDS``. One pseudo-observation
    keeps the fit defined when no clean text has a passage.
    """
    order = np.lexsort([max_scores, n_words])
    excess = np.append(np.maximum(max_scores[order] - MIN_LOG_ODDS, 0), 1)
    lengths = np.append(n_words[order] + 1, 1)
    decays = np.geomspace(0.05, 1, 100)
    n_uncensored = np.count_nonzero(excess)
    rates = np.array(
        [n_uncensored / np.sum(lengths * np.exp(-decay * excess)) for decay in decays]
    )
    best_index = np.argmax(
        n_uncensored * np.log(decays * rates) - decays * excess.sum()
    )
    return ExtremeValueDistribution(
        decays[best_index],
        rates[best_index] * np.exp(decays[best_index] * MIN_LOG_ODDS),
    )


class _Segment(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower: int


def _hash_words_and_stems(words: WordIndex) -> tuple[np.ndarray, np.ndarray]:
    return words.hashes().view(np.int64), ~words.hashes(STEM_BYTES).view(np.int64)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents containing each token, so repeats within one document cannot dominate."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            words = WordIndex(
                batch["text"][row_slice], ALPHANUMERIC_TABLE, fold_case=True
            )
            tokens = np.stack(_hash_words_and_stems(words))
            sorted_tokens = (
                np.sort(tokens[:, first:stop], axis=None)
                for first, stop in pairwise(words.offsets)
            )
            token_sets = [
                doc_tokens[changes(doc_tokens)] for doc_tokens in sorted_tokens
            ]
            unique_tokens, inverse, counts = np.unique(
                np.concatenate(token_sets), return_inverse=True, return_counts=True
            )
            labels = np.repeat(
                batch["label"][row_slice].to_numpy(),
                [len(doc_tokens) for doc_tokens in token_sets],
            )
            toxic_counts = np.bincount(
                inverse[labels == 1], minlength=len(unique_tokens)
            )
            yield pa.record_batch(
                {
                    "token": unique_tokens,
                    "clean": counts - toxic_counts,
                    "toxic": toxic_counts,
                }
            )


def _significance_prefilter_expr(toxic_fraction: float) -> str:
    """Return the SQL for the ``_build_lexicon`` significance test in its most lenient case: one clean text left out."""
    clean_expr = "greatest(clean - 1, 0)"
    total_expr = "(greatest(clean - 1, 0) + toxic)"
    class_fractions = {clean_expr: 1 - toxic_fraction, "toxic": toxic_fraction}
    terms = (
        f"{count} * ln(greatest({count}, 1) / ({total_expr} * {literal(fraction)}))"
        for count, fraction in class_fractions.items()
    )
    return f"2 * {total(terms)} > {MIN_DEVIANCE} - 1e-6"


def _build_lexicon(
    tokens: np.ndarray,
    clean_counts: np.ndarray,
    toxic_counts: np.ndarray,
    n_clean: int,
    n_toxic: int,
) -> Lexicon:
    """Select the tokens that have high log-odds and pass a likelihood-ratio test. The prior favours neither class."""
    counts = np.stack([clean_counts, toxic_counts])
    totals = np.array([[n_clean], [n_toxic]])
    class_fractions = totals / totals.sum()
    log_odds = np.diff(
        np.log((counts + PRIOR_TEXTS * class_fractions) / totals), axis=0
    )[0]
    deviance = 2 * np.sum(
        counts * np.log(np.maximum(counts, 1) / (counts.sum(axis=0) * class_fractions)),
        axis=0,
    )
    is_significant = (log_odds > MIN_LOG_ODDS) & (deviance > MIN_DEVIANCE)
    background_clean, background_toxic = (
        1 - counts[:, is_significant].sum(axis=1) / totals[:, 0]
    )
    return Lexicon(
        tokens[is_significant],
        log_odds[is_significant],
        min(np.log(background_toxic / background_clean), -MIN_PENALTY),
    )
