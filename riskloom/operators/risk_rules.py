"""An interpretable risk score built from eight rules, and risk levels based on its terciles."""

from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.frames import aggregate, create_local_df, with_columns
from riskloom.functions import answers
from riskloom.functions.draws import standard_normal
from riskloom.functions.sql import array_of, literal, lookup, total
from riskloom.operators.profiling import QUANTILE_ACCURACY, build_statistics_table
from riskloom.operators.quantiles import Distributions
from riskloom.operators.survey import AVENUE_RATINGS, SAFE_RATINGS
from riskloom.vocabulary import INVESTOR_LEVELS, SEED

RULE_COLUMNS = (
    "rule_preference",
    "rule_market",
    "rule_safe",
    "rule_diversification",
    "rule_duration",
    "rule_objective",
    "rule_expected_return",
    "rule_age_group",
)
SCORE_COLUMNS = ("raw_score", "signal_agreement", "advisor_confidence", "rule_score")
ALL_INVESTORS_LABEL = "All"

# Input columns for the rules, and the aliases accepted for them.
NUMERIC_INPUTS = (
    *AVENUE_RATINGS,
    "preferred_market_assets",
    "preferred_safe_assets",
    "investment_diversification_score",
)
TEXT_INPUTS = ("duration", "objective", "expect", "age_group")
COLUMN_ALIASES = {"investment_diversification_score": "diversification_score"}

# Minimum signal agreement for each advisor confidence tier.
CONFIDENCE_TIERS = {"High": 0.75, "Medium": 0.40, "Low": 0.0}
AGREEMENT_EPSILON = 1e-9

# The standard deviation of behavioural noise, in score points.
NOISE_STDDEV = 1.75

TERCILES = (Fraction(1, 3), Fraction(2, 3))
APPROX_TERCILES = (Fraction(33, 100), Fraction(66, 100))

CutPoints = tuple[float | None, float | None]


class RuleWeights(NamedTuple):
    """The weight of each rule in the score. Positive values indicate a higher risk appetite."""

    preference: Mapping[str, float] = {
        "equity_market": 2.0,
        "mutual_funds": 1.5,
        "gold": 0.25,
    }
    safe_preference: float = -0.5
    market: float = 1.5
    safe: float = -1.0
    diversification: float = 0.5
    duration: Mapping[str, float] = {"short": -2.0, "long": 2.0}
    objective: Mapping[str, float] = {"growth": 2.0, "income": -2.0}
    expected_return: float = 0.05
    age_group: Mapping[str, float] = {"Young": 1.0, "Senior": -1.0}


def with_text_classes(responses: DataFrame, range_aware: bool = False) -> DataFrame:
    """Add ``duration_class``, ``objective_class`` and ``expected_return``.

    By default the hyphen in a range is parsed as a minus sign, so ``20%-30%`` yields -5; the existing
    labels depend on this behaviour. With ``range_aware`` it yields 25.
    """
    return with_columns(
        responses,
        duration_class=answers.duration_class("duration", range_aware),
        objective_class=answers.objective_class("objective"),
        expected_return=answers.expected_return("expect", range_aware),
    )


def add_missing_rule_inputs(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Resolve aliases, cast the rule inputs and add missing ones as nulls, which score 0.

    Return the updated features and the names of the missing columns.
    """
    types = dict.fromkeys(NUMERIC_INPUTS, "DOUBLE") | dict.fromkeys(
        TEXT_INPUTS, "STRING"
    )
    sources = {
        name: name if name in features.columns else COLUMN_ALIASES.get(name)
        for name in types
    }
    sources = {
        name: source if source in features.columns else None
        for name, source in sources.items()
    }
    casts = {
        name: expr(f"try_cast({source or 'NULL'} AS {types[name]})")
        for name, source in sources.items()
    }
    return features.withColumns(casts), sorted(
        name for name, source in sources.items() if not source
    )


def with_rule_scores(
    features: DataFrame, weights: RuleWeights = RuleWeights(), range_aware: bool = False
) -> DataFrame:
    """Add the eight ``RULE_COLUMNS`` and the ``SCORE_COLUMNS`` to investor features.

    ``signal_agreement`` is 1 if all rule contributions have the same sign and 0 if they cancel out.
    ``rule_score`` is the sum of the contributions, scaled down by up to half when they disagree.
    """

    def weighted_expr(weight: float, column: str) -> str:
        return f"IF({column} != 0, {literal(float(weight))} * {column}, 0D)"

    safe_ratings = total(f"coalesce({rating}, 0)" for rating in SAFE_RATINGS)
    preferences = {**weights.preference, safe_ratings: weights.safe_preference}
    contributions = with_columns(
        with_text_classes(features, range_aware),
        rule_preference=total(
            weighted_expr(weight, column) for column, weight in preferences.items()
        ),
        rule_market=weighted_expr(weights.market, "preferred_market_assets"),
        rule_safe=weighted_expr(weights.safe, "preferred_safe_assets"),
        rule_diversification=weighted_expr(
            weights.diversification, "investment_diversification_score"
        ),
        rule_duration=lookup("duration_class", weights.duration, 0.0),
        rule_objective=lookup("objective_class", weights.objective, 0.0),
        rule_expected_return=weighted_expr(weights.expected_return, "expected_return"),
        rule_age_group=lookup("age_group", weights.age_group, 0.0),
    )
    abs_sum = total(
        [*(f"abs({rule})" for rule in RULE_COLUMNS), literal(AGREEMENT_EPSILON)]
    )
    scored = with_columns(
        contributions,
        raw_score=total(RULE_COLUMNS),
        signal_agreement=f"abs({total(RULE_COLUMNS)}) / {abs_sum}",
    )
    tier_branches = (
        f"WHEN signal_agreement >= {literal(threshold)} THEN '{tier}'"
        for tier, threshold in CONFIDENCE_TIERS.items()
    )
    return scored.selectExpr(
        "* EXCEPT (duration_class, objective_class, expected_return)",
        f"CASE {' '.join(tier_branches)} END AS advisor_confidence",
        "raw_score * (0.5D + 0.5D * signal_agreement) AS rule_score",
    )


def with_behavioral_noise(
    scores: DataFrame, stddev: float = NOISE_STDDEV, seed: int = SEED
) -> DataFrame:
    """Add ``behavioral_noise`` and the ``investor_risk_score`` that includes it.

    Without noise a classifier would simply relearn the rules. The noise is deterministic per response.
    """
    noise_expr = standard_normal(["response_id"], seed, "behaviour")
    noisy = with_columns(
        scores, behavioral_noise=f"{literal(float(stddev))} * {noise_expr}"
    )
    return with_columns(noisy, investor_risk_score="rule_score + behavioral_noise")


def tercile_cuts(scores: DataFrame, score: str) -> CutPoints:
    """Return a score's exact tercile cut points, or its 33rd and 66th percentiles if a bin would have zero width."""
    quantiles = Distributions.of_columns(scores, [score]).quantiles(
        [0, *TERCILES, 1, *APPROX_TERCILES]
    )
    min_score, lower, upper, max_score, *fallback_cuts = quantiles[score]
    return (
        (lower, upper)
        if len({min_score, lower, upper, max_score}) == 4
        else tuple(fallback_cuts)
    )


def approx_tercile_cuts(scores: DataFrame, score: str) -> CutPoints:
    """Return a score's approximate tercile cut points, computed in a single pass."""
    approx_cuts = scores.selectExpr(
        f"percentile_approx({score}, {array_of(map(float, TERCILES))}, {QUANTILE_ACCURACY})"
    )
    return tuple(approx_cuts.first()[0] or (None, None))


def with_risk_levels(scores: DataFrame, score: str, cuts: CutPoints) -> DataFrame:
    """Add ``lower_cut``, ``upper_cut`` and ``investor_risk_level``."""
    lower, upper = (f"double({literal(cut)})" for cut in cuts)
    return with_columns(
        scores,
        lower_cut=lower,
        upper_cut=upper,
        investor_risk_level=risk_level(score, cuts),
    )


def risk_level(score: str, cuts: CutPoints) -> str:
    """Return an expression for a score's risk level, or null for a null score. Upper bounds are inclusive."""
    return f"get({array_of(INVESTOR_LEVELS)}, {total(f'int({score} > {literal(cut)})' for cut in cuts)})"


def summarize_rule_contributions(scores: DataFrame) -> DataFrame:
    """Return the mean rule contributions and signal agreement, per advisor confidence tier and overall."""
    metric_cols = (*RULE_COLUMNS, "signal_agreement")
    tier_totals = aggregate(
        scores,
        ["advisor_confidence"],
        "count(*) AS n",
        *(f"sum({name}) AS {name}" for name in metric_cols),
    )
    with_overall = tier_totals.selectExpr(
        f"explode(array(advisor_confidence, '{ALL_INVESTORS_LABEL}')) AS tier",
        "n",
        *metric_cols,
    )
    all_tiers = create_local_df(
        scores.sparkSession,
        [(tier,) for tier in (*CONFIDENCE_TIERS, ALL_INVESTORS_LABEL)],
        "tier STRING",
    )
    return aggregate(
        with_overall.unionByName(all_tiers, allowMissingColumns=True),
        ["tier AS advisor_confidence"],
        "coalesce(sum(n), 0) AS n_investors",
        *(f"sum({name}) / sum(n) AS {name}" for name in metric_cols),
    )


def summarize_score_distribution(labelled: DataFrame, score: str) -> DataFrame:
    """Return exact statistics of a score, per ``investor_risk_level`` and overall."""
    groups = (*INVESTOR_LEVELS, ALL_INVESTORS_LABEL)
    with_overall = labelled.selectExpr(
        f"explode(array(investor_risk_level, '{ALL_INVESTORS_LABEL}')) AS level", score
    )
    distributions = Distributions.by_group(with_overall, "level", groups, score)
    return build_statistics_table(
        labelled.sparkSession, distributions, groups
    ).selectExpr(
        "column_name AS investor_risk_level",
        "n_values AS n_investors",
        "min_value AS min_score",
        "q25",
        "q50",
        "q75",
        "max_value AS max_score",
        "mean_value AS mean_score",
        "std_value AS std_score",
    )
