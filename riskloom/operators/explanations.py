"""Feature rankings, waterfalls and text explanations for predictions with an ``impacts`` or ``surrogate`` array.

A prediction's attributions are stored in a single row, so ranking them needs no window or shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns, with_columns_evaluated_once
from riskloom.functions.sql import array_of, lookup
from riskloom.functions.text import format_percent
from riskloom.operators.portfolios import STOCKS_PCT

N_TOP_FEATURES = 5
N_REASONS = 3
DECIMALS = 4
ALL_REQUESTS_LABEL = "All"

ROUNDED_SURROGATE = f"transform(surrogate, s -> struct(s.feature, s.bin_no, round(s.weight, {DECIMALS}) AS weight, s.bin_condition))"


def with_top_impacts(
    predictions: DataFrame, features: Sequence[str], top_n: int = N_TOP_FEATURES
) -> DataFrame:
    """Add the ``top_n`` features with the largest ``positive`` and ``negative`` impacts. Ties keep feature order."""

    def top_impacts_expr(sign: int) -> str:
        signed_impacts = f"transform(impacts, (impact, i) -> struct({-sign} * impact AS pull, i AS i, impact AS impact))"
        top_impacts = (
            f"slice(sort_array(filter({signed_impacts}, e -> e.pull < 0)), 1, {top_n})"
        )
        entry_expr = f"struct({array_of(features)}[e.i] AS feature, round(e.impact, {DECIMALS}) AS impact)"
        return f"transform({top_impacts}, e -> {entry_expr})"

    return with_columns_evaluated_once(
        predictions, positive=top_impacts_expr(1), negative=top_impacts_expr(-1)
    )


def sort_by_abs_impact_expr(features: Sequence[str]) -> str:
    """Build an array of structs with feature, index ``i`` and impact, by descending absolute impact, then name."""
    entry_expr = f"struct(-abs(impact) AS pull, {array_of(features)}[i] AS feature, i AS i, impact AS impact)"
    return f"sort_array(transform(impacts, (impact, i) -> {entry_expr}))"


def build_waterfall(
    predictions: DataFrame, features: Sequence[str], base_values: Mapping[str, float]
) -> DataFrame:
    """Return one row per request and feature, accumulating from the class's base value to the predicted probability."""
    with_steps = with_columns_evaluated_once(
        predictions,
        steps=sort_by_abs_impact_expr(features),
        base_value=lookup("risk_level", base_values),
    )
    cumsum_expr = "aggregate(steps, array(base_value), (sums, s) -> array_append(sums, element_at(sums, -1) + s.impact))"
    steps = with_columns_evaluated_once(with_steps, running=cumsum_expr).selectExpr(
        "*", "posexplode(steps) AS (place, step)"
    )
    return steps.selectExpr(
        "request_id",
        "step.feature",
        "risk_level",
        "feature_values[step.i] AS feature_value",
        "step.impact",
        "base_value",
        "place + 1 AS step_no",
        "running[place + 1] AS running_value",
    )


def compute_global_importance(
    predictions: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean and mean absolute impact, ranked per predicted risk level and over all requests."""
    impacts = predictions.selectExpr(
        f"explode(array(risk_level, '{ALL_REQUESTS_LABEL}')) AS risk_level", "impacts"
    ).selectExpr("risk_level", "posexplode(impacts) AS (i, impact)")
    mean_impacts = aggregate(
        impacts,
        ["risk_level", f"{array_of(features)}[i] AS feature"],
        "count(*) AS n_requests",
        "avg(impact) AS mean_impact",
        "avg(abs(impact)) AS mean_abs_impact",
    )
    rank_expr = "row_number() OVER (PARTITION BY risk_level ORDER BY mean_abs_impact DESC, feature)"
    return with_columns(mean_impacts, feature_rank=rank_expr)


def with_explainer_agreement(
    predictions: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add both explainers' top features, the size of their overlap and whether they rank the same feature first."""
    with_top_features = with_columns(
        predictions,
        shapley_features=f"slice({sort_by_abs_impact_expr(features)}.feature, 1, {N_TOP_FEATURES})",
        surrogate_features="surrogate.feature",
    )
    return with_columns(
        with_top_features,
        n_shared="size(array_intersect(shapley_features, surrogate_features))",
        same_top="shapley_features[0] = surrogate_features[0]",
    )


def with_reasons(predictions: DataFrame, captions: Mapping[str, str]) -> DataFrame:
    """Add the top features' captions as ``reasons_for`` and ``reasons_against``, and a text ``explanation``."""

    def captions_expr(impacts_col: str) -> str:
        return f"transform(slice({impacts_col}, 1, {N_REASONS}), e -> {lookup('e.feature', captions)})"

    def format_reasons(reasons_col: str) -> str:
        return (
            f"IF(size({reasons_col}) = 0, 'nothing', array_join({reasons_col}, '; '))"
        )

    return with_columns(
        with_columns(
            predictions,
            reasons_for=captions_expr("positive"),
            reasons_against=captions_expr("negative"),
        ),
        explanation=f"""format_string('Your answers point to %s. Supporting this: %s. Opposing it: %s.',
            risk_level, {format_reasons("reasons_for")}, {format_reasons("reasons_against")})""",
    )


def surrogate_sentence_expr(captions: Mapping[str, str]) -> str:
    """Build an expression that formats ``feature``, ``weight`` and ``risk_level`` as a sentence."""
    effect_expr = "CASE WHEN weight > 0 THEN 'raised' WHEN weight < 0 THEN 'lowered' ELSE 'did not change' END"
    return f"""format_string('Your answer on "%s" %s the chance of %s.',
        {lookup("feature", captions)}, {effect_expr}, risk_level)"""


def with_summary(assessments: DataFrame, captions: Mapping[str, str]) -> DataFrame:
    """Add ``stocks_pct``, the top positive feature with its caption, and a ``summary`` for the investor."""
    with_top_feature = with_columns(
        assessments, stocks_pct=STOCKS_PCT, top_feature="get(positive, 0).feature"
    )
    return with_columns(
        with_columns(with_top_feature, top_caption=lookup("top_feature", captions)),
        summary=f"""concat_ws(' ',
            format_string('Your profile is %s (confidence %s).', risk_level, {format_percent("confidence")}),
            format_string('You named %s as your aim and %s as your favourite way to invest.', objective, avenue),
            format_string('We suggest holding %d%% in stocks, over a horizon of %s.', stocks_pct, investment_horizon),
            concat('What spoke most for this profile: ', top_caption, '.'))""",
    )
