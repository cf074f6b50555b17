"""Jobs that compute rule-based investor risk scores and assign labels by score tercile."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate
from riskloom.operators import distributions, risk_rules, survey
from riskloom.operators.quality import (
    count_rows,
    enforce_quality_checks,
    is_missing_expr,
    require_columns,
)
from riskloom.operators.risk_rules import (
    NOISE_STDDEV,
    RULE_COLUMNS,
    SCORE_COLUMNS,
    CutPoints,
)
from riskloom.plans import inputs
from riskloom.plans.surveys import FEATURE_COLUMNS
from riskloom.runtime import run_concurrently, materialize, resolve_output_dir
from riskloom.sources.sinks import write_json_summary, write_table
from riskloom.sources.tables import read_table
from riskloom.vocabulary import ANSWERS, INVESTOR_LEVELS, SEED

SCORE_BINS = 20
LABEL_COLUMN = "investor_risk_level"


def survey_text_classes(
    spark: SparkSession, data_dir: str, *, range_aware: bool = False
) -> DataFrame:
    """Return the parsed values of the three text answers used by the scoring rules.

    Duration is classified as short, medium or long, and objective as growth or income. Expected return is
    the mean of the numbers in the answer.
    """
    classified_df = risk_rules.with_text_classes(
        read_table(spark, data_dir, "survey_responses"), range_aware
    )
    return classified_df.selectExpr(
        "response_id", "duration_class", "objective_class", "expected_return"
    )


def investor_rule_scores(
    spark: SparkSession, data_dir: str, *, range_aware: bool = False
) -> DataFrame:
    """Break down each investor's risk score by rule so that labels can be audited.

    The total score is dampened when rules conflict, and ``advisor_confidence`` indicates how strongly
    they agree.
    """
    return inputs.load_rule_scores(spark, data_dir, range_aware).selectExpr(
        "response_id", *RULE_COLUMNS, *SCORE_COLUMNS
    )


def rule_contribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's mean contribution to show which rules dominate the score.

    Returns one row per advisor confidence tier, plus an overall row.
    """
    return risk_rules.summarize_rule_contributions(
        inputs.load_rule_scores(spark, data_dir)
    )


def investor_tercile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label investors Conservative, Moderate or Aggressive by tercile of the noise-free rule score.

    The cut points are exact quantiles and are included in every row. Tied scores get the same label, so
    the terciles may differ in size.
    """
    return _label_rule_scores(spark, data_dir, risk_rules.tercile_cuts)


def approx_tercile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label investors by rule score tercile, using approximate quantiles from a single-pass sketch."""
    return _label_rule_scores(spark, data_dir, risk_rules.approx_tercile_cuts)


def risk_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max, quartiles, mean and standard deviation of the noise-free rule score, per tercile and overall."""
    return risk_rules.summarize_score_distribution(
        investor_tercile_labels(spark, data_dir), "rule_score"
    )


def risk_score_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = SCORE_BINS
) -> DataFrame:
    """Compute a histogram of the noise-free rule score per tercile, with bins spanning each tercile's own range."""
    labelled_df = investor_tercile_labels(spark, data_dir)
    histogram_df = distributions.compute_large_group_histogram(
        labelled_df, LABEL_COLUMN, "rule_score", bins
    )
    return histogram_df.withColumnRenamed("n", "n_investors")


def range_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count noise-free label changes when the hyphen in ``3-5 Years`` is parsed as a range separator instead of a minus sign."""
    features_df = survey.investor_features(
        read_table(spark, data_dir, "survey_responses")
    )
    baseline_df = risk_rules.with_rule_scores(features_df).selectExpr(
        *features_df.columns, "rule_score AS usual"
    )
    comparison_df = materialize(
        risk_rules.with_rule_scores(baseline_df, range_aware=True).selectExpr(
            "usual", "rule_score AS aware"
        )
    )
    level_exprs = (
        f"{risk_rules.risk_level(score_col, risk_rules.tercile_cuts(comparison_df, score_col))} AS {label_col}"
        for score_col, label_col in (
            ("usual", LABEL_COLUMN),
            ("aware", "range_aware_level"),
        )
    )
    return aggregate(
        comparison_df,
        level_exprs,
        "count(*) AS n_investors",
        "avg(aware - usual) AS mean_score_change",
    )


@inputs.empty_on_insufficient_data(
    "not_empty",
    "three_labels",
    schema="response_id BIGINT, raw_score DOUBLE, signal_agreement DOUBLE, advisor_confidence STRING, "
    "rule_score DOUBLE, behavioral_noise DOUBLE, investor_risk_score DOUBLE, investor_risk_level STRING",
)
def investor_risk_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    noise: float = NOISE_STDDEV,
    seed: int = SEED,
) -> DataFrame:
    """Generate training labels from terciles of the rule score after adding random noise.

    The noise models behaviour that the questionnaire does not capture. Writes features, scores and labels to
    ``labelled_investors/``, along with a JSON summary of cut points and counts.
    """
    features_df = materialize(
        survey.investor_features(read_table(spark, data_dir, "survey_responses"))
    )
    labelled_df = publish_labels(
        features_df,
        f"{resolve_output_dir(spark, output_dir)}/labelled_investors",
        noise,
        seed,
    )
    return labelled_df.selectExpr(
        "response_id",
        *SCORE_COLUMNS,
        "behavioral_noise",
        "investor_risk_score",
        LABEL_COLUMN,
    )


def publish_labels(
    features_df: DataFrame, path: str, noise: float = NOISE_STDDEV, seed: int = SEED
) -> DataFrame:
    """Score and label materialized investor features, and write the result if the input and output quality checks pass."""
    spark = features_df.sparkSession
    score_col = "investor_risk_score"
    require_columns(
        features_df, ("response_id", *FEATURE_COLUMNS), "the investors to label"
    )
    scored_df = risk_rules.with_behavioral_noise(
        risk_rules.with_rule_scores(features_df), noise, seed
    ).drop(*RULE_COLUMNS)
    input_counts, scored_df = run_concurrently(
        spark,
        lambda: count_rows(features_df, {}, ANSWERS),
        lambda: materialize(scored_df),
    )
    enforce_quality_checks(
        "the investors to label",
        not_empty=input_counts["n_rows"] == 0,
        no_duplicate_rows=input_counts["n_repeats"],
    )

    cut_points = risk_rules.tercile_cuts(scored_df, score_col)
    labelled_df = scored_df.selectExpr(
        "*", f"{risk_rules.risk_level(score_col, cut_points)} AS {LABEL_COLUMN}"
    )
    level_conditions = {
        level: f"{LABEL_COLUMN} = '{level}'" for level in INVESTOR_LEVELS
    }
    output_counts = count_rows(
        labelled_df,
        {
            "gaps": f"{is_missing_expr(labelled_df, score_col)} OR {LABEL_COLUMN} IS NULL",
            **level_conditions,
        },
    )
    enforce_quality_checks(
        "the labelled investors",
        same_row_count=abs(output_counts["n_rows"] - input_counts["n_rows"]),
        no_missing_label=output_counts["gaps"],
        three_labels=sum(output_counts[level] == 0 for level in INVESTOR_LEVELS),
    )
    published_df, distribution = run_concurrently(
        spark,
        lambda: write_table(labelled_df, path),
        lambda: risk_rules.summarize_score_distribution(
            labelled_df, score_col
        ).collect(),
    )
    write_json_summary(
        spark,
        f"{path}.json",
        {"cuts": cut_points, "scores": [row.asDict() for row in distribution]},
    )
    return published_df


def _label_rule_scores(
    spark: SparkSession,
    data_dir: str,
    compute_cut_points: Callable[[DataFrame, str], CutPoints],
) -> DataFrame:
    scores_df = materialize(
        inputs.load_rule_scores(spark, data_dir).selectExpr("response_id", "rule_score")
    )
    return risk_rules.with_risk_levels(
        scores_df, "rule_score", compute_cut_points(scores_df, "rule_score")
    )


JOBS = (
    survey_text_classes,
    investor_rule_scores,
    rule_contribution_summary,
    investor_tercile_labels,
    approx_tercile_labels,
    risk_score_distribution,
    risk_score_histogram,
    range_reading_audit,
    investor_risk_labels,
)
