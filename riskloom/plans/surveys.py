"""Jobs that turn survey exports and raw responses into validated investor feature and training tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from riskloom.frames import with_columns
from riskloom.functions.sql import array_of, is_in, quoted
from riskloom.operators import profiling, risk_rules, survey
from riskloom.operators.quality import (
    count_rows,
    enforce_quality_checks,
    require_columns,
    require_numeric,
)
from riskloom.plans import inputs
from riskloom.runtime import materialize, resolve_output_dir, repartition_if_small
from riskloom.sources import survey_files
from riskloom.sources.sinks import write_json_summary, write_table
from riskloom.sources.tables import (
    TEXT_ANSWER_COLUMNS,
    TYPED_ANSWER_COLUMNS,
    read_table,
)
from riskloom.vocabulary import ANSWERS, NUMERIC_ANSWERS, PREFERENCE_FEATURES

FEATURE_COLUMNS = (*ANSWERS, *PREFERENCE_FEATURES)
NUMERIC_COLUMNS = (
    *NUMERIC_ANSWERS,
    *(name for name in PREFERENCE_FEATURES if name != "age_group"),
)

# Answer columns that the risk rules depend on.
RULE_ANSWERS = (
    "age",
    "stock_market",
    "duration",
    "objective",
    "expect",
    *survey.AVENUE_RATINGS,
)


@inputs.empty_on_insufficient_data("not_empty", schema=TEXT_ANSWER_COLUMNS)
def survey_files_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all survey exports into ``clean_survey/``, normalizing column order and header names.

    Records are deduplicated before values are trimmed, so records that differ only in whitespace are kept.
    Also writes a per-file report to ``survey_files/``, and row and missing-value counts to ``clean_survey.json``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    files = materialize(_read_split_files(spark, data_dir))
    report = write_table(_file_report(files), f"{output_root}/survey_files")
    (rows_before,) = report.selectExpr("coalesce(sum(n_records), 0)").first()
    enforce_quality_checks("the survey exports", not_empty=rows_before == 0)

    clean_df = write_table(
        survey.trim_answers(survey_files.explode_records(files).distinct()),
        f"{output_root}/clean_survey",
    )
    rows_after, missing_counts = _count_missing_values(clean_df)
    summary = {
        "rows_before": rows_before,
        "rows_after": rows_after,
        "missing_cells": missing_counts,
    }
    write_json_summary(spark, f"{output_root}/clean_survey.json", summary)
    return clean_df


def survey_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each survey export's acceptance status, missing answer columns and record count."""
    return _file_report(_read_split_files(spark, data_dir))


@inputs.empty_on_insufficient_data(
    "not_empty",
    schema=f"response_id BIGINT, {TYPED_ANSWER_COLUMNS}, total_investment_score DOUBLE, preferred_safe_assets DOUBLE, "
    "preferred_market_assets DOUBLE, investment_diversification_score INT, age_group STRING",
)
def investor_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize raw responses for rules and models, and add rating sums, a diversification count and an age group.

    Responses are deduplicated after cleaning. The table is written to ``investor_features/``, along with
    a missing-value summary.
    """
    responses = read_table(spark, data_dir, "survey_responses")
    return publish_features(
        responses, f"{resolve_output_dir(spark, output_dir)}/investor_features"
    )


@inputs.empty_on_insufficient_data(
    "not_empty",
    "no_empty_columns",
    schema="column_name STRING, column_no INT, is_engineered BOOLEAN, n_rows BIGINT, n_missing BIGINT, "
    "n_distinct BIGINT, is_category BOOLEAN",
)
def investor_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the investor features, write them to ``investor_training/``, and profile the written columns."""
    features = materialize(
        survey.investor_features(read_table(spark, data_dir, "survey_responses"))
    )
    training_df = publish_training_table(
        features, f"{resolve_output_dir(spark, output_dir)}/investor_training"
    )
    return profiling.profile_distinct_values(training_df, FEATURE_COLUMNS).selectExpr(
        "column_name",
        "column_no",
        f"{is_in('column_name', PREFERENCE_FEATURES)} AS is_engineered",
        "* EXCEPT (column_name, column_no)",
    )


def partial_survey_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_path: str | None = None,
) -> DataFrame:
    """Score survey exports with the eight risk rules, allowing missing columns and listing them with each score.

    Each export is treated as a separate survey, and a missing answer contributes 0. ``partial_survey_files/``
    lists each file's missing columns and whether it was skipped. If ``features_path`` is given, that Parquet
    feature table is scored instead and its columns are preserved. Scores are written to ``partial_survey_scores/``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    if features_path:
        input_df = spark.read.parquet(features_path).drop(
            "absent_columns", *risk_rules.RULE_COLUMNS, *risk_rules.SCORE_COLUMNS
        )
        features, absent_columns = risk_rules.add_missing_rule_inputs(input_df)
        passthrough_columns = [
            *map(quoted, input_df.columns),
            f"CAST({array_of(absent_columns)} AS ARRAY<STRING>) AS absent_columns",
        ]
    else:
        absent_columns = (
            f"sort_array(array_intersect(missing_answers, {array_of(RULE_ANSWERS)}))"
        )
        files = materialize(
            with_columns(
                _read_split_files(spark, data_dir, partial=True),
                absent_columns=absent_columns,
            )
        )
        report = files.select("file_id", "accepted", "absent_columns", "n_records")
        write_table(report, f"{output_root}/partial_survey_files")
        passthrough_columns = ["file_id", "record_no", "absent_columns"]
        standardized_df = survey.standardise_per_survey(
            survey_files.explode_records(files, *passthrough_columns), "file_id"
        )
        features = survey.with_preference_features(standardized_df)
    scores = risk_rules.with_rule_scores(features).selectExpr(
        *passthrough_columns, *risk_rules.SCORE_COLUMNS
    )
    return write_table(scores, f"{output_root}/partial_survey_scores")


def publish_features(responses: DataFrame, path: str) -> DataFrame:
    """Derive the investor features and, if the quality checks pass, write them with a missing-value summary."""
    require_columns(responses, ("response_id", *ANSWERS), "the survey responses")
    observation = Observation()
    standardized_df = survey.standardise(responses).observe(
        observation, expr("count(*) AS n_rows")
    )
    features = materialize(survey.with_preference_features(standardized_df))
    n_rows, missing_counts = _count_missing_values(features)
    enforce_quality_checks(
        "the investor features",
        not_empty=n_rows == 0,
        same_row_count=n_rows and abs(n_rows - observation.get["n_rows"]),
    )
    written_df = write_table(features, path)
    write_json_summary(
        responses.sparkSession,
        f"{path}.json",
        {"n_rows": n_rows, "missing_cells": missing_counts},
    )
    return written_df


def publish_training_table(features: DataFrame, path: str) -> DataFrame:
    """Write investor features with answer columns first and derived columns last, if all quality checks pass.

    Null values are allowed, but an all-null column fails validation.
    """
    dataset_name = "the investor training table"
    require_columns(features, ("response_id", *FEATURE_COLUMNS), dataset_name)
    training_df = features.selectExpr("response_id", *FEATURE_COLUMNS)
    require_numeric(training_df, NUMERIC_COLUMNS, dataset_name)
    not_null_conditions = {name: f"{name} IS NOT NULL" for name in FEATURE_COLUMNS}
    counts = count_rows(training_df, not_null_conditions, ANSWERS)
    enforce_quality_checks(
        dataset_name,
        not_empty=counts["n_rows"] == 0,
        no_duplicate_rows=counts["n_repeats"],
        no_empty_columns=sum(counts[name] == 0 for name in FEATURE_COLUMNS),
    )
    written_df = write_table(training_df, path)
    enforce_quality_checks(
        dataset_name, same_row_count=abs(written_df.count() - counts["n_rows"])
    )
    return written_df


def _read_split_files(
    spark: SparkSession, data_dir: str, partial: bool = False
) -> DataFrame:
    return survey_files.split_survey_files(
        repartition_if_small(read_table(spark, data_dir, "survey_files"), "file_id"),
        partial,
    )


def _file_report(files: DataFrame) -> DataFrame:
    return files.selectExpr("file_id", "accepted", "missing_answers", "n_records")


def _count_missing_values(df: DataFrame) -> tuple[int, dict[str, int]]:
    counts = count_rows(df, {name: f"{name} IS NULL" for name in df.columns})
    return counts.pop("n_rows"), counts


JOBS = (
    survey_files_clean,
    survey_files_report,
    investor_features,
    investor_training_table,
    partial_survey_scores,
)
