"""Exploratory analysis of raw survey responses: missing values, duplicates, distributions and associations."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import melt
from riskloom.functions.sql import literal
from riskloom.operators import (
    association,
    correlation,
    distributions,
    profiling,
    survey,
)
from riskloom.runtime import materialize, resolve_output_dir, repartition_if_small
from riskloom.sources.sinks import write_sections
from riskloom.sources.tables import read_table
from riskloom.vocabulary import CATEGORICAL_ANSWERS, NUMERIC_ANSWERS

ANSWER_BINS = 25
AGE_BINS = 20
DENSITY_POINTS = 200


def survey_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and unparseable values per answer column, and rank the columns by their total."""
    return survey.build_missing_value_report(
        repartition_if_small(_read_responses(spark, data_dir), "response_id")
    )


def survey_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate responses under three comparisons: exact, trimmed, and trimmed and lowercased."""
    return survey.build_duplicate_report(
        repartition_if_small(_read_responses(spark, data_dir), "response_id")
    )


def survey_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts of the raw categorical answers to expose inconsistent spellings and missing values."""
    return _value_counts(_read_responses(spark, data_dir))


def survey_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate investment objective by gender and by preferred avenue, including zero-count combinations."""
    return _crosstabs(_read_responses(spark, data_dir), profiling.crosstabs)


def survey_crosstab_cells(
    spark: SparkSession, data_dir: str, *, against: str = "objective"
) -> DataFrame:
    """Cross-tabulate ``against`` with every other categorical answer, with expected counts and adjusted residuals.

    Only observed combinations get a row, so high-cardinality free text cannot inflate the result.
    """
    if against not in CATEGORICAL_ANSWERS:
        raise ValueError(f"{against!r} is not one of the categorical answers")
    other_columns = [name for name in CATEGORICAL_ANSWERS if name != against]
    return association.build_sparse_crosstabs(
        _read_responses(spark, data_dir), other_columns, against
    )


def survey_associations(
    spark: SparkSession, data_dir: str, *, against: str = "objective"
) -> DataFrame:
    """Compute chi-square, Cramer's V and mutual information between ``against`` and each other categorical answer."""
    return association.compute_association_statistics(
        survey_crosstab_cells(spark, data_dir, against=against)
    )


def survey_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of the parseable numeric answers."""
    return profiling.describe(
        _read_numeric_answers(spark, data_dir), NUMERIC_ANSWERS
    ).drop("n_missing")


def survey_numeric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among age and the seven ratings, using pairwise complete observations."""
    return correlation.compute_column_correlations(
        _read_numeric_answers(spark, data_dir), NUMERIC_ANSWERS
    )


def survey_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = ANSWER_BINS
) -> DataFrame:
    """Compute a histogram of each numeric answer, with equal-width bins from its minimum to its maximum."""
    return _histograms(_read_numeric_answers(spark, data_dir), bins)


def survey_age_density(
    spark: SparkSession, data_dir: str, *, points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate at evenly spaced ages, to overlay on the age histogram."""
    return distributions.estimate_kernel_density(
        survey.parse_numeric_answers(_read_responses(spark, data_dir), ["age"]),
        "age",
        points,
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw price bars and survey responses using approximate distinct counts.

    A string column is considered categorical if its distinct count is at most half the row count.
    """
    price_profile, survey_profile = (
        profiling.approx_profile_distinct_values(
            read_table(spark, data_dir, table_name)
        ).selectExpr(f"{literal(table_name)} AS table_name", "*")
        for table_name in ("price_bars", "survey_responses")
    )
    return price_profile.union(survey_profile)


def survey_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full exploratory report to ``survey_exploration/``, with one table per chart.

    Returns an index of the sections and their row counts.
    """
    responses = _read_responses(spark, data_dir)
    numeric_df = materialize(_read_numeric_answers(spark, data_dir))
    sections = {
        "columns": lambda: profiling.profile_distinct_values(
            responses, responses.drop("response_id").columns
        ),
        "gaps": lambda: survey.build_missing_value_report(responses),
        "repeats": lambda: survey.build_duplicate_report(
            repartition_if_small(responses, "response_id")
        ),
        "numeric_summary": lambda: profiling.describe(numeric_df, NUMERIC_ANSWERS),
        "value_counts": lambda: _value_counts(responses),
        "histograms": lambda: _histograms(numeric_df, ANSWER_BINS),
        "age_histogram": lambda: _histograms(numeric_df.select("age"), AGE_BINS),
        "age_density": lambda: distributions.estimate_kernel_density(
            numeric_df, "age", DENSITY_POINTS
        ),
        "correlations": lambda: correlation.compute_column_correlations(
            numeric_df, NUMERIC_ANSWERS
        ),
        "crosstabs": lambda: _crosstabs(responses, profiling.cell_counts),
    }
    return write_sections(
        spark, sections, f"{resolve_output_dir(spark, output_dir)}/survey_exploration"
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def _read_numeric_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.parse_numeric_answers(
        repartition_if_small(_read_responses(spark, data_dir), "response_id")
    )


def _value_counts(responses: DataFrame) -> DataFrame:
    counts = profiling.value_counts(responses, CATEGORICAL_ANSWERS)
    return counts.toDF("column_name", "answer", "n_responses", "response_share")


def _crosstabs(
    responses: DataFrame, crosstab_fn: Callable[..., DataFrame]
) -> DataFrame:
    crosstabs = crosstab_fn(responses, ("gender", "avenue"), "objective")
    return crosstabs.toDF("column_name", "answer", "objective", "n_responses")


def _histograms(numeric_df: DataFrame, bins: int) -> DataFrame:
    histograms = distributions.compute_large_group_histogram(
        melt(numeric_df, numeric_df.columns), "column_name", "value", bins
    )
    return histograms.withColumnRenamed("n", "n_values")


JOBS = (
    survey_missing_report,
    survey_duplicate_report,
    survey_value_counts,
    survey_crosstabs,
    survey_crosstab_cells,
    survey_associations,
    survey_numeric_summary,
    survey_numeric_correlation,
    survey_histograms,
    survey_age_density,
    approx_distinct_profile,
    survey_exploration_report,
)
