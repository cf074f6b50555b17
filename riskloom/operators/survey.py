"""Standardise raw survey responses and derive preference features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.frames import (
    aggregate,
    create_local_df,
    melt,
    with_columns,
    with_columns_evaluated_once,
)
from riskloom.functions import answers
from riskloom.functions.numbers import finite_or_null, is_finite, parse_decimal
from riskloom.functions.sql import (
    transform_columns,
    literal,
    lookup,
    is_in,
    explode_rows,
    total,
)
from riskloom.functions.text import equals_any_word, strip, title_case
from riskloom.operators.profiling import aggregate_summary_rows
from riskloom.runtime import repartition_if_small
from riskloom.vocabulary import ANSWERS, CATEGORICAL_ANSWERS, NUMERIC_ANSWERS

# Accepted yes/no variants and their canonical values.
YES_NO_MAPPING = {
    "Yes": "Yes",
    "Y": "Yes",
    "True": "Yes",
    "No": "No",
    "N": "No",
    "False": "No",
}

# Rating columns for investment avenues, and the subset considered safe assets.
AVENUE_RATINGS = (
    "mutual_funds",
    "equity_market",
    "government_bonds",
    "fixed_deposits",
    "ppf",
    "gold",
)
SAFE_RATINGS = ("government_bonds", "fixed_deposits", "ppf")

_NUMBER_PARSE_STEPS = (parse_decimal("x"), finite_or_null("x"))


def trim_answers(responses: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from every answer column."""
    passthrough_cols = [name for name in responses.columns if name not in ANSWERS]
    trimmed_df = with_columns(responses, cells=transform_columns(ANSWERS, strip("x")))
    return trimmed_df.selectExpr(
        *passthrough_cols, *(f"cells[{i}] AS {name}" for i, name in enumerate(ANSWERS))
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses on the answer columns, keeping the lowest ``response_id``."""
    return aggregate(responses, ANSWERS, "min(response_id) AS response_id").selectExpr(
        "response_id", *ANSWERS
    )


def parse_numeric_answers(
    responses: DataFrame, columns: Sequence[str] = NUMERIC_ANSWERS
) -> DataFrame:
    """Select the given answer columns and parse them as finite doubles. Invalid values become null."""
    parsed_df = with_columns_evaluated_once(
        responses, numbers=transform_columns(columns, *_NUMBER_PARSE_STEPS)
    )
    return parsed_df.selectExpr(
        *(f"numbers[{i}] AS {name}" for i, name in enumerate(columns))
    )


def detect_yes_no_columns(responses: DataFrame) -> list[str]:
    """Return the categorical columns whose non-blank values are all yes/no variants."""
    flags_df = responses.selectExpr(
        *(
            f"bool_and({equals_any_word(name, ['', *YES_NO_MAPPING])})"
            for name in CATEGORICAL_ANSWERS
        )
    )
    return [
        name
        for name, is_yes_no in zip(CATEGORICAL_ANSWERS, flags_df.first())
        if is_yes_no
    ]


def standardise(responses: DataFrame) -> DataFrame:
    """Cast, trim and title-case the answers, then deduplicate the normalised responses.

    Blank strings and unparseable numbers become null. Variants such as ``Y`` and ``true`` are mapped
    to Yes and No, but only in columns that contain no other values.
    """
    parsed_df, answer_exprs = _parse_cells(
        repartition_if_small(responses, "response_id")
    )
    answer_exprs |= {
        name: lookup(answer_exprs[name], YES_NO_MAPPING)
        for name in detect_yes_no_columns(responses)
    }
    return deduplicate_responses(
        parsed_df.selectExpr(
            "response_id", *(f"{answer_exprs[name]} AS {name}" for name in ANSWERS)
        )
    )


def standardise_per_survey(responses: DataFrame, survey_col: str) -> DataFrame:
    """Standardise many small surveys, detecting yes/no columns per survey. Unlike ``standardise``, keep duplicates."""
    parsed_df, answer_exprs = _parse_cells(responses)
    for name in CATEGORICAL_ANSWERS:
        is_yes_no = f"bool_and({equals_any_word(name, ['', *YES_NO_MAPPING])}) OVER (PARTITION BY {survey_col})"
        answer_exprs[name] = (
            f"IF({is_yes_no}, {lookup(answer_exprs[name], YES_NO_MAPPING)}, {answer_exprs[name]})"
        )
    return parsed_df.selectExpr(
        *(f"{answer_exprs.get(name, name)} AS {name}" for name in responses.columns)
    )


def with_preference_features(standardised_df: DataFrame) -> DataFrame:
    """Add the five preference features to standardised responses. Null ratings count as 0 in the sums."""
    return with_columns(
        standardised_df,
        total_investment_score=total(
            f"coalesce({rating}, 0)" for rating in AVENUE_RATINGS
        ),
        preferred_safe_assets=total(
            f"coalesce({rating}, 0)" for rating in SAFE_RATINGS
        ),
        preferred_market_assets="equity_market + IF(stock_market = 'Yes', 1, 0)",
        investment_diversification_score=total(
            f"IF({rating} > 0, 1, 0)" for rating in AVENUE_RATINGS
        ),
        age_group=answers.age_group("age"),
    )


def investor_features(responses: DataFrame) -> DataFrame:
    """Standardise raw responses and add the preference features."""
    return with_preference_features(standardise(responses))


def build_missing_value_report(responses: DataFrame) -> DataFrame:
    """Count null, blank and unparseable values per answer column, and rank the columns by total missing."""
    is_blank = f"{strip('value')} = ''"
    is_present = f"IF({is_in('column_name', NUMERIC_ANSWERS)}, {is_finite(parse_decimal('value'))}, NOT {is_blank})"
    flags_df = melt(responses, ANSWERS).selectExpr(
        "column_name",
        "value IS NULL AS is_null",
        f"{is_blank} AS is_blank",
        f"{is_present} AS is_present",
    )
    column_names_df = create_local_df(
        responses.sparkSession, [(name,) for name in ANSWERS], "column_name STRING"
    )
    missing_counts_df = aggregate(
        flags_df.unionByName(column_names_df, allowMissingColumns=True),
        ["column_name"],
        *(
            f"count_if(is_{status}) AS n_{status}"
            for status in ("null", "blank", "present")
        ),
        "count(is_null) - count_if(is_present) AS n_missing",
    )
    sorted_counts_expr = "sort_array(collect_list(struct(n_present, column_name, n_null, n_blank, n_missing)))"
    return missing_counts_df.selectExpr(
        f"posexplode({sorted_counts_expr}) AS (place, gaps)"
    ).selectExpr(
        "gaps.column_name",
        "gaps.n_null",
        "gaps.n_blank",
        "gaps.n_missing - gaps.n_null - gaps.n_blank AS n_unreadable",
        "gaps.n_missing",
        "place + 1 AS missing_rank",
        "gaps.n_present = 0 AS all_missing",
    )


def build_duplicate_report(responses: DataFrame) -> DataFrame:
    """Count duplicate responses under three comparisons: exact, trimmed, and trimmed and lowercased."""
    comparisons = {
        "exact": "cells",
        "trimmed": "trimmed",
        "lowercased": "transform(trimmed, x -> lower(x))",
    }
    variants_df = responses.selectExpr(
        f"{transform_columns(ANSWERS)} AS cells",
        f"{transform_columns(ANSWERS, strip('x'))} AS trimmed",
    ).selectExpr(
        explode_rows(
            {"comparison": literal(name), "questionnaire": expr}
            for name, expr in comparisons.items()
        )
    )

    def build_metric_exprs(comparison: str) -> dict[str, str]:
        group_size = f"IF(comparison = '{comparison}', n, NULL)"
        return {
            "comparison": literal(comparison),
            "n_rows": f"coalesce(sum({group_size}), 0)",
            "n_distinct": f"count({group_size})",
            "n_duplicates": f"coalesce(sum({group_size}), 0) - count({group_size})",
            "n_repeated": f"count_if({group_size} > 1)",
            "largest_group": f"coalesce(max({group_size}), 0)",
        }

    group_counts_df = aggregate(
        variants_df, ["comparison", "questionnaire"], "count(*) AS n"
    )
    return aggregate_summary_rows(group_counts_df, map(build_metric_exprs, comparisons))


def _parse_cells(responses: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the responses with arrays of parsed values added, and the SQL expression that extracts each answer."""
    parsed_df = with_columns(
        responses,
        numbers=transform_columns(NUMERIC_ANSWERS, *_NUMBER_PARSE_STEPS),
        texts=transform_columns(
            CATEGORICAL_ANSWERS, strip("x"), f"IF(x = '', NULL, {title_case('x')})"
        ),
    )
    numeric_exprs = {name: f"numbers[{i}]" for i, name in enumerate(NUMERIC_ANSWERS)}
    return parsed_df, numeric_exprs | {
        name: f"texts[{i}]" for i, name in enumerate(CATEGORICAL_ANSWERS)
    }
