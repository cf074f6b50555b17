"""Parse and validate questionnaires submitted for scoring. Each payload is a JSON object of answers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskloom.frames import with_columns, with_columns_evaluated_once
from riskloom.functions.numbers import finite_or_null, parse_decimal
from riskloom.functions.sql import array_of, transform_columns
from riskloom.functions.text import strip, title_case
from riskloom.runtime import repartition_if_small
from riskloom.vocabulary import (
    ANSWERS,
    CATEGORICAL_ANSWERS,
    NUMERIC_ANSWERS,
    PREFERENCE_FEATURES,
)

# Keys that would leak the label, or the values it was derived from, to the classifier.
FORBIDDEN_KEYS = (
    "Investor_Risk_Level",
    "investor_risk_score",
    "investor_risk_score_raw",
    "signal_agreement",
    "advisor_confidence",
    *PREFERENCE_FEATURES,
)

IS_VALID = "verdict = 'valid'"

# Rejection reasons in evaluation order, each mapped to a SQL expression for the keys that fail the check.
_OFFENDING_KEYS = {
    "missing_key": f"array_except({array_of(ANSWERS)}, map_keys(members))",
    "forbidden_key": f"array_intersect(map_keys(members), {array_of(FORBIDDEN_KEYS)})",
    "unexpected_key": f"array_except(map_keys(members), {array_of(ANSWERS)})",
    "null_value": "map_keys(map_filter(members, (name, member) -> member IS NULL OR is_variant_null(member)))",
    "not_numeric": f"filter({array_of(NUMERIC_ANSWERS)}, (name, i) -> numbers[i] IS NULL)",
    "not_text": f"filter({array_of(CATEGORICAL_ANSWERS)}, name -> schema_of_variant(members[name]) != 'STRING')",
}


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, returning distinct (request_id, investor_id, payload) rows."""
    return repartition_if_small(
        requests_df.selectExpr("request_id", "investor_id", "payload").distinct(),
        "request_id",
    )


def validate(requests_df: DataFrame) -> DataFrame:
    """Validate payloads, adding a ``verdict``, the sorted ``offending_keys``, and the parsed ``numbers`` and ``texts``.

    The verdict is ``valid``, ``not_object`` or the name of the first failed key or value check.
    Numeric answers may be sent as strings. Unknown categories and out-of-range numbers are accepted.
    """
    # Spark's parser ignores trailing content after the first JSON value. To detect it, parse the payload as
    # the first element of an array and treat it as well formed only if the second element is its hash.
    wrapped_df = with_columns(
        requests_df,
        wrapped="try_parse_json(concat('[', payload, ',', xxhash64(payload), ']'))",
    )
    parsed_df = with_columns_evaluated_once(
        wrapped_df,
        members="""IF(try_variant_get(wrapped, '$[1]', 'BIGINT') = xxhash64(payload),
                      try_variant_get(wrapped, '$[0]', 'MAP<STRING, VARIANT>'), NULL)""",
    )
    cast_to_string = "try_cast(x AS STRING)"
    typed_df = with_columns_evaluated_once(
        parsed_df,
        numbers=transform_columns(
            _members(NUMERIC_ANSWERS),
            cast_to_string,
            parse_decimal("x"),
            finite_or_null("x"),
        ),
        texts=transform_columns(_members(CATEGORICAL_ANSWERS), cast_to_string),
    )
    rejection_cases = " ".join(
        f"WHEN size({keys}) > 0 THEN '{reason}'"
        for reason, keys in _OFFENDING_KEYS.items()
    )
    verdict_expr = f"CASE WHEN members IS NULL THEN 'not_object' {rejection_cases} ELSE 'valid' END"
    key_cases = " ".join(
        f"WHEN '{reason}' THEN sort_array({keys})"
        for reason, keys in _OFFENDING_KEYS.items()
    )
    return with_columns_evaluated_once(typed_df, verdict=verdict_expr).selectExpr(
        *requests_df.columns,
        "verdict",
        f"CASE verdict {key_cases} ELSE array() END AS offending_keys",
        "numbers",
        "texts",
    )


def get_invalid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the invalid requests with their payload and rejection reason."""
    return validated_df.where(f"NOT {IS_VALID}").drop("numbers", "texts")


def extract_valid_answers(validated_df: DataFrame, tidy: bool = False) -> DataFrame:
    """Return the valid requests with the payload flattened into one column per answer.

    If ``tidy`` is set, categorical answers are trimmed and title-cased to match the training data.
    """
    categories_expr = (
        f"transform(transform(texts, x -> {strip('x')}), x -> {title_case('x')})"
        if tidy
        else "texts"
    )
    answer_exprs = {name: f"numbers[{i}]" for i, name in enumerate(NUMERIC_ANSWERS)}
    answer_exprs |= {
        name: f"categories[{i}]" for i, name in enumerate(CATEGORICAL_ANSWERS)
    }
    return with_columns(
        validated_df.where(IS_VALID), categories=categories_expr
    ).selectExpr(
        "* EXCEPT (payload, verdict, offending_keys, numbers, texts, categories)",
        *(f"{answer_exprs[name]} AS {name}" for name in ANSWERS),
    )


def _members(names: Iterable[str]) -> list[str]:
    return [f"members['{name}']" for name in names]
