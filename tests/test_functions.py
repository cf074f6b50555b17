"""Unit tests for scalar SQL functions."""

from datetime import UTC, date, datetime

import numpy as np
import pytest

from riskloom.frames import create_local_df
from riskloom.functions import answers, draws, numbers, text
from riskloom.functions.sql import literal


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, value_type="STRING"):
        df = create_local_df(spark, [(value,) for value in values], f"x {value_type}")
        return dict(
            zip(values, (row[0] for row in df.selectExpr(expression).collect()))
        )

    return evaluate_expression


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash \\n \\u0041",
        "${spark.app.name}",
        "100\\%",
        "\n\0é\U0001f600",
        0.1,
        -1e-300,
        2**62,
    ]
    values += [float("inf"), True, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    expected = {
        "\t\xa0 a  b\u3000\r\n": "a  b",
        " ": "",
        "\u200bx": "\u200bx",
        None: None,
    }
    assert evaluate(text.strip("x"), expected) == expected


def test_title_case_capitalizes_after_any_non_letter(evaluate):
    texts = [
        "1-3 years",
        "o'neil/mcDONALD",
        "ÉPARGNE  sûre",
        "радио",
        "a_b 2nd",
        " x ",
        "",
        "Already Fine",
        "10%-20%",
    ]
    assert evaluate(text.title_case("x"), texts) == {
        value: value.title() for value in texts
    }


def test_snake_case_normalizes_header_variants(evaluate):
    headers = [
        "Mutual_Funds",
        " MUTUAL \t FUNDS ",
        "Mutual funds *",
        "\ufeffmutual funds?",
    ]
    assert set(evaluate(text.snake_case("x"), headers).values()) == {"mutual_funds"}


def test_number_parsing_accepts_only_finite_decimals(evaluate):
    expected = {"1": 1.0, "\xa0-2.5e1\t": -25.0, "+.5": 0.5, "5.": 5.0}
    expected |= dict.fromkeys(
        ["", ".", "1.5d", "1f", "0x1p3", "NaN", "inf", "1e999", "1 2", "1,5", "٣", None]
    )
    assert (
        evaluate(numbers.finite_or_null(numbers.parse_decimal("x")), expected)
        == expected
    )


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(evaluate):
    expected = {"2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        [
            "2025-02-29",
            "2025-1-2",
            "2025-01-02 ",
            "2025-01-02\n",
            "2025",
            "0000-01-01",
            None,
        ]
    )
    assert evaluate(numbers.parse_iso_date("x"), expected) == expected


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert evaluate(numbers.utc_date("x"), timestamps, "TIMESTAMP") == {
        ts: ts.date() for ts in timestamps
    }


@pytest.mark.parametrize("bits", [8, 32])
def test_magnitude_buckets_preserve_order(evaluate, bits):
    magnitudes = [
        5e-324,
        1e-300,
        0.5,
        float(np.nextafter(1, 0)),
        1.0,
        float(np.nextafter(1, 2)),
        255.0,
        256.0,
        1.7e308,
    ]
    values = sorted([0.0, *magnitudes, *(-magnitude for magnitude in magnitudes)])
    buckets = list(
        evaluate(numbers.magnitude_bucket("x", bits), values, "DOUBLE").values()
    )
    assert buckets == sorted(buckets)
    assert buckets.count(0) == 1
    assert buckets[-1] - buckets[0] < 2 ** (bits + 12)


def test_duration_class_uses_years_then_falls_back_to_keywords(evaluate):
    expected = {
        "Less Than 1 Year": "short",
        "3-5 Years": "short",
        "4 years": "medium",
        "5": "long",
        "MORE THAN 1 year": "long",
        "long, 2 years": "short",
        "greater": "unknown",
        "short or long": "long",
        "Short": "short",
        "moderate": "medium",
        None: "unknown",
    }
    assert evaluate(answers.duration_class("x"), expected) == expected


def test_growth_keywords_take_precedence_over_income_keywords(evaluate):
    expected = {
        "income and GROWTH": "growth",
        "Savings": "income",
        "wealth  creation": "unknown",
        None: "unknown",
    }
    assert evaluate(answers.objective_class("x"), expected) == expected


def test_hyphen_is_parsed_as_minus_sign_unless_range_aware(evaluate):
    texts = ["20%-30%", "10 - 20", "-4", "lots", None]
    assert list(evaluate(answers.expected_return("x"), texts).values()) == [
        -5,
        15,
        -4,
        0,
        0,
    ]
    assert list(
        evaluate(answers.expected_return("x", range_aware=True), texts).values()
    ) == [25, 15, -4, 0, 0]
    assert evaluate(answers.duration_class("x", range_aware=True), ["3-5 Years"]) == {
        "3-5 Years": "long"
    }


def test_age_group_upper_bounds_are_inclusive(evaluate):
    expected = {
        -0.1: None,
        0.0: "Young",
        25.0: "Young",
        25.5: "Adult",
        50.0: "Adult",
        150.0: "Senior",
        151.0: None,
    }
    assert evaluate(answers.age_group("x"), expected, "DOUBLE") == expected


def test_standard_normal_is_deterministic_by_key_regardless_of_partitioning(spark):
    def draw_samples(n_partitions, seed):
        ids_df = spark.range(20_000, numPartitions=n_partitions)
        return (
            ids_df.selectExpr(draws.standard_normal(["id"], seed, "test"))
            .toArrow()[0]
            .to_numpy()
        )

    samples = draw_samples(1, 42)
    assert np.array_equal(samples, draw_samples(7, 42))
    assert abs(samples.mean()) < 0.03 and abs(samples.std() - 1) < 0.03
    assert np.mean(np.abs(samples) > 1.96) == pytest.approx(0.05, abs=0.01)
    assert abs(np.corrcoef(samples, draw_samples(1, 43))[0, 1]) < 0.03
    assert abs(np.corrcoef(samples[1:], samples[:-1])[0, 1]) < 0.03
