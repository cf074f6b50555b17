"""Job tests on small input tables. All expected values are derived by hand, not from program output."""

from datetime import date
from math import sqrt
from statistics import NormalDist

import pytest

from riskloom.plans import (
    investor_labels,
    model_metrics,
    portfolios,
    price_exploration,
    prices,
    stock_risk,
    survey_exploration,
)
from riskloom.vocabulary import ANSWERS
from tests.samples import FIRST_DAY, bar, history, prediction, response
from tests.support import write_tables

AGG = "Aggressive"
CON = "Conservative"
MOD = "Moderate"
LOW, HIGH = "Low Risk", "High Risk"


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job and compares the selected columns with the expected rows.

    Output rows are sorted by those columns, and dates are converted to day offsets from ``FIRST_DAY``.
    """

    def assert_job_output(job, columns, expected, where="true"):
        rows = (
            job(spark, str(tmp_path))
            .where(where)
            .select(*columns.split())
            .orderBy(*columns.split())
            .collect()
        )
        actual = [
            tuple((x - FIRST_DAY).days if isinstance(x, date) else x for x in row)
            for row in rows
        ]
        assert actual == [pytest.approx(row) for row in expected]

    return assert_job_output


def make_labeled_prediction(actual, predicted, aggressive_prob=0.5, split="test"):
    probabilities = {
        "aggressive": aggressive_prob,
        "conservative": 1 - aggressive_prob,
        "moderate": 0.0,
    }
    return prediction(
        predicted, actual_level=actual, data_split=split, probabilities=probabilities
    )


def test_model_metrics_with_tied_scores_and_zero_support_class(tmp_path, check):
    rows = [
        make_labeled_prediction(AGG, AGG, 0.9),
        make_labeled_prediction(AGG, " aggressive"),
        make_labeled_prediction(AGG, MOD, 0.2),
    ]
    rows += [make_labeled_prediction(CON, AGG), make_labeled_prediction(CON, CON, 0.1)]
    write_tables(
        tmp_path,
        prediction_log=[
            *rows,
            rows[0],
            make_labeled_prediction(AGG, AGG, split="train"),
            make_labeled_prediction(None, AGG),
        ],
    )
    counts = {AGG: (2, 0, 1), CON: (1, 1, 0), MOD: (0, 0, 0)}
    cells = [
        (actual, predicted, n)
        for actual in counts
        for predicted, n in zip(counts, counts[actual])
    ]
    check(
        model_metrics.confusion_matrix,
        "actual_level predicted_level n_predictions",
        cells,
    )
    report = [
        (AGG, 2 / 3, 2 / 3, 2 / 3, 3),
        (CON, 1, 1 / 2, 2 / 3, 2),
        (MOD, 0, 0, 0, 0),
        ("macro avg", 5 / 9, 7 / 18, 4 / 9, 5),
        ("weighted avg", 4 / 5, 3 / 5, 2 / 3, 5),
    ]
    check(
        model_metrics.classification_report,
        "class_name precision_score recall_score f1_score n_actual",
        report,
    )
    check(
        model_metrics.overfit_gap,
        "n_train n_test test_accuracy gap overfitting",
        [(1, 5, 0.6, 0.4, True)],
    )
    # Of the six positive-negative pairs, four are ranked correctly and one is tied.
    aucs = [(AGG, 3, 0.75, None), (CON, 2, 0.75, None), (MOD, 0, None, None)]
    check(
        model_metrics.roc_auc_one_vs_rest, "class_name n_positive auc macro_auc", aucs
    )


def test_price_jobs_with_missing_date_delisting_and_constant_price(tmp_path, check):
    gap_bars = [
        bar("GAP", 0, 8.0),
        bar("GAP", 2, 4.0),
        bar("GAP", 3, 6.0),
        bar("GAP", 3, 99.0),
        bar("GAP", None, 1.0),
    ]
    write_tables(
        tmp_path,
        price_bars=[
            *gap_bars,
            *history("FLAT", [5.0] * 5),
            *history("UP", [1.0, 9.0, 2.0, 3.0]),
        ],
    )
    returns = [
        (0, None, None),
        (1, None, 0),
        (2, None, -0.5),
        (3, 0.5, 0.5),
        (4, None, 0),
    ]
    check(
        price_exploration.aligned_daily_returns,
        "trade_date daily_return filled_return",
        returns,
        "stock = 'GAP'",
    )
    growth = [(0, None), (2, 0.5), (3, 0.75)]
    check(
        price_exploration.cumulative_returns,
        "trade_date cumulative_return",
        growth,
        "stock = 'GAP'",
    )
    pairs = [("FLAT", "GAP", 3, None), ("FLAT", "UP", 4, None), ("GAP", "UP", 3, -0.5)]
    check(
        price_exploration.price_correlation_matrix,
        "stock_a stock_b n_dates correlation",
        pairs,
    )
    points = [("FLAT", 4, 0, 0), ("GAP", 2, 0, sqrt(126))]
    columns = "stock n_returns annual_return annual_volatility"
    check(price_exploration.risk_return_points, columns, points, "stock < 'U'")
    coverage_columns = (
        "rows_in missing_dropped duplicates_dropped rows_out first_date last_date"
    )
    check(
        prices.price_history_coverage,
        coverage_columns,
        [(5, 1, 1, 3, 0, 3)],
        "stock = 'GAP'",
    )
    volume_filter = "stock = 'GAP' AND column_name = 'volume'"
    check(
        price_exploration.stock_price_summary,
        "mean_value std_value q25 q75 max_value",
        [(6, 2, 5, 7, 8)],
        volume_filter,
    )


def test_returns_on_bin_edges_and_outlier_fence(tmp_path, check):
    # The returns are -0.75, 0, 0, 0, 0.5, 0.5 and 5.5; the IQR fences are -0.75 and 1.25, and bins are 0.125 wide.
    volatile_bars = history("A", [16.0, 4.0, 4.0, 4.0, 4.0, 6.0, 9.0, 58.5])
    write_tables(tmp_path, price_bars=volatile_bars + history("B", [1.0] * 3))
    bins = [
        ("A", 0, -0.75, 1),
        ("A", 6, 0, 3),
        ("A", 10, 0.5, 2),
        ("A", 49, 5.375, 1),
        ("B", 25, 0, 2),
    ]
    check(
        price_exploration.return_histogram,
        "stock bin_no bin_low n_returns",
        bins,
        "n_returns > 0",
    )
    box_stats = [("A", 0, 0.5, -0.75, 0.5, 1), ("B", 0, 0, 0, 0, 0)]
    check(
        price_exploration.return_box_stats,
        "stock q25 q75 whisker_low whisker_high n_outliers",
        box_stats,
    )
    check(
        price_exploration.return_outliers,
        "stock trade_date side fence",
        [("A", 7, "high", 1.25)],
    )


def test_rolling_volatility_is_null_while_window_includes_missing_date(tmp_path, check):
    alternating_bars = history("A", [1.0, 2.0] * 17)
    write_tables(
        tmp_path,
        price_bars=[alternating_bars[0], bar("B", 1, 1.0), *alternating_bars[2:]],
    )
    expected = [(day, 0.75 * sqrt(30 / 29)) for day in (32, 33)]
    job = price_exploration.aligned_rolling_volatility
    check(
        job, "trade_date rolling_volatility", expected, "rolling_volatility IS NOT NULL"
    )


def test_stock_metrics_risk_levels_and_allocations_with_two_bars_after_warm_up(
    tmp_path, check
):
    last_prices = {"A": [20.0, 30.0], "B": [10.0, 10.0], "C": [10.0]}
    labels = [
        ("A", 1, None),
        ("A", 2, LOW),
        ("A", 3, HIGH),
        ("B", 1, LOW),
        ("B", 1, "Medium Risk"),
        ("GONE", 1, None),
    ]
    allocation = [{"asset": "Stocks", "pct": 20}, {"asset": "Bonds", "pct": 80}]
    write_tables(
        tmp_path,
        price_bars=[
            row
            for stock, closes in last_prices.items()
            for row in history(stock, [10.0] * 49 + closes)
        ],
        stock_labels=[
            {"stock": s, "labeled_on": date(2025, 1, day), "risk_level": level}
            for s, day, level in labels
        ],
        prediction_log=[
            prediction(AGG),
            prediction(CON),
            prediction(CON, confidence=2.0),
        ],
        profile_rules=[
            {
                "risk_level": level,
                "asset_allocation": allocation,
                "recommended_sectors": ["x", "unknown", "y"],
            }
            for level in (AGG, CON, MOD)
        ],
        sector_stocks=[
            {"sector": "x", "stocks": ["B", "C"]},
            {"sector": "y", "stocks": ["A", "B"]},
        ],
    )
    # The returns of A are 1 and 0.5.
    volatility = 100 * sqrt(252 / 8)
    metrics = [("A", 50, volatility, 1, 1), ("B", 0, 0, -1, -1)]
    check(
        stock_risk.stock_risk_metrics,
        "stock total_return_pct annual_volatility_pct return_z volatility_z",
        metrics,
    )
    ranks = [("A", LOW, 18900, 18900 / volatility, 1), ("B", LOW, 0, 0, 2)]
    check(
        stock_risk.stock_ranking_metrics,
        "stock risk_level annual_return_pct score level_rank",
        ranks,
    )
    totals = [(LOW, 2, 20, 50_000 * 190 + 50_000 + 20)]
    check(
        stock_risk.allocation_totals,
        "risk_level n_stocks total_remaining_cash total_expected_value",
        totals,
    )
    panel = [
        ("A", 49, 1, LOW),
        ("A", 50, 0.5, LOW),
        ("B", 49, 0, LOW),
        ("B", 50, 0, LOW),
        ("C", 49, 0, None),
    ]
    check(
        stock_risk.labeled_price_panel,
        "stock trade_date daily_return risk_level",
        panel,
    )
    violations = dict(
        all_bars_labeled=50,
        no_duplicate_keys=1,
        no_missing_label=2,
        one_label_per_stock=3,
        three_labels=0,
    )
    check(stock_risk.stock_label_checks, "check_name n_offending", violations.items())
    levels = [(HIGH, 0, 0), (LOW, 4, 2), ("Medium Risk", 0, 0), ("Unlabeled", 1, 1)]
    check(stock_risk.stocks_per_risk_level, "risk_level n_rows n_stocks", levels)
    purchases = [("A", CON, 10_000, 333, 1_900_000), ("B", CON, 10_000, 1000, 10_000)]
    check(
        portfolios.investor_stock_allocation,
        "stock risk_level allocated shares expected_value",
        purchases,
    )
    picks = [(1, "B", 0, 1), (2, "A", 18900, 1), (3, "C", None, 1)]
    columns = "pick_no stock annual_return_pct n_portfolios"
    check(portfolios.profile_pick_performance, columns, picks, f"risk_level = '{CON}'")


def test_survey_exploration_with_missing_malformed_and_duplicate_responses(
    tmp_path, check
):
    malformed = response(
        age="45", gender=None, gold="2", ppf="many", avenue="Gold", objective=" "
    )
    rows = [
        response(age="20"),
        response(age="20", gender=" female"),
        response(age="2.1e1", gold=None),
        malformed,
    ]
    write_tables(tmp_path, survey_responses=rows)
    missing_counts = [
        (1, "gender", 1, 0, 0),
        (2, "gold", 1, 0, 0),
        (3, "objective", 0, 1, 0),
        (4, "ppf", 0, 0, 1),
    ]
    columns = "missing_rank column_name n_null n_blank n_unreadable"
    check(
        survey_exploration.survey_missing_report,
        columns,
        missing_counts,
        "n_missing > 0",
    )
    duplicates = [("exact", 0, 1), ("lowercased", 1, 2), ("trimmed", 0, 1)]
    check(
        survey_exploration.survey_duplicate_report,
        "comparison n_duplicates largest_group",
        duplicates,
    )
    genders = [(None, 0.25), (" female", 0.25), ("Female", 0.5)]
    check(
        survey_exploration.survey_value_counts,
        "answer response_share",
        genders,
        "column_name = 'gender'",
    )
    cells = [
        ("Equity", " ", 0),
        ("Equity", "Growth", 3),
        ("Gold", " ", 1),
        ("Gold", "Growth", 0),
    ]
    check(
        survey_exploration.survey_crosstabs,
        "answer objective n_responses",
        cells,
        "column_name = 'avenue'",
    )
    age_filter = "column_a = 'age' AND column_b IN ('gold', 'ppf')"
    pairs = [("gold", 3, -1), ("ppf", 3, None)]
    check(
        survey_exploration.survey_numeric_correlation,
        "column_b n_pairs correlation",
        pairs,
        age_filter,
    )
    ages = [(0, 20, 2), (1, 21, 1), (24, 44, 1)]
    check(
        survey_exploration.survey_histograms,
        "bin_no bin_low n_values",
        ages,
        "column_name = 'age' AND n_values > 0",
    )
    kernels = [NormalDist(age, sqrt(457 / 3) * 4**-0.2) for age in (20, 20, 21, 45)]
    endpoints = [
        (age, sum(kernel.pdf(age) for kernel in kernels) / 4) for age in (20, 45)
    ]
    check(
        survey_exploration.survey_age_density,
        "age density",
        endpoints,
        "point_no IN (0, 199)",
    )


def test_rule_scores_for_single_rating_responses(tmp_path, check):
    # An equity rating e scores 3.5 * e + 0.5, with all rules agreeing. A PPF rating of 1 gives -0.5, -1 and 0.5.
    ratings = [
        {"equity_market": "1"},
        {"equity_market": "3"},
        {"equity_market": "5"},
        {"ppf": "1"},
    ]
    write_tables(
        tmp_path,
        survey_responses=[
            response(**dict.fromkeys(ANSWERS) | rating) for rating in ratings
        ],
    )
    tiers = [
        ("All", 4, 4.375, 0.875),
        ("High", 3, 6, 1),
        ("Low", 0, None, None),
        ("Medium", 1, -0.5, 0.5),
    ]
    columns = "advisor_confidence n_investors rule_preference signal_agreement"
    check(investor_labels.rule_contribution_summary, columns, tiers)
    bins = [(AGG, 10, 18), (CON, 0, -0.75), (CON, 19, 3.7625), (MOD, 10, 11)]
    check(
        investor_labels.risk_score_histogram,
        "investor_risk_level bin_no bin_low",
        bins,
        "n_investors = 1",
    )


@pytest.mark.parametrize(
    "later_a, later_b, earned", [(66.0, 286.0, (-50, 100)), (264.0, 143.0, (100, 0))]
)
def test_backtest_ranking_has_no_lookahead_bias(
    check, tmp_path, later_a, later_b, earned
):
    # Up to 31 July, A has gained 10% and 20%, and B 10% and 30%. C is less volatile, but is not labeled until August.
    last_prices = {"A": [110.0, 132.0], "B": [110.0, 143.0], "C": [110.0, 122.0]}
    bars = [
        row
        for stock, closes in last_prices.items()
        for row in history(stock, [100.0] * 49 + closes, first_day=-20)
    ]
    label_dates = {"A": FIRST_DAY, "B": FIRST_DAY, "C": date(2025, 8, 1)}
    labels = [
        {"stock": stock, "labeled_on": day, "risk_level": LOW}
        for stock, day in label_dates.items()
    ]
    write_tables(
        tmp_path,
        price_bars=[*bars, bar("A", 61, later_a), bar("B", 61, later_b)],
        stock_labels=labels,
    )
    expected = [
        (
            30,
            61,
            1,
            "A",
            0.15 / (0.1 / sqrt(2)) * sqrt(252),
            earned[0],
            sum(earned) / 2,
        ),
        (30, 61, 2, "B", 0.2 / (0.2 / sqrt(2)) * sqrt(252), earned[1], sum(earned) / 2),
    ]
    columns = (
        "buy_date sell_date stock_rank stock score realised_return_pct list_return_pct"
    )
    check(stock_risk.recommendation_backtest, columns, expected)
