"""Map predicted risk levels to portfolios using a rules table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.frames import (
    aggregate,
    create_local_df,
    with_columns,
    with_columns_evaluated_once,
)
from riskloom.functions.sql import literal, lookup, is_in
from riskloom.functions.text import canonicalize_word, strip
from riskloom.operators.allocation import (
    DEFAULT_AMOUNT,
    allocate,
    select_top_stocks,
    validate_buy_list_params,
)
from riskloom.vocabulary import INVESTOR_LEVELS, STOCK_LEVELS

MAX_PICKS = 5
PORTFOLIO_COLUMNS = (
    "risk_description",
    "investment_horizon",
    "asset_allocation",
    "recommended_sectors",
    "recommended_stocks",
    "investment_advice",
)
STOCKS_PCT = (
    "coalesce(get(filter(asset_allocation, part -> part.asset = 'Stocks'), 0).pct, 0)"
)


def with_validation_results(predictions: DataFrame) -> DataFrame:
    """Add the canonical ``level`` and a rejection ``reason``, which is null for valid predictions."""
    return with_columns(
        with_columns_evaluated_once(
            predictions, level=canonicalize_word("risk_level", INVESTOR_LEVELS)
        ),
        reason=f"""CASE
            WHEN level IS NULL THEN IF({strip("risk_level")} != '', 'unknown_level', 'empty_level')
            WHEN confidence IS NULL THEN 'missing_confidence'
            WHEN NOT (confidence >= 0 AND confidence <= 1) THEN 'confidence_out_of_range' END""",
    )


def filter_valid_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Return prediction_id, the canonical risk_level and ``columns`` of valid predictions, keeping duplicates."""
    valid = with_validation_results(predictions).where("reason IS NULL")
    return valid.selectExpr("prediction_id", "level AS risk_level", *columns)


def refused_predictions(predictions: DataFrame) -> DataFrame:
    """Return the distinct invalid predictions with their model, raw risk level and rejection reason."""
    rejected = with_validation_results(predictions).where("reason IS NOT NULL")
    return rejected.selectExpr(
        "prediction_id", "model_name", "risk_level", "reason"
    ).distinct()


def filter_live_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Apply ``filter_valid_predictions`` to live rows that have an investor, keeping investor_id and predicted_at."""
    live = predictions.where("data_split = 'live' AND investor_id IS NOT NULL")
    return filter_valid_predictions(live, "investor_id", "predicted_at", *columns)


def build_live_profiles(predictions: DataFrame) -> DataFrame:
    """Return each investor's latest valid live prediction and the timestamp of their first."""
    return get_latest_profiles(
        filter_live_predictions(
            predictions, "confidence", "predicted_at AS first_predicted_at"
        )
    )


def get_latest_profiles(profiles: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return the latest profile for each investor.

    Duplicate rows are harmless, and partial aggregation reduces skewed keys before the shuffle.
    """
    latest = aggregate(
        profiles,
        ["investor_id"],
        "max(struct(predicted_at, prediction_id, risk_level, confidence)) AS latest",
        "min(first_predicted_at) AS first_predicted_at",
        *extra_aggs,
    )
    return latest.selectExpr("* EXCEPT (latest)", "latest.*")


def filter_known_level_rules(rules: DataFrame) -> DataFrame:
    """Return one rule per known investor level. The result has at most three rows, so it is safe to broadcast."""
    return (
        rules.where(is_in("risk_level", INVESTOR_LEVELS))
        .coalesce(1)
        .dropDuplicates(["risk_level"])
    )


def with_stock_picks(
    rules: DataFrame, sectors: DataFrame, max_picks: int = MAX_PICKS
) -> DataFrame:
    """Add ``recommended_stocks`` to each level's rules.

    Stocks are picked round-robin across sectors for diversification: every sector's top stock comes before
    any sector's second. Duplicate stocks and unknown sectors are skipped.
    """
    rule_sectors = filter_known_level_rules(rules).selectExpr(
        "*", "posexplode_outer(recommended_sectors) AS (sector_no, sector)"
    )
    candidates = rule_sectors.join(sectors, "sector", "left").selectExpr(
        "*", "posexplode_outer(stocks) AS (turn, stock)"
    )
    round_robin = "sort_array(collect_list(IF(stock IS NULL, NULL, struct(turn, sector_no, stock))))"
    return aggregate(
        candidates,
        rules.columns,
        f"slice(array_distinct({round_robin}.stock), 1, {max_picks}) AS recommended_stocks",
    )


def with_portfolios(
    predictions: DataFrame, rules: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Add the ``PORTFOLIO_COLUMNS`` for each row's ``risk_level``."""
    return predictions.join(
        broadcast(with_stock_picks(rules, sectors)), "risk_level", "left"
    )


def investment_horizon_expr(rules: DataFrame) -> str:
    """Return an expression that maps ``risk_level`` to its investment horizon.

    The rules are collected eagerly, so a streaming query reads them only once.
    """
    return lookup(
        "risk_level",
        dict(
            filter_known_level_rules(rules)
            .selectExpr("risk_level", "investment_horizon")
            .collect()
        ),
    )


def compute_stock_purchases(
    profiles: DataFrame,
    rules: DataFrame,
    metrics: DataFrame,
    amount: float = DEFAULT_AMOUNT,
) -> DataFrame:
    """Allocate the stock portion of each investor's ``amount`` across the buy list of the matching stock level.

    Investors at the same level get identical orders, so the three small buy lists are priced first and then broadcast.
    """
    validate_buy_list_params(amount=amount)
    investor_level = lookup("risk_level", dict(zip(STOCK_LEVELS, INVESTOR_LEVELS)))
    buy_lists = select_top_stocks(metrics).selectExpr(
        "* EXCEPT (risk_level)", f"{investor_level} AS risk_level"
    )
    budgets = filter_known_level_rules(rules).selectExpr(
        "risk_level", f"{literal(float(amount))} * {STOCKS_PCT} / 100 AS budget"
    )
    orders = allocate(buy_lists.join(broadcast(budgets), "risk_level"), "budget")
    return profiles.join(broadcast(orders), "risk_level").selectExpr(
        "investor_id",
        "stock",
        "risk_level",
        "stock_rank AS level_rank",
        "allocated",
        "shares",
        "expected_value",
    )


def compute_pick_performance(
    rules: DataFrame, sectors: DataFrame, metrics: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return each level's recommended stocks with their metrics and the number of portfolios that hold them.

    The small list of picks is collected first so that the stock filter can be pushed down to the price scan.
    """
    pick_rows = (
        with_stock_picks(rules, sectors)
        .selectExpr("risk_level", "posexplode(recommended_stocks)")
        .collect()
    )
    picks = create_local_df(
        rules.sparkSession, pick_rows, "risk_level STRING, place INT, stock STRING"
    )
    metric_cols = ("annual_return_pct", "annual_volatility_pct", "score")
    is_picked = is_in("stock", [stock for *_, stock in pick_rows])
    pick_metrics = metrics.where(is_picked).selectExpr(
        "stock", "risk_level AS stock_level", *metric_cols
    )
    portfolio_counts = aggregate(
        filter_valid_predictions(predictions).distinct(),
        ["risk_level"],
        "count(*) AS n",
    )
    joined = picks.join(pick_metrics, "stock", "left").join(
        broadcast(portfolio_counts), "risk_level", "left"
    )
    return joined.selectExpr(
        "risk_level",
        "stock",
        "place + 1 AS pick_no",
        "stock_level",
        *metric_cols,
        "coalesce(n, 0) AS n_portfolios",
    )
