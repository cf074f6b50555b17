"""Builds buy lists: the top-scoring stocks for a risk level, with an equal-weight allocation of an amount."""

import math

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, with_columns
from riskloom.functions.sql import literal, is_in
from riskloom.vocabulary import STOCK_LEVELS

DEFAULT_LEVEL = "Medium Risk"
DEFAULT_AMOUNT = 100_000.0
DEFAULT_LIST_LENGTH = 5


def validate_buy_list_params(
    level: str = DEFAULT_LEVEL,
    amount: float = DEFAULT_AMOUNT,
    length: int = DEFAULT_LIST_LENGTH,
) -> None:
    """Raise ``ValueError`` if the risk level, amount or list length is invalid."""
    if level not in STOCK_LEVELS:
        raise ValueError(f"the risk level must be one of {STOCK_LEVELS}, not {level!r}")
    if not 0 < amount < math.inf:
        raise ValueError(f"the amount must be positive and finite, not {amount}")
    if length < 1:
        raise ValueError(f"a buy list must have room for a stock, not {length}")


def select_top_stocks(
    metrics_df: DataFrame, length: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Return the top ``length`` stocks by score per risk level, with their ``stock_rank`` and the list size ``n_stocks``.

    Spark applies the rank limit to each partition before the shuffle, so no task has to process an entire level.
    """
    ranked_df = with_columns(
        metrics_df.where(is_in("risk_level", STOCK_LEVELS)),
        stock_rank="row_number() OVER (PARTITION BY risk_level ORDER BY score DESC, stock)",
    )
    return with_columns(
        ranked_df.where(f"stock_rank <= {length}"),
        n_stocks="count(*) OVER (PARTITION BY risk_level)",
    )


def allocate(top_stocks_df: DataFrame, amount: str) -> DataFrame:
    """Split the ``amount`` SQL expression equally across each buy list and buy whole shares at the latest close.

    Stocks without a positive close get null ``shares`` and ``remaining_cash``. ``expected_value``
    projects each stock's allocation one year ahead at its mean return.
    """
    allocated_df = with_columns(top_stocks_df, allocated=f"{amount} / n_stocks")
    return with_columns(
        with_columns(
            allocated_df,
            shares="IF(latest_close > 0, floor(allocated / latest_close), NULL)",
        ),
        remaining_cash="allocated - shares * latest_close",
        expected_value="allocated * (1 + annual_return_pct / 100)",
    )


def build_buy_list(
    metrics_df: DataFrame,
    level: str = DEFAULT_LEVEL,
    amount: float = DEFAULT_AMOUNT,
    length: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Return the top stocks for one risk level, with their ranks and allocations."""
    validate_buy_list_params(level, amount, length)
    top_stocks_df = select_top_stocks(
        metrics_df.where(f"risk_level = {literal(level)}"), length
    )
    return allocate(top_stocks_df, literal(float(amount))).selectExpr(
        "stock_rank",
        "stock",
        "annual_return_pct",
        "annual_volatility_pct",
        "score",
        "latest_close",
        "latest_adj_close",
        "allocated",
        "shares",
        "remaining_cash",
        "expected_value",
    )


def summarize_buy_lists(
    metrics_df: DataFrame,
    amount: float = DEFAULT_AMOUNT,
    length: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Return the total invested, remaining cash and expected value of each risk level's buy list.

    ``total_expected_value`` adds the remaining cash to the projection of the full amount, which already
    includes it. The double counting is intentional and matches the agreed definition of the metric.
    """
    validate_buy_list_params(amount=amount, length=length)
    total_cash_expr = "sum(coalesce(remaining_cash, 0))"
    return aggregate(
        allocate(select_top_stocks(metrics_df, length), literal(float(amount))),
        ["risk_level"],
        "int(count(*)) AS n_stocks",
        "sum(allocated) AS total_invested",
        f"{total_cash_expr} AS total_remaining_cash",
        f"sum(expected_value) + {total_cash_expr} AS total_expected_value",
    )
