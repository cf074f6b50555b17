"""Jobs that build portfolios and stock allocations from logged risk predictions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import portfolios
from riskloom.operators.allocation import DEFAULT_AMOUNT
from riskloom.operators.periods import build_validity_periods, with_basket_growth
from riskloom.plans import inputs
from riskloom.runtime import run_concurrently, materialize, resolve_output_dir
from riskloom.sources.sinks import write_json, write_table
from riskloom.sources.tables import read_table


def rule_based_portfolios(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a portfolio for each valid prediction from the profile rules for its risk level.

    Writes the portfolios to ``portfolios/`` as JSON records, and invalid predictions to
    ``refused_predictions/``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    log_df, rules_df, sectors_df = _read_tables(
        spark, data_dir, "prediction_log", "profile_rules", "sector_stocks"
    )
    valid_df = materialize(
        portfolios.filter_valid_predictions(
            log_df, "investor_id", "confidence"
        ).distinct()
    )
    portfolios_df = portfolios.with_portfolios(
        valid_df, rules_df, sectors_df
    ).selectExpr(
        "prediction_id",
        "investor_id",
        "risk_level",
        "round(confidence, 4) AS confidence",
        *portfolios.PORTFOLIO_COLUMNS,
    )
    run_concurrently(
        spark,
        lambda: write_json(portfolios_df, f"{base_dir}/portfolios"),
        lambda: write_table(
            portfolios.refused_predictions(log_df), f"{base_dir}/refused_predictions"
        ),
    )
    return portfolios_df


def portfolio_input_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected predictions with a reason: blank or unknown risk level, or missing or out-of-range confidence."""
    return portfolios.refused_predictions(read_table(spark, data_dir, "prediction_log"))


def investor_stock_allocation(
    spark: SparkSession, data_dir: str, *, amount: float = DEFAULT_AMOUNT
) -> DataFrame:
    """Allocate the stock portion of each investor's portfolio to the top-ranked stocks for their risk level."""
    log_df, rules_df = _read_tables(spark, data_dir, "prediction_log", "profile_rules")
    metrics_df = inputs.load_reviewed_metrics(spark, data_dir)
    return portfolios.compute_stock_purchases(
        portfolios.build_live_profiles(log_df), rules_df, metrics_df, amount
    )


def profile_pick_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the historical performance of the stocks recommended by the portfolio rules.

    Each row includes the stock's reviewed risk level, return, volatility and score, and the number of
    portfolios that hold it.
    """
    log_df, rules_df, sectors_df = _read_tables(
        spark, data_dir, "prediction_log", "profile_rules", "sector_stocks"
    )
    return portfolios.compute_pick_performance(
        rules_df, sectors_df, inputs.load_reviewed_metrics(spark, data_dir), log_df
    )


def advice_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each investor's live predictions into periods of constant risk level and compute growth per period.

    A period runs from its first prediction to the start of the next period. ``growth`` is the growth factor of an
    equal-weighted basket of that level's stock picks, using the last closes before the start and end dates.
    Picks with no price at the start are excluded.
    """
    log_df, rules_df, sectors_df = _read_tables(
        spark, data_dir, "prediction_log", "profile_rules", "sector_stocks"
    )
    predictions_df = portfolios.filter_live_predictions(log_df).distinct()
    periods_df, picks_by_level = run_concurrently(
        spark,
        lambda: build_validity_periods(
            predictions_df, "investor_id", "predicted_at", "prediction_id", "risk_level"
        ),
        lambda: dict(
            portfolios.with_stock_picks(rules_df, sectors_df)
            .select("risk_level", "recommended_stocks")
            .collect()
        ),
    )
    growth_df = with_basket_growth(
        periods_df,
        "risk_level",
        picks_by_level,
        inputs.load_priced_bars(spark, data_dir),
    )
    return growth_df.withColumnRenamed("n_events", "n_predictions")


def _read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


JOBS = (
    rule_based_portfolios,
    portfolio_input_rejects,
    investor_stock_allocation,
    profile_pick_performance,
    advice_track_record,
)
