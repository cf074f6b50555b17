"""Jobs that assign risk levels to stocks and build buy lists from them."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate, create_local_df
from riskloom.operators import allocation, backtest, clustering, stock_metrics
from riskloom.operators.allocation import (
    DEFAULT_AMOUNT,
    DEFAULT_LEVEL,
    DEFAULT_LIST_LENGTH,
)
from riskloom.operators.quality import enforce_quality_checks
from riskloom.plans import inputs
from riskloom.runtime import (
    run_concurrently,
    materialize,
    materialize_as_table,
    resolve_output_dir,
)
from riskloom.sources.sinks import write_csv_summary, write_json, write_table
from riskloom.sources.tables import read_table
from riskloom.vocabulary import BAR_KEY, STOCK_LEVELS


def stock_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two clustering features, total return and annualised volatility, with their z-scores."""
    metrics_df = stock_metrics.compute_stock_metrics(
        inputs.load_training_returns(spark, data_dir)
    )
    return clustering.standardised_metrics(
        metrics_df.selectExpr(
            "stock", "n_rows", "total_return_pct", "annual_volatility_pct"
        )
    )


@inputs.empty_on_insufficient_data(
    "enough_distinct_points",
    schema="stock STRING, total_return_pct DOUBLE, annual_volatility_pct DOUBLE, risk_level STRING",
)
def stock_risk_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group stocks into three k-means clusters, labelled from Low Risk to High Risk by increasing volatility.

    Writes the labelled feature rows to ``labelled_stocks/``, and the row and stock counts per level to a
    CSV file alongside it.
    """
    features_df = materialize(inputs.load_price_features(spark, data_dir))
    levels_df = publish_cluster_labels(
        features_df, f"{resolve_output_dir(spark, output_dir)}/labelled_stocks"
    )
    return levels_df.selectExpr(
        "stock", "total_return_pct", "annual_volatility_pct", "risk_level"
    )


def stock_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking used for buy lists: each stock's score and rank within its reviewed risk level."""
    metrics_df = inputs.load_reviewed_metrics(spark, data_dir).selectExpr(
        "stock",
        "risk_level",
        "annual_return_pct",
        "annual_volatility_pct",
        "score",
        "latest_date",
        "latest_close",
        "latest_adj_close",
    )
    return stock_metrics.with_level_ranks(metrics_df)


def stock_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    level: str = DEFAULT_LEVEL,
    amount: float = DEFAULT_AMOUNT,
    length: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Allocate ``amount`` equally across the stocks in ``level`` with the highest return per unit of volatility.

    Writes the list to ``recommended_stocks.csv``, unless it is empty.
    """
    allocation.validate_buy_list_params(level, amount, length)
    buy_list_df = allocation.build_buy_list(
        inputs.load_reviewed_metrics(spark, data_dir), level, amount, length
    )
    return publish_buy_list(
        buy_list_df, f"{resolve_output_dir(spark, output_dir)}/recommended_stocks.csv"
    )


def allocation_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    amount: float = DEFAULT_AMOUNT,
    length: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Summarise each risk level's buy list: amount invested, remaining cash and expected value after one year."""
    return allocation.summarize_buy_lists(
        inputs.load_reviewed_metrics(spark, data_dir), amount, length
    )


def recommendation_backtest(
    spark: SparkSession, data_dir: str, *, length: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Backtest each risk level's buy list at every month end, comparing its return with the level's average.

    A list uses only the bars and reviews known on its ``buy_date``, and is held until the next month end.
    """
    allocation.validate_buy_list_params(length=length)
    return backtest.build_monthly_buy_lists(
        inputs.load_returns(spark, data_dir),
        read_table(spark, data_dir, "stock_labels"),
        length,
    )


def labeled_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prices and returns after the warm-up period with the risk level from each stock's first review, if any."""
    panel_df = inputs.load_training_returns(spark, data_dir).selectExpr(
        *BAR_KEY, "adj_close", "daily_return"
    )
    return stock_metrics.with_stock_risk_levels(
        panel_df, read_table(spark, data_dir, "stock_labels")
    )


def stock_label_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the label quality issues that affect training: blank, conflicting, duplicate and missing labels."""
    return stock_metrics.run_label_checks(
        read_table(spark, data_dir, "stock_labels"),
        read_table(spark, data_dir, "price_bars"),
    )


def stocks_per_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of training data across reviewed risk levels, including unlabelled stocks."""
    return stock_metrics.group_stocks_by_level(_count_rows_per_stock(spark, data_dir))


def risk_level_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered row per stock with its level's totals, for levels too large to collect into one row."""
    return stock_metrics.build_level_roster(_count_rows_per_stock(spark, data_dir))


@inputs.empty_on_insufficient_data(
    "enough_distinct_points",
    schema="stock STRING, reviewed_level STRING, cluster_level STRING, total_return_pct DOUBLE, "
    "annual_volatility_pct DOUBLE",
)
def stocks_due_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stocks whose reviewed risk level is missing or differs from their cluster's level."""
    metrics_df = inputs.load_reviewed_metrics(spark, data_dir).withColumnRenamed(
        "risk_level", "reviewed_level"
    )
    mismatched_df = clustering.with_cluster_levels(metrics_df).where(
        "reviewed_level IS DISTINCT FROM risk_level"
    )
    return mismatched_df.selectExpr(
        "stock",
        "reviewed_level",
        "risk_level AS cluster_level",
        "total_return_pct",
        "annual_volatility_pct",
    )


def publish_cluster_labels(features_df: DataFrame, path: str) -> DataFrame:
    """Cluster the stocks and write their labelled feature rows if all checks pass.

    Returns the per-stock metrics with their risk level. A stock with a single row has no volatility and
    cannot be clustered, so it is excluded and listed in ``<path>_unplaced``. Every other row must get a label.
    """
    row_counts_df = aggregate(features_df, ["stock"], "count(*) AS n_rows")
    levels_df, excluded_df, n_input_rows = run_concurrently(
        features_df.sparkSession,
        lambda: clustering.with_cluster_levels(
            stock_metrics.compute_stock_metrics(features_df)
        ),
        lambda: materialize_as_table(row_counts_df.where("n_rows = 1")),
        features_df.count,
    )
    eligible_df = features_df.join(excluded_df, "stock", "left_anti")
    labelled_df = materialize(
        eligible_df.join(levels_df.selectExpr("stock", "risk_level"), "stock", "left")
    )
    stock_stats_df = aggregate(
        labelled_df,
        ["stock"],
        "min(risk_level) AS risk_level",
        "min(risk_level) != max(risk_level) AS is_mixed",
        "count(*) AS n_rows",
        "count_if(risk_level IS NULL) AS n_missing",
        "count(*) - size(collect_set(trade_date)) AS n_repeats",
    )
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("n_rows", "n_missing", "n_repeats")
    )
    level_stats = aggregate(
        stock_stats_df,
        ["risk_level"],
        "count(*) AS n_stocks",
        "count_if(is_mixed) AS n_mixed",
        *sum_exprs,
    ).collect()
    enforce_quality_checks(
        "the labelled stock table",
        no_missing_label=sum(row.n_missing for row in level_stats),
        one_label_per_stock=sum(row.n_mixed for row in level_stats),
        three_labels=len(set(STOCK_LEVELS) - {row.risk_level for row in level_stats}),
        no_duplicate_keys=sum(row.n_repeats for row in level_stats),
        same_row_count=abs(
            n_input_rows - excluded_df.count() - sum(row.n_rows for row in level_stats)
        ),
    )
    write_table(labelled_df, path)
    write_json(excluded_df, f"{path}_unplaced")
    totals = sorted((row.risk_level, row.n_rows, row.n_stocks) for row in level_stats)
    write_csv_summary(
        features_df.sparkSession,
        f"{path}_per_level.csv",
        ("risk_level", "n_rows", "n_stocks"),
        totals,
    )
    return levels_df


def publish_buy_list(buy_list_df: DataFrame, path: str) -> DataFrame:
    """Write a buy list as one CSV file in rank order, unless it is empty, and return it."""
    spark = buy_list_df.sparkSession
    rows = sorted(buy_list_df.collect())
    if rows:
        write_csv_summary(spark, path, buy_list_df.columns, rows)
    return create_local_df(spark, rows, buy_list_df.schema.toDDL())


def _count_rows_per_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    row_counts_df = aggregate(
        inputs.load_training_returns(spark, data_dir), ["stock"], "count(*) AS n_rows"
    )
    return stock_metrics.with_stock_risk_levels(
        row_counts_df, read_table(spark, data_dir, "stock_labels")
    )


JOBS = (
    stock_risk_metrics,
    stock_risk_clusters,
    stock_ranking_metrics,
    stock_recommendations,
    allocation_totals,
    recommendation_backtest,
    labeled_price_panel,
    stock_label_checks,
    stocks_per_risk_level,
    risk_level_roster,
    stocks_due_for_review,
)
