"""The starting points that several jobs share, and what jobs return when there is nothing to work on."""

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import QualityError
from riskloom.frames import no_rows, with_columns
from riskloom.operators import bars, risk_rules, stock_metrics, survey, timeseries
from riskloom.sources.tables import read_table

# Investors surveyed from this day on are held out from the models that learn from the past.
HOLDOUT_START_DATE = "2025-01-01"

log = logging.getLogger(__name__)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete bar per stock and date."""
    return bars.clean_bars(read_table(spark, data_dir, "price_bars"))


def load_priced_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bars with a positive adjusted close."""
    return bars.filter_priced_bars(clean_bars(spark, data_dir))


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The priced bars with their returns."""
    return timeseries.with_returns(load_priced_bars(spark, data_dir))


def load_training_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the feature table, with returns but without the costlier indicators."""
    return load_returns(spark, data_dir).where(timeseries.IS_WARMED_UP)


def load_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price feature table."""
    return timeseries.price_features(load_priced_bars(spark, data_dir))


def load_reviewed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's metrics with its reviewed risk level, if it has one."""
    metrics = stock_metrics.compute_stock_metrics(
        load_training_returns(spark, data_dir)
    )
    return stock_metrics.with_stock_risk_levels(
        metrics, read_table(spark, data_dir, "stock_labels")
    )


def load_rule_scores(
    spark: SparkSession, data_dir: str, range_aware: bool = False
) -> DataFrame:
    """The standardised survey responses with their features and rule scores."""
    features = survey.investor_features(read_table(spark, data_dir, "survey_responses"))
    return risk_rules.with_rule_scores(features, range_aware=range_aware)


def load_investors_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled investors, with a ``data_split`` by the date of their survey."""
    investors = read_table(spark, data_dir, "labeled_investors")
    return with_columns(
        investors,
        data_split=f"IF(surveyed_on < DATE'{HOLDOUT_START_DATE}', 'train', 'test')",
    )


def empty_on_insufficient_data(*checks: str, schema: str) -> Callable:
    """Let a job warn and return no rows if it fails only checks that mean "too little data"."""

    def decorate(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(job)
        def guarded(spark: SparkSession, *arguments, **options) -> DataFrame:
            try:
                return job(spark, *arguments, **options)
            except QualityError as error:
                if not error.failures.keys() <= set(checks):
                    raise
                log.warning("%s publishes nothing: %s", job.__name__, error)
                return no_rows(spark, schema)

        return guarded

    return decorate
