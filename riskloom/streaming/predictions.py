"""Stream the prediction log into current investor profiles and daily model metrics."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate
from riskloom.functions.numbers import utc_date
from riskloom.functions.sql import total
from riskloom.operators import portfolios
from riskloom.runtime import resolve_output_dir
from riskloom.sources.tables import read_table
from riskloom.sources.upsert_table import UpsertTable
from riskloom.streaming.runner import process_new_files
from riskloom.vocabulary import INVESTOR_LEVELS

_DAY_KEY = ("model_name", "prediction_day")
_CLASS_COUNTS = {
    f"n_{level.lower()}": f"count_if(level = '{level}')" for level in INVESTOR_LEVELS
}
_DAY_COUNTS = {
    "n_invalid": "count_if(level IS NULL)",
    **_CLASS_COUNTS,
    "n_judged": "count(level = actual_level)",
    "n_correct": "count_if(level = actual_level)",
}


def investor_profile_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream live predictions into ``investor_profiles/``, keeping the latest valid one per investor."""
    folder = f"{resolve_output_dir(spark, output_dir)}/investor_profiles"
    profiles = InvestorProfiles(spark, folder)
    process_new_files(spark, data_dir, "prediction_log", profiles.consume, folder)
    horizon_expr = portfolios.investment_horizon_expr(
        read_table(spark, data_dir, "profile_rules")
    )
    return profiles.table.read().selectExpr(
        "investor_id",
        "prediction_id",
        "predicted_at",
        "risk_level",
        "confidence",
        f"string({horizon_expr}) AS investment_horizon",
        "first_predicted_at",
    )


def prediction_monitor_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream predictions into ``prediction_monitor/``: class counts, confidence and accuracy per model and UTC day."""
    folder = f"{resolve_output_dir(spark, output_dir)}/prediction_monitor"
    monitor = PredictionMonitor(spark, folder)
    process_new_files(spark, data_dir, "prediction_log", monitor.consume, folder)
    return monitor.daily_figures()


class InvestorProfiles:
    """Maintains one profile per investor in ``table``. A late-arriving older prediction never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(
            spark,
            f"{folder}/profiles",
            "investor_id BIGINT, prediction_id BIGINT, predicted_at TIMESTAMP, risk_level STRING, "
            "confidence DOUBLE, first_predicted_at TIMESTAMP",
            lambda versions: portfolios.get_latest_profiles(
                versions, "max(batch_no) AS batch_no"
            ),
        )

    def consume(self, predictions_df: DataFrame, batch_no: int) -> None:
        """Upsert one micro-batch of predictions."""
        self.table.upsert(portfolios.build_live_profiles(predictions_df), batch_no)


class PredictionMonitor:
    """Maintains running totals per model and day, tracking processed predictions to avoid double-counting redeliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        self._counted = UpsertTable(
            spark,
            f"{folder}/counted",
            "prediction_id BIGINT, model_name STRING, prediction_day DATE, level STRING, confidence DOUBLE, "
            "actual_level STRING",
        )
        count_fields = ", ".join(f"{name} BIGINT" for name in _DAY_COUNTS)
        sum_aggs = [
            f"sum({name}) AS {name}" for name in (*_DAY_COUNTS, "confidence_sum")
        ]
        self._days = UpsertTable(
            spark,
            f"{folder}/days",
            f"model_name STRING, prediction_day DATE, {count_fields}, confidence_sum DOUBLE",
            lambda versions: aggregate(
                versions, _DAY_KEY, *sum_aggs, "max(batch_no) AS batch_no"
            ),
        )

    def consume(self, predictions_df: DataFrame, batch_no: int) -> None:
        """Add a micro-batch's new predictions to the daily totals. Invalid predictions get a null ``level``."""
        validated_df = portfolios.with_validation_results(predictions_df).selectExpr(
            "prediction_id",
            "model_name",
            f"{utc_date('predicted_at')} AS prediction_day",
            *(
                f"IF(reason IS NULL, {name}, NULL) AS {name}"
                for name in ("level", "confidence")
            ),
            "actual_level",
        )
        new_df = self._counted.unseen(
            validated_df, "prediction_id", "prediction_day", batch_no
        )
        stored_df = self._counted.upsert(new_df, batch_no)
        count_aggs = (f"{expr} AS {name}" for name, expr in _DAY_COUNTS.items())
        self._days.upsert(
            aggregate(
                stored_df, _DAY_KEY, *count_aggs, "sum(confidence) AS confidence_sum"
            ),
            batch_no,
        )

    def daily_figures(self) -> DataFrame:
        """Return daily metrics per model. Class counts, mean confidence and accuracy cover valid predictions only."""
        return self._days.read().selectExpr(
            *_DAY_KEY,
            "n_invalid",
            *_CLASS_COUNTS,
            f"try_divide(confidence_sum, {total(_CLASS_COUNTS)}) AS mean_confidence",
            "try_divide(n_correct, n_judged) AS accuracy",
        )


JOBS = (investor_profile_upsert, prediction_monitor_stream)
