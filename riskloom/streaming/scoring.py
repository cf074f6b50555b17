"""Score questionnaires as they arrive, processing each request exactly once."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.forest.classifier import Classifier
from riskloom.forest.store import load_investor_classifier
from riskloom.frames import with_columns
from riskloom.operators import portfolios
from riskloom.plans.scoring import score
from riskloom.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    repartition_if_small,
)
from riskloom.sources import questionnaires
from riskloom.sources.tables import SCHEMAS, read_table
from riskloom.sources.upsert_table import UpsertTable
from riskloom.streaming.runner import process_new_files

TABLE = "scoring_requests"


def scoring_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score requests with the published classifier, writing each risk level and investment horizon to ``scoring_desk/``."""
    folder = f"{resolve_output_dir(spark, output_dir)}/scoring_desk"
    classifier, _ = load_investor_classifier(spark, data_dir, model_dir)
    scorer = RequestScorer(
        spark, folder, classifier, read_table(spark, data_dir, "profile_rules")
    )
    process_new_files(spark, data_dir, TABLE, scorer.consume, folder)
    return scorer.answers.read().drop("requested_at")


class RequestScorer:
    """Writes one row per request to ``answers``. Invalid ones also go to ``quarantine`` with their payload and reason."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classifier: Classifier,
        rules_df: DataFrame,
    ):
        self._classifier = classifier
        self._horizon = portfolios.investment_horizon_expr(rules_df)
        self.answers = UpsertTable(
            spark,
            f"{folder}/answers",
            "request_id BIGINT, investor_id BIGINT, requested_at TIMESTAMP, accepted BOOLEAN, "
            "risk_level STRING, confidence DOUBLE, investment_horizon STRING",
        )
        self.quarantine = UpsertTable(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS[TABLE]}, verdict STRING, offending_keys ARRAY<STRING>",
        )

    def consume(self, requests_df: DataFrame, batch_no: int) -> None:
        """Validate and score one micro-batch, skipping requests that were already processed."""
        new_df = self.answers.unseen(
            requests_df, "request_id", "requested_at", batch_no
        )
        validated_df = materialize(
            questionnaires.validate(repartition_if_small(new_df, "request_id"))
        )
        invalid_df = questionnaires.get_invalid_requests(validated_df)

        def score_and_upsert() -> None:
            scored_df = score(
                self._classifier,
                questionnaires.extract_valid_answers(validated_df),
                "investor_id",
                "requested_at",
            )
            accepted_df = with_columns(
                scored_df,
                accepted="true",
                investment_horizon=f"string({self._horizon})",
            )
            rejected_df = invalid_df.selectExpr(
                "request_id", "investor_id", "requested_at", "false AS accepted"
            )
            self.answers.upsert(
                accepted_df.unionByName(rejected_df, allowMissingColumns=True), batch_no
            )

        run_concurrently(
            requests_df.sparkSession,
            score_and_upsert,
            lambda: self.quarantine.upsert(invalid_df, batch_no),
        )


JOBS = (scoring_requests_stream,)
