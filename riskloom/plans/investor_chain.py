"""Resumable end-to-end investor pipeline, from raw survey responses to an evaluated model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.forest.growth import Settings
from riskloom.forest.store import load_classifier
from riskloom.frames import no_rows
from riskloom.operators import survey
from riskloom.operators.sampling import N_FOLDS, IS_TRAIN, stratified_split
from riskloom.plans import inputs
from riskloom.plans.investor_labels import LABEL_COLUMN, publish_labels
from riskloom.plans.investor_models import INVESTOR_FOREST, TUNING_ROWS, fit_and_save
from riskloom.plans.model_reports import write_evaluation
from riskloom.plans.stages import run_stages
from riskloom.plans.surveys import publish_features, publish_training_table
from riskloom.runtime import resolve_output_dir
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_layer, read_table
from riskloom.vocabulary import ANSWERS, INVESTOR_CLASSES

KEY_COLUMNS = ("response_id",)

_RESULT_SCHEMA = "response_id BIGINT, rule_score DOUBLE, investor_risk_level STRING, data_split STRING, predicted_level STRING"


@inputs.empty_on_insufficient_data(
    "not_empty", "no_empty_columns", "three_labels", schema=_RESULT_SCHEMA
)
def investor_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage: str | None = None,
    resume: bool = False,
    grid: Sequence[Settings] = (INVESTOR_FOREST,),
    tuning_rows: int = TUNING_ROWS,
) -> DataFrame:
    """Run the investor pipeline stages: cleaned, features, training, labelled, split, model and evaluation.

    Each stage writes a layer under ``investor_chain/``. ``stage`` runs a single stage, and ``resume``
    skips stages completed by a previous run. If ``grid`` has several settings, a grid search runs on the
    training split, fitting each forest on a sample of about ``tuning_rows`` rows (0 uses all rows).
    Returns each investor's score, label, split and prediction, or an empty DataFrame while stages are pending.
    """
    pipeline_dir = f"{resolve_output_dir(spark, output_dir)}/investor_chain"

    def load_layer(name: str) -> DataFrame:
        return read_layer(spark, f"{pipeline_dir}/{name}")

    def clean_responses() -> None:
        responses = read_table(spark, data_dir, "survey_responses")
        write_table(
            survey.trim_answers(survey.deduplicate_responses(responses)),
            f"{pipeline_dir}/cleaned",
        )

    def split_dataset() -> None:
        labelled_df = load_layer("labelled").selectExpr(
            *KEY_COLUMNS, *ANSWERS, "rule_score", LABEL_COLUMN
        )
        write_table(
            stratified_split(
                labelled_df, LABEL_COLUMN, INVESTOR_CLASSES, KEY_COLUMNS, folds=N_FOLDS
            ),
            f"{pipeline_dir}/split",
        )

    def fit_model() -> None:
        fit_and_save(
            load_layer("split").where(IS_TRAIN),
            KEY_COLUMNS,
            grid,
            f"{pipeline_dir}/model",
            tuning_rows=tuning_rows,
        )

    def evaluate_model() -> None:
        classifier = load_classifier(spark, f"{pipeline_dir}/model")
        predictions_df = classifier.predict(
            load_layer("split"),
            (*KEY_COLUMNS, "rule_score", LABEL_COLUMN, "data_split"),
        )
        write_evaluation(
            classifier,
            write_table(predictions_df, f"{pipeline_dir}/predictions"),
            LABEL_COLUMN,
            f"{pipeline_dir}/evaluation",
        )

    stages = {
        "cleaned": clean_responses,
        "features": lambda: publish_features(
            load_layer("cleaned"), f"{pipeline_dir}/features"
        ),
        "training": lambda: publish_training_table(
            load_layer("features"), f"{pipeline_dir}/training"
        ),
        "labelled": lambda: publish_labels(
            load_layer("training"), f"{pipeline_dir}/labelled"
        ),
        "split": split_dataset,
        "model": fit_model,
        "evaluation": evaluate_model,
    }
    completed_stages = run_stages(spark, pipeline_dir, stages, stage, resume)
    return (
        read_layer(spark, f"{pipeline_dir}/predictions", _RESULT_SCHEMA)
        if "evaluation" in completed_stages
        else no_rows(spark, _RESULT_SCHEMA)
    )


JOBS = (investor_end_to_end,)
