"""Jobs that compute model evaluation metrics from the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import with_columns, with_columns_evaluated_once
from riskloom.functions.numbers import is_finite
from riskloom.functions.sql import transform_columns, is_in
from riskloom.functions.text import canonicalize_word
from riskloom.operators import evaluation
from riskloom.operators.evaluation import Confusion
from riskloom.runtime import run_concurrently, resolve_output_dir
from riskloom.sources.sinks import write_json, write_text
from riskloom.sources.tables import read_table
from riskloom.vocabulary import INVESTOR_CLASSES

MODEL_KEY = ("model_name",)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full 3x3 confusion matrix for each model on the test split."""
    return _build_confusion_matrix(spark, data_dir).matrix()


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 for each model on the test split.

    Also writes the report to ``classification_report/`` as JSON and text.
    """
    report_dir = f"{resolve_output_dir(spark, output_dir)}/classification_report"
    confusion = _build_confusion_matrix(spark, data_dir).materialized()
    report_df = confusion.class_report()
    run_concurrently(
        spark,
        lambda: write_json(report_df, f"{report_dir}/json"),
        lambda: write_text(confusion.text_report(), f"{report_dir}/text"),
    )
    return report_df


def agreement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cohen's kappa and the Matthews correlation coefficient per model. Both are 0 at chance level."""
    return (
        _build_confusion_matrix(spark, data_dir)
        .summary()
        .selectExpr(*MODEL_KEY, "n_predictions", "cohen_kappa", "matthews_corr")
    )


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag models whose train accuracy is far above their test accuracy."""
    predictions_df = _load_class_predictions(spark, data_dir, "train", "test")
    return evaluation.split_accuracies(
        predictions_df, "actual_level", "predicted_level", MODEL_KEY
    )


def roc_auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC-AUC for each model and class.

    The ROC-AUC is exact, with ties counting as 0.5. It is null for a class with no positive or no
    negative examples.
    """
    class_auc_df = evaluation.roc_auc(
        _load_test_scores(spark, data_dir), INVESTOR_CLASSES, "actual_level", MODEL_KEY
    )
    return with_columns(
        class_auc_df, macro_auc=evaluation.macro_auc("OVER (PARTITION BY model_name)")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's per-class ROC-AUC from score histograms, to within 0.002."""
    return evaluation.approx_roc_auc(
        _load_test_scores(spark, data_dir), INVESTOR_CLASSES, "actual_level", MODEL_KEY
    )


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    log_df = read_table(spark, data_dir, "prediction_log")
    return log_df.where(f"{is_in('data_split', splits)} AND actual_level IS NOT NULL")


def _load_class_predictions(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    """Load deduplicated predictions of a known class, ignoring case and surrounding whitespace."""
    labelled_df = _load_labelled_predictions(spark, data_dir, *splits)
    predictions_df = with_columns_evaluated_once(
        labelled_df, predicted_level=canonicalize_word("risk_level", INVESTOR_CLASSES)
    )
    columns = (
        "prediction_id",
        *MODEL_KEY,
        "data_split",
        "actual_level",
        "predicted_level",
    )
    return (
        predictions_df.where("predicted_level IS NOT NULL")
        .selectExpr(*columns)
        .distinct()
    )


def _build_confusion_matrix(spark: SparkSession, data_dir: str) -> Confusion:
    predictions_df = _load_class_predictions(spark, data_dir, "test")
    return Confusion.of(
        predictions_df, INVESTOR_CLASSES, "actual_level", "predicted_level", MODEL_KEY
    )


def _load_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated test predictions that have a finite probability for every class."""
    test_df = _load_labelled_predictions(spark, data_dir, "test")
    probability_cols = [name.lower() for name in INVESTOR_CLASSES]
    flattened_df = test_df.selectExpr(
        "prediction_id", *MODEL_KEY, "actual_level", "probabilities.*"
    )
    scores_df = flattened_df.where(
        " AND ".join(map(is_finite, probability_cols))
    ).distinct()
    return with_columns(scores_df, probabilities=transform_columns(probability_cols))


JOBS = (
    confusion_matrix,
    classification_report,
    agreement_metrics,
    overfit_gap,
    roc_auc_one_vs_rest,
    approx_roc_auc,
)
