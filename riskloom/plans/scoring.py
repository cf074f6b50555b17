"""Jobs that validate questionnaires and batch-score them with the published classifier."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.forest.classifier import Classifier, Explainer
from riskloom.forest.store import load_questionnaire, load_investor_classifier
from riskloom.forest.what_if import FeatureChange, make_what_if_explainer
from riskloom.frames import aggregate
from riskloom.functions.sql import array_of, transform_columns
from riskloom.functions.text import strip
from riskloom.runtime import run_concurrently, materialize, resolve_output_dir
from riskloom.sources import questionnaires
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_table
from riskloom.vocabulary import ANSWERS, CATEGORICAL_ANSWERS, FORM_RANGES


def scoring_request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each request's keys and value types, and quarantine invalid requests in ``refused_requests/``."""
    validated_df = quarantine_invalid_requests(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    return validated_df.selectExpr("request_id", "verdict", "offending_keys")


def investor_risk_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tidy: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the risk level of every valid request, and write ``predictions/`` and ``refused_requests/``.

    Categories must match the form exactly, unless ``tidy`` trims and title-cases them first.
    ``model_dir`` points to a model saved by a training job, to use instead of the published one.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    (classifier, _), validated_df = run_concurrently(
        spark,
        lambda: load_investor_classifier(spark, data_dir, model_dir),
        lambda: quarantine_invalid_requests(spark, data_dir, base_dir),
    )
    predictions_df = score(
        classifier,
        questionnaires.extract_valid_answers(validated_df, tidy),
        "investor_id",
    )
    return write_table(predictions_df, f"{base_dir}/predictions")


def investor_what_if(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """For each valid request, find the single answer change that maximises each other risk level's probability.

    Every alternative choice on the form is scored with the saved classifier. ``n_flips`` counts the changes
    that flip the prediction to the target level. Ties are broken by form order. Invalid requests are
    quarantined in ``refused_requests/``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    (classifier, form), validated_df = run_concurrently(
        spark,
        lambda: load_investor_classifier(spark, data_dir, model_dir),
        lambda: quarantine_invalid_requests(spark, data_dir, base_dir),
    )
    encoded_choices = classifier.codes.restricted_to(form.codes, spark)
    encoded_choices |= {
        name: {str(value): value for value in values}
        for name, values in FORM_RANGES.items()
    }
    changes = [
        FeatureChange(name, value, answer)
        for name in ANSWERS
        for answer, value in encoded_choices[name].items()
    ]
    explainers = [make_what_if_explainer(classifier, changes)]
    explained_df = classifier.predict(
        questionnaires.extract_valid_answers(validated_df), ["request_id"], explainers
    )
    outcomes_df = explained_df.selectExpr(
        "*", "posexplode(what_if) AS (target, outcome)"
    ).selectExpr(
        "request_id",
        f"{array_of(classifier.classes)}[target] AS target_level",
        "predicted_level AS risk_level",
        "probabilities[target] AS current_probability",
        "outcome.n_flips",
        "outcome.best_probability",
        f"{array_of(change.feature for change in changes)}[outcome.change_no] AS feature",
        f"{array_of(change.answer for change in changes)}[outcome.change_no] AS new_answer",
    )
    return outcomes_df.where("target_level != risk_level")


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count categorical answers that pass validation but match no form choice, so are unknown to the model.

    ``near_choice`` is the choice that matches the answer when case and surrounding whitespace are ignored.
    """
    form = load_questionnaire(spark, data_dir)
    choices_expr = f"{transform_columns(array_of(form.codes.categories[name]) for name in CATEGORICAL_ANSWERS)}[i]"
    valid_df = load_validated_requests(spark, data_dir).where(questionnaires.IS_VALID)
    unseen_df = valid_df.selectExpr("posexplode(texts) AS (i, answer)").where(
        f"NOT array_contains({choices_expr}, answer)"
    )
    near_matches_expr = f"filter({choices_expr}, choice -> lower({strip('choice')}) = lower({strip('answer')}))"
    return aggregate(unseen_df, ["i", "answer"], "count(*) AS n_requests").selectExpr(
        f"{array_of(CATEGORICAL_ANSWERS)}[i] AS feature",
        "answer",
        "n_requests",
        f"array_min({near_matches_expr}) AS near_choice",
    )


def load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated scoring requests with their validation verdicts."""
    return questionnaires.validate(
        questionnaires.deduplicate_requests(
            read_table(spark, data_dir, "scoring_requests")
        )
    )


def quarantine_invalid_requests(
    spark: SparkSession, data_dir: str, base_dir: str
) -> DataFrame:
    """Write invalid requests, with payload and rejection reason, under ``base_dir``.

    Returns all deduplicated requests with their validation verdicts.
    """
    validated_df = materialize(load_validated_requests(spark, data_dir))
    write_table(
        questionnaires.get_invalid_requests(validated_df),
        f"{base_dir}/refused_requests",
    )
    return validated_df


def score(
    classifier: Classifier,
    answers_df: DataFrame,
    *passthrough_cols: str,
    explainers: tuple[Explainer, ...] = (),
) -> DataFrame:
    """Predict each request's ``risk_level``, with its ``confidence`` rounded to four decimals.

    The result also includes ``request_id``, the ``passthrough_cols`` and any explanation columns.
    """
    predictions_df = classifier.predict(
        answers_df, ("request_id", *passthrough_cols), explainers
    )
    return predictions_df.selectExpr(
        "* EXCEPT (probabilities, predicted_level, confidence)",
        "predicted_level AS risk_level",
        "round(confidence, 4) AS confidence",
    )


JOBS = (
    scoring_request_validation,
    investor_risk_predict,
    investor_what_if,
    unseen_category_report,
)
