"""Jobs that explain predictions with Shapley values and local surrogate models.

The jobs use the published classifier by default. Pass ``model_dir`` to use one saved by a training job.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.forest.classifier import Classifier, Explainer
from riskloom.forest.growth import Settings
from riskloom.forest.shapley import make_shapley_explainer, with_feature_values
from riskloom.forest.store import (
    load_classifier,
    load_questionnaire,
    load_investor_classifier,
)
from riskloom.forest.surrogate import (
    NUM_TOP_FEATURES,
    NUM_REFIT_FEATURES,
    background,
    make_surrogate_explainer,
)
from riskloom.functions.sql import array_of, transform_columns, lookup
from riskloom.operators import explanations, portfolios
from riskloom.operators.explanations import ROUNDED_SURROGATE
from riskloom.operators.sampling import IS_TRAIN
from riskloom.plans import inputs
from riskloom.plans.investor_models import INVESTOR_FOREST, fit_on_the_past
from riskloom.plans.scoring import (
    load_validated_requests,
    score,
    quarantine_invalid_requests,
)
from riskloom.runtime import run_concurrently, materialize, resolve_output_dir
from riskloom.sources import questionnaires
from riskloom.sources.sinks import write_json, write_table
from riskloom.sources.tables import read_table
from riskloom.vocabulary import ANSWERS


class _ScoringRequests:
    """Valid scoring requests and their classifier. Invalid requests are quarantined under ``refused_to``, if set."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None,
        refused_to: str | None = None,
    ):
        def load_valid_answers() -> DataFrame:
            validated_df = (
                quarantine_invalid_requests(spark, data_dir, refused_to)
                if refused_to
                else load_validated_requests(spark, data_dir)
            )
            return questionnaires.extract_valid_answers(validated_df)

        self._spark, self._data_dir = spark, data_dir
        (self.classifier, self.form), self.answers = run_concurrently(
            spark,
            lambda: load_investor_classifier(spark, data_dir, model_dir),
            load_valid_answers,
        )

    def shapley(self) -> Explainer:
        return make_shapley_explainer(self.classifier)

    def surrogate(self, num_features: int = NUM_TOP_FEATURES) -> Explainer:
        return make_surrogate_explainer(
            self.classifier,
            _load_background_rows(self._spark, self._data_dir),
            num_features,
        )

    def explained(self, *explainers: Explainer) -> DataFrame:
        """Score the requests and apply the given explainers in a single pass."""
        return score(
            self.classifier, self.answers, "objective", "avenue", explainers=explainers
        )


def shapley_top_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the top five positive and top five negative features for each request's predicted risk level.

    Impacts are exact Shapley values for the predicted level's probability. Writes one record per request to
    ``shapley_explanations/``.
    """
    requests = _ScoringRequests(spark, data_dir, model_dir)
    ranked_df = explanations.with_top_impacts(
        requests.explained(requests.shapley()), ANSWERS
    )
    records_df = write_table(
        ranked_df.selectExpr(
            "request_id", "risk_level", "confidence", "positive", "negative"
        ),
        f"{resolve_output_dir(spark, output_dir)}/shapley_explanations",
    )
    unpivoted_df = records_df.selectExpr(
        "*",
        "stack(2, 'positive', positive, 'negative', negative) AS (direction, listed)",
    )
    return unpivoted_df.selectExpr(
        "*", "posexplode(listed) AS (place, entry)"
    ).selectExpr(
        "request_id", "risk_level", "direction", "place + 1 AS feature_rank", "entry.*"
    )


def shapley_waterfall(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Decompose each predicted probability into one row per feature for a waterfall chart.

    The steps start at the model's base value and are ordered from the largest impact to
    the smallest.
    """
    requests = _ScoringRequests(spark, data_dir, model_dir)
    base_values = dict(
        zip(requests.classifier.classes, requests.classifier.base_values)
    )
    return explanations.build_waterfall(
        requests.explained(requests.shapley(), with_feature_values),
        ANSWERS,
        base_values,
    )


def shapley_global_importance(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Rank features by mean absolute Shapley value, per predicted risk level and overall."""
    requests = _ScoringRequests(spark, data_dir, model_dir)
    return explanations.compute_global_importance(
        requests.explained(requests.shapley()), ANSWERS
    )


def explanation_sentences(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Generate investor-facing explanations from the top Shapley values, using the questionnaire captions.

    Each explanation lists up to three features supporting the predicted level and three opposing it.
    """
    requests = _ScoringRequests(spark, data_dir, model_dir)
    ranked_df = explanations.with_top_impacts(
        requests.explained(requests.shapley()), ANSWERS
    )
    reasons_df = explanations.with_reasons(ranked_df, requests.form.captions)
    return reasons_df.selectExpr(
        "request_id", "risk_level", "reasons_for", "reasons_against", "explanation"
    )


def surrogate_background_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the background distribution that the local surrogate models sample from.

    Each feature in the training split is binned by quartile. Each bin includes its fraction of rows,
    mean and standard deviation.
    """
    encoded_df = load_questionnaire(spark, data_dir).codes.apply(
        _load_background_rows(spark, data_dir)
    )
    return background(encoded_df, ANSWERS).bins


def surrogate_top_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Explain each prediction with the top five weights of a local linear surrogate model.

    Writes one record per request to ``surrogate_explanations/``.
    """
    requests = _ScoringRequests(spark, data_dir, model_dir)
    explained_df = requests.explained(requests.surrogate())
    records_df = explained_df.selectExpr(
        "request_id", "risk_level", "confidence", f"{ROUNDED_SURROGATE} AS surrogate"
    )
    return _explode_surrogate_weights(
        write_table(
            records_df,
            f"{resolve_output_dir(spark, output_dir)}/surrogate_explanations",
        )
    )


def surrogate_conditions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Report the top ten surrogate weights per prediction, each with its feature value and bin condition.

    A condition such as ``age <= 25.00`` describes the request's bin, and ``bin_choices`` lists the questionnaire
    choices whose encoded values satisfy it. Writes the top five to ``surrogate_conditions/`` as a JSON record.
    """
    requests = _ScoringRequests(spark, data_dir, model_dir)
    explained_df = materialize(
        requests.explained(requests.surrogate(NUM_REFIT_FEATURES), with_feature_values)
    )
    top_conditions_expr = f"transform(slice({ROUNDED_SURROGATE}, 1, {NUM_TOP_FEATURES}), s -> struct(s.bin_condition, s.weight))"
    records_df = explained_df.selectExpr(
        "request_id", "risk_level", "confidence", f"{top_conditions_expr} AS conditions"
    )
    write_json(
        records_df, f"{resolve_output_dir(spark, output_dir)}/surrogate_conditions"
    )

    category_codes = requests.classifier.codes.restricted_to(requests.form.codes, spark)
    choices_expr = transform_columns(
        array_of(category_codes.get(name, {})) for name in ANSWERS
    )
    codes_expr = transform_columns(
        array_of(category_codes.get(name, {}).values()) for name in ANSWERS
    )
    exploded_df = explained_df.selectExpr(
        "*", "posexplode(surrogate) AS (place, entry)"
    )
    is_in_bin = f"{codes_expr}[i][n] > entry.bin_above AND {codes_expr}[i][n] <= entry.bin_up_to"
    return exploded_df.selectExpr(
        "*", f"int(array_position({array_of(ANSWERS)}, entry.feature)) - 1 AS i"
    ).selectExpr(
        "request_id",
        "risk_level",
        "confidence",
        "place + 1 AS feature_rank",
        "entry.feature",
        "feature_values[i] AS feature_value",
        "entry.bin_condition",
        f"filter({choices_expr}[i], (choice, n) -> {is_in_bin}) AS bin_choices",
        f"round(entry.weight, {explanations.DECIMALS}) AS weight",
    )


def surrogate_sentences(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Describe the effect of each of a request's top five surrogate features in one sentence."""
    requests = _ScoringRequests(spark, data_dir, model_dir)
    weights_df = _explode_surrogate_weights(requests.explained(requests.surrogate()))
    sentence_expr = explanations.surrogate_sentence_expr(requests.form.captions)
    return weights_df.selectExpr(
        "* EXCEPT (bin_no, weight)", f"{sentence_expr} AS sentence"
    )


def explainer_agreement(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compare each request's top five Shapley features with its top five surrogate features.

    An explanation is more reliable when two independent methods agree on it.
    """
    requests = _ScoringRequests(spark, data_dir, model_dir)
    explained_df = requests.explained(requests.shapley(), requests.surrogate())
    return explanations.with_explainer_agreement(explained_df, ANSWERS).selectExpr(
        "request_id",
        "risk_level",
        "shapley_features",
        "surrogate_features",
        "n_shared",
        "same_top",
    )


def investor_assessment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Build the full investor assessment: risk level, portfolio, explanations and a short summary.

    Writes one JSON record per valid request to ``assessments/``. Invalid requests are quarantined in
    ``refused_requests/`` with their validation error.
    """
    output_path = resolve_output_dir(spark, output_dir)
    requests = _ScoringRequests(spark, data_dir, model_dir, refused_to=output_path)
    explained_df = requests.explained(requests.shapley(), requests.surrogate())
    rules_df, sectors_df = (
        read_table(spark, data_dir, name) for name in ("profile_rules", "sector_stocks")
    )
    recommendations_df = portfolios.with_portfolios(
        explanations.with_top_impacts(explained_df, ANSWERS), rules_df, sectors_df
    )
    records_df = explanations.with_summary(
        recommendations_df, requests.form.captions
    ).selectExpr(
        "request_id",
        "struct(risk_level, confidence) AS prediction",
        f"struct({', '.join(portfolios.PORTFOLIO_COLUMNS)}, stocks_pct) AS portfolio",
        "struct(positive, negative, top_feature, top_caption) AS shapley",
        f"{ROUNDED_SURROGATE} AS surrogate",
        "summary",
    )
    return write_json(records_df, f"{output_path}/assessments").selectExpr(
        "request_id",
        "prediction.*",
        *(
            f"portfolio.{name}"
            for name in ("investment_horizon", "stocks_pct", "recommended_stocks")
        ),
        "shapley.top_feature",
        "shapley.top_caption",
        "summary",
    )


@inputs.empty_on_insufficient_data(
    "not_empty",
    schema="request_id BIGINT, previous_level STRING, risk_level STRING, confidence DOUBLE, changed BOOLEAN, "
    "base_value DOUBLE, impacts ARRAY<DOUBLE>",
)
def investor_retrain_rescore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = INVESTOR_FOREST,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore and explain requests with a retrained forest, flagging risk levels that differ from the published model's.

    Saves the new model to ``investor_model/``. If ``model_dir`` is set, that model is loaded instead of retraining.
    Writes results to ``rescored_requests/`` and quarantines invalid requests in ``refused_requests/``.
    """
    output_path = resolve_output_dir(spark, output_dir)

    def load_or_train_model() -> Classifier:
        return (
            load_classifier(spark, model_dir)
            if model_dir
            else fit_on_the_past(spark, data_dir, output_path, settings)[1]
        )

    requests, retrained_model = run_concurrently(
        spark,
        lambda: _ScoringRequests(spark, data_dir, None, refused_to=output_path),
        load_or_train_model,
    )
    baseline_df = score(
        requests.classifier, requests.answers, *ANSWERS
    ).withColumnRenamed("risk_level", "previous_level")
    rescored_df = retrained_model.predict(
        baseline_df,
        ("request_id", "previous_level"),
        [make_shapley_explainer(retrained_model)],
    )
    records_df = rescored_df.selectExpr(
        "request_id",
        "previous_level",
        "predicted_level AS risk_level",
        "confidence",
        "predicted_level != previous_level AS changed",
        f"{lookup('predicted_level', dict(zip(retrained_model.classes, retrained_model.base_values)))} AS base_value",
        "impacts",
    )
    return write_table(records_df, f"{output_path}/rescored_requests")


def _load_background_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_investors_with_split(spark, data_dir).where(IS_TRAIN)


def _explode_surrogate_weights(explained_df: DataFrame) -> DataFrame:
    exploded_df = explained_df.selectExpr(
        "request_id", "risk_level", "posexplode(surrogate) AS (place, entry)"
    )
    fields = (f"entry.{name}" for name in ("feature", "bin_no", "weight"))
    return exploded_df.selectExpr(
        "request_id", "risk_level", "place + 1 AS feature_rank", *fields
    )


JOBS = (
    shapley_top_features,
    shapley_waterfall,
    shapley_global_importance,
    explanation_sentences,
    surrogate_background_bins,
    surrogate_top_features,
    surrogate_conditions,
    surrogate_sentences,
    explainer_agreement,
    investor_assessment,
    investor_retrain_rescore,
)
