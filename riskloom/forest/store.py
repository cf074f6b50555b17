"""Save and load classifiers. A saved model is a directory of ordinary tables and JSON metadata."""

import json
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.forest.classifier import Classifier
from riskloom.frames import collect_at_most
from riskloom.functions.sql import is_in
from riskloom.operators.encoding import CODES_SCHEMA, CategoryCodes
from riskloom.runtime import run_concurrently
from riskloom.sources import storage
from riskloom.sources.sinks import write_json_summary, write_table
from riskloom.sources.staging import staged
from riskloom.sources.tables import SCHEMAS, read_layer, read_table
from riskloom.vocabulary import ANSWERS, CATEGORICAL_ANSWERS, INVESTOR_CLASSES


class Questionnaire(NamedTuple):
    """Questionnaire metadata: each field's display caption and the category codes for its choices."""

    captions: dict[str, str]
    codes: CategoryCodes


def load_questionnaire(spark: SparkSession, data_dir: str) -> Questionnaire:
    """Load the questionnaire from ``form_fields``. A missing caption defaults to the title-cased field name."""
    fields_df = read_table(spark, data_dir, "form_fields").where(
        is_in("feature", ANSWERS)
    )
    fields = {
        field.feature: field
        for field in collect_at_most(fields_df, len(ANSWERS), "form_fields")
    }
    if missing := [name for name in ANSWERS if name not in fields]:
        raise MissingInputError(f"form_fields has no entry for {missing}")
    return Questionnaire(
        {
            name: name.replace("_", " ").title() if row.caption is None else row.caption
            for name, row in fields.items()
        },
        CategoryCodes(
            {name: sorted(fields[name].choices) for name in CATEGORICAL_ANSWERS}
        ),
    )


def load_investor_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> tuple[Classifier, Questionnaire]:
    """Load the investor classifier and its questionnaire.

    Defaults to the published model in the ``forest_trees`` and ``form_fields`` tables. Pass
    ``model_dir`` to load a model saved by a training job instead.
    """
    if model_dir:
        return load_classifier(spark, model_dir), load_questionnaire(spark, data_dir)
    classifier, questionnaire = run_concurrently(
        spark,
        lambda: Classifier.of_trees(
            read_table(spark, data_dir, "forest_trees"), ANSWERS, INVESTOR_CLASSES
        ),
        lambda: load_questionnaire(spark, data_dir),
    )
    return replace(classifier, codes=questionnaire.codes), questionnaire


def save_category_codes(spark: SparkSession, codes: CategoryCodes, path: str) -> None:
    """Save category codes so that later runs can apply them without the training data."""
    if codes.categories:
        write_table(codes.to_table(spark), f"{path}/codes")
    write_json_summary(
        spark,
        f"{path}/codes.json",
        {"features": list(codes.categories), "null_as": codes.null_as},
    )


def load_category_codes(spark: SparkSession, path: str) -> CategoryCodes:
    """Load category codes saved by ``save_category_codes``."""
    metadata = _read_json_metadata(spark, f"{path}/codes.json")
    if not metadata["features"]:
        return CategoryCodes({})
    return CategoryCodes.from_table(
        read_layer(spark, f"{path}/codes", CODES_SCHEMA), **metadata
    )


def save_classifier(
    trees_df: DataFrame,
    features: Sequence[str],
    classes: Sequence[str],
    codes: CategoryCodes,
    path: str,
) -> None:
    """Save a DataFrame of trees with its feature names, class names and category codes.

    All artifacts are staged and replace any existing model together, so new trees are never paired with stale codes.
    """
    spark = trees_df.sparkSession
    with staged(spark, path, "{trees,codes,codes.json,model.json,_*}") as staging_dir:
        run_concurrently(
            spark,
            lambda: write_table(trees_df, f"{staging_dir}/trees"),
            lambda: save_category_codes(spark, codes, staging_dir),
        )
        write_json_summary(
            spark,
            f"{staging_dir}/model.json",
            {"features": list(features), "classes": list(classes)},
        )


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a classifier saved by ``save_classifier``. Raises ``MissingInputError`` if any artifact is missing."""
    metadata = _read_json_metadata(spark, f"{path}/model.json")
    trees_df = read_layer(spark, f"{path}/trees", SCHEMAS["forest_trees"])
    classifier, codes = run_concurrently(
        spark,
        lambda: Classifier.of_trees(trees_df, **metadata),
        lambda: load_category_codes(spark, path),
    )
    return replace(classifier, codes=codes)


def _read_json_metadata(spark: SparkSession, path: str) -> dict:
    text = storage.read_text(spark, path)
    if text is None:
        raise MissingInputError(f"the saved model lacks {path}")
    return json.loads(text)
