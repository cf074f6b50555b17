"""Tests for the forest's ``pyspark.ml`` pipeline stages and the jobs that tune and package the investor model."""

import json

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from riskloom.errors import SchemaError
from riskloom.forest.growth import Settings
from riskloom.forest.ml import build_classifier_pipeline
from tests.samples import make_investor
from tests.support import assert_same_rows

SETTING_COLUMNS = list(Settings._fields)


@pytest.fixture(scope="module")
def pets(spark):
    """Return a DataFrame whose label depends on the interaction of a numeric and a nullable categorical feature."""
    df = spark.range(600).selectExpr(
        "id", "double(id % 7) AS size", "get(array('cat', 'dog'), int(id % 3)) AS kind"
    )
    return df.selectExpr(
        "*",
        "IF((size > 3) = (kind <=> 'dog'), 'yes', 'no') AS verdict",
        "'kept' AS `odd name`",
    )


def test_train_validation_split_tunes_reloaded_pipeline(pets, tmp_path):
    pipeline = build_classifier_pipeline(
        ["size", "kind"], ["kind"], "verdict", ["no", "yes"], ["id"], Settings(7, 1)
    )
    pipeline.save(f"{tmp_path}/unfitted")
    pipeline = Pipeline.load(f"{tmp_path}/unfitted")
    grid = ParamGridBuilder().addGrid(pipeline.getStages()[-1].maxDepth, [1, 4]).build()
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    tuned_model = TrainValidationSplit(
        estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    ).fit(pets)
    assert (
        tuned_model.validationMetrics[0] < 0.8 and tuned_model.validationMetrics[1] == 1
    )

    tuned_model.bestModel.save(f"{tmp_path}/fitted")
    model = PipelineModel.load(f"{tmp_path}/fitted")
    assert model.stages[-1].getSettings() == Settings(7, 4)
    assert 0.1 < model.stages[-1].featureImportances[0] < 0.9
    unlabelled_df = pets.drop("verdict").replace("cat", "never seen")
    scored_df = model.transform(unlabelled_df)
    assert scored_df.columns == [
        *unlabelled_df.columns,
        "kind_code",
        "probability",
        "prediction",
        "predicted_level",
    ]
    assert dict(scored_df.select("kind", "kind_code").distinct().collect()) == {
        None: 0,
        "never seen": -1,
        "dog": 2,
    }
    assert_same_rows(
        scored_df.selectExpr("id", "predicted_level AS verdict"),
        pets.select("id", "verdict"),
    )
    with pytest.raises(SchemaError, match="kind_code"):
        model.transform(scored_df)
