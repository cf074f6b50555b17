"""``pyspark.ml`` stages for category encoding and random forests, usable in pipelines, tuning, evaluation and persistence.

Names follow ``pyspark.ml`` conventions. A model's trees, category codes and class names are saved in its stage's directory.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasOutputCols,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, struct

from riskloom.errors import SchemaError
from riskloom.forest.blocks import MAX_BINS
from riskloom.forest.classifier import Classifier
from riskloom.forest.growth import Settings
from riskloom.forest.store import (
    load_classifier,
    load_category_codes,
    save_classifier,
    save_category_codes,
)
from riskloom.forest.training import TrainingSet
from riskloom.frames import collect_at_most
from riskloom.functions.sql import quoted
from riskloom.operators.encoding import CategoryCodes
from riskloom.operators.quality import require_columns
from riskloom.vocabulary import SEED

MAX_CLASSES = 256
CODE_SUFFIX = "_code"
LABEL_INDEX = "label"

# The params that correspond to the fields of ``Settings``, in field order.
_FOREST_PARAM_NAMES = ("numTrees", "maxDepth", "minLeafRows", "minSplitRows")


def build_classifier_pipeline(
    features: Sequence[str],
    categorical: Sequence[str],
    label: str,
    classes: Sequence[str],
    key: Sequence[str],
    settings: Settings,
) -> Pipeline:
    """Build a pipeline for unencoded rows with three stages: label indexer, category encoder and random forest.

    The indexer adds the numeric ``label`` that evaluators expect, and is a no-op if the input has no label column.
    """
    code_cols = {name: name + CODE_SUFFIX for name in categorical}
    input_cols = [code_cols.get(name, name) for name in features]
    forest = ForestClassifier(
        inputCols=input_cols, labelCol=label, keyCols=key, classes=classes
    ).setSettings(settings)
    indexer = StringIndexerModel.from_labels(
        list(classes), label, LABEL_INDEX, handleInvalid="keep"
    )
    return Pipeline(
        stages=[
            indexer,
            CategoryEncoder(
                inputCols=list(code_cols), outputCols=list(code_cols.values())
            ),
            forest,
        ]
    )


def _make_param(name: str, doc: str, converter=TypeConverters.toInt) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _KeywordParamsStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept their params as keyword arguments."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def setParams(self, **params):
        """Set parameters by name."""
        return self._set(**params)

    def _check(self, df: DataFrame, output_cols: Sequence[str]) -> None:
        require_columns(df, self.getInputCols(), f"the input of {self.uid}")
        if conflicts := sorted(
            {name.lower() for name in output_cols}
            & {name.lower() for name in df.columns}
        ):
            raise SchemaError(
                f"the input of {self.uid} already has the output columns {conflicts}"
            )


class _FittedStage(_KeywordParamsStage, Model):
    """Base class for models that persist their fitted state in a ``data`` subdirectory."""

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance._save_data(self.sparkSession, f"{path}/data")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        model = super().load(path)
        model._load_data(self.sparkSession, f"{path}/data")
        return model


class CategoryEncoder(_KeywordParamsStage, HasOutputCols, Estimator):
    """Fits an alphabetical ordinal encoding for each of ``inputCols``. Null is treated as a separate category."""

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        self._check(dataset, self.getOutputCols())
        model = self._copyValues(CategoryEncoderModel()._resetUid(self.uid))
        model.codes = CategoryCodes.learn(
            _copy_inputs_as_strings(dataset, self), self.getOutputCols()
        )
        return model


class CategoryEncoderModel(_FittedStage, HasOutputCols):
    """Encodes ``inputCols`` into ``outputCols`` using the fitted ``codes``. Unseen categories are encoded as -1."""

    codes: CategoryCodes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self._check(dataset, self.getOutputCols())
        return self.codes.apply(_copy_inputs_as_strings(dataset, self))

    def _save_data(self, spark: SparkSession, path: str) -> None:
        save_category_codes(spark, self.codes, path)

    def _load_data(self, spark: SparkSession, path: str) -> None:
        self.codes = load_category_codes(spark, path)


class _ForestParams(HasLabelCol, HasPredictionCol, HasProbabilityCol, HasSeed):
    numTrees = _make_param("numTrees", "the number of trees")
    maxDepth = _make_param(
        "maxDepth", "the greatest depth of a tree, or 0 for no limit"
    )
    minLeafRows = _make_param("minLeafRows", "the fewest rows that a leaf may have")
    minSplitRows = _make_param(
        "minSplitRows", "the fewest rows that a node needs to be split"
    )
    maxBins = _make_param(
        "maxBins", "the quantile bins between which a feature can be split"
    )
    keyCols = _make_param(
        "keyCols",
        "the columns that identify a row and decide its draws",
        TypeConverters.toListString,
    )
    classes = _make_param(
        "classes",
        "the class names in order; if none, those that occur",
        TypeConverters.toListString,
    )
    predictedClassCol = _make_param(
        "predictedClassCol",
        "the column for the predicted class name",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            **dict(zip(_FOREST_PARAM_NAMES, Settings())), maxBins=MAX_BINS, seed=SEED
        )
        self._setDefault(classes=[], predictedClassCol="predicted_level")

    def getSettings(self) -> Settings:
        """Return the four forest hyperparameters as ``Settings``."""
        return Settings(*map(self.getOrDefault, _FOREST_PARAM_NAMES))


class ForestClassifier(_KeywordParamsStage, _ForestParams, Estimator):
    """Fits a random forest on the nullable numeric ``inputCols`` to predict the class names in ``labelCol``."""

    def setSettings(self, settings: Settings) -> "ForestClassifier":
        """Set the four forest hyperparameters from ``settings``."""
        return self._set(**dict(zip(_FOREST_PARAM_NAMES, settings)))

    def _fit(self, dataset: DataFrame) -> "ForestClassificationModel":
        features = self.getInputCols()
        label = self.getLabelCol()
        key_cols = self.getOrDefault(self.keyCols)
        require_columns(
            dataset, [*features, label, *key_cols], f"the input of {self.uid}"
        )
        df = dataset.select(*map(quoted, dict.fromkeys([*features, label, *key_cols])))
        label = f"string({quoted(label)})"
        classes = self.getOrDefault(self.classes) or _collect_class_names(df, label)
        options = {"seed": self.getSeed(), "max_bins": self.getOrDefault(self.maxBins)}
        training_set = TrainingSet(
            df, features, label, classes, list(map(quoted, key_cols)), **options
        )
        model = self._copyValues(ForestClassificationModel()._resetUid(self.uid))._set(
            classes=classes
        )
        model.classifier = Classifier.of_trees(
            training_set.grow(self.getSettings()), features, classes
        )
        return model


class ForestClassificationModel(_FittedStage, _ForestParams):
    """Adds a class probability vector and the predicted class's index and name. Ties go to the first class.

    The underlying ``classifier`` also provides out-of-bag votes and explanations.
    """

    classifier: Classifier

    @property
    def featureImportances(self) -> DenseVector:
        """Normalised Gini importance of each feature, in ``inputCols`` order."""
        importances = {
            name: importance for name, importance, _ in self.classifier.importances()
        }
        return DenseVector([importances[name] for name in self.getInputCols()])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        class_index = (
            array_position(lit(list(self.classifier.classes)), col("predicted_level"))
            - 1
        )
        outputs = {
            self.getProbabilityCol(): array_to_vector(col("probabilities")),
            self.getPredictionCol(): class_index.cast("double"),
            self.getOrDefault(self.predictedClassCol): col("predicted_level"),
        }
        self._check(dataset, list(outputs))
        input_df = dataset.select(
            struct("*").alias("given"), *map(quoted, self.getInputCols())
        )
        scored_df = self.classifier.predict(input_df, ["given"])
        return scored_df.select(
            "given.*", *(column.alias(name) for name, column in outputs.items())
        )

    def _save_data(self, spark: SparkSession, path: str) -> None:
        classifier = self.classifier
        save_classifier(
            classifier.trees,
            classifier.features,
            classifier.classes,
            classifier.codes,
            path,
        )

    def _load_data(self, spark: SparkSession, path: str) -> None:
        self.classifier = load_classifier(spark, path)


def _copy_inputs_as_strings(
    df: DataFrame, stage: CategoryEncoder | CategoryEncoderModel
) -> DataFrame:
    col_pairs = zip(stage.getOutputCols(), stage.getInputCols(), strict=True)
    return df.withColumns(
        {
            output_col: col(quoted(input_col)).cast("string")
            for output_col, input_col in col_pairs
        }
    )


def _collect_class_names(df: DataFrame, label_expr: str) -> list[str]:
    rows = collect_at_most(
        df.selectExpr(f"{label_expr} AS name").dropna().distinct(),
        MAX_CLASSES,
        "the list of classes",
    )
    return sorted(name for (name,) in rows)
