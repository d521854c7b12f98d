"""A common interface to train, score and save three MLlib classifiers for a binary ``label``."""

from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsift.hyperparameters import DEFAULT_HYPERPARAMETERS, Hyperparameters
from lendsift.operators.training_rows import (
    INPUT_VECTOR,
    N_CLASSES,
    TrainingRows,
    dealt_out,
)
from lendsift.operators.vectors import FEATURES, to_ml_vector
from lendsift.reporting import logger
from lendsift.sources.locations import Location

CLASSIFIERS = ("gbt", "rf", "mlp")
ACCEPT_THRESHOLD = 0.5

# Limits recomputation after an executor failure to this many boosted trees.
_TREES_PER_CHECKPOINT = 25

_MODEL_VECTOR = "_model_vector"
_PROBABILITY = "_probability"


@dataclass(frozen=True)
class Classifier:
    """A trained model. If the training set was empty, it has no pipeline and predicts null."""

    kind: str
    n_features: int
    n_train: int
    n_train_accepted: int
    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls,
        kind: str,
        train: DataFrame,
        n_features: int,
        settings: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    ) -> "Classifier":
        """Train one of ``CLASSIFIERS`` on the ``label`` and ``features`` of all rows, as given."""
        with dealt_out(train, n_features) as training_data:
            return cls.fit_dealt(kind, training_data, settings)

    @classmethod
    def fit_dealt(
        cls,
        kind: str,
        training_data: TrainingRows,
        settings: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    ) -> "Classifier":
        """Train like ``fit``, using prepared data that can be reused across training runs."""
        if kind not in CLASSIFIERS:
            raise ValueError(f"classifier must be one of {CLASSIFIERS}, not {kind!r}")
        if training_data.n_rows == 0:
            logger.warning("no rows to train %s on; it will score no row", kind)
            return cls(kind, training_data.n_features, 0, 0, None)
        fit_stages = {
            "gbt": _fit_boosted_trees,
            "rf": _fit_random_forest,
            "mlp": _fit_perceptron,
        }[kind]
        pipeline = PipelineModel(fit_stages(training_data, settings))
        model = pipeline.stages[-1]
        model.setProbabilityCol(_PROBABILITY).setRawPredictionCol("").setPredictionCol(
            ""
        )
        return cls(
            kind,
            training_data.n_features,
            training_data.n_rows,
            training_data.n_accepted,
            pipeline,
        )

    @property
    def is_trained(self) -> bool:
        return self.pipeline is not None

    @property
    def model(self) -> Transformer | None:
        """The MLlib model in the final pipeline stage."""
        return self.pipeline.stages[-1] if self.pipeline else None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``prediction``; both null if untrained.

        A feature dimension mismatch fails the job, since MLlib would silently score some such rows.
        """
        if self.pipeline is None:
            scored = df.withColumn("score", F.lit(None).cast("double"))
        else:
            vectors = df.select(
                "*", to_ml_vector(F.col(FEATURES), self.n_features, INPUT_VECTOR)
            )
            score = vector_to_array(F.col(_PROBABILITY))[1]
            scored = self.pipeline.transform(vectors).withColumn("score", score)
            scored = scored.drop(INPUT_VECTOR, _MODEL_VECTOR, _PROBABILITY)
        return scored.withColumn("prediction", predict_from_score(F.col("score")))

    def describe(self) -> dict[str, Any]:
        """Return the model's type, size and training row counts."""
        metadata = {
            "classifier": self.kind,
            "n_classes": N_CLASSES,
            "n_features": self.n_features,
            "n_train": self.n_train,
            "n_train_accepted": self.n_train_accepted,
        }
        if self.model is None:
            return metadata
        if self.kind == "mlp":
            return {**metadata, "layers": list(self.model.getLayers())}
        return {
            **metadata,
            "n_trees": self.model.getNumTrees,
            "n_nodes": self.model.totalNumNodes,
        }

    def save(self, directory: Location) -> None:
        if self.pipeline:
            self.pipeline.save((directory / "stages").path)
        (directory / "model.json").write_json(self.describe())

    @classmethod
    def load(cls, directory: Location) -> "Classifier":
        metadata = (directory / "model.json").read_json()
        stages_dir = directory / "stages"
        pipeline = PipelineModel.load(stages_dir.path) if stages_dir.exists() else None
        counts = (
            metadata[name] for name in ("n_features", "n_train", "n_train_accepted")
        )
        return cls(metadata["classifier"], *counts, pipeline)


def predict_from_score(score: Column) -> Column:
    """Threshold a score to 1 (accept) or 0 (decline)."""
    return (score > ACCEPT_THRESHOLD).cast("int")


def _fit_boosted_trees(
    train: TrainingRows, settings: Hyperparameters
) -> list[Transformer]:
    gbt = GBTClassifier(
        featuresCol=INPUT_VECTOR,
        maxIter=settings.n_boosted_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.boosting_step,
        checkpointInterval=_TREES_PER_CHECKPOINT,
        seed=settings.seed,
    )
    indexer = _fit_category_indexer(train, settings.max_categories)
    if indexer is None:
        return [gbt.fit(train.vectors)]
    return [
        indexer,
        gbt.setFeaturesCol(_MODEL_VECTOR).fit(indexer.transform(train.vectors)),
    ]


def _fit_category_indexer(
    train: TrainingRows, max_categories: int
) -> Transformer | None:
    """Fit an indexer that marks low-cardinality features as categorical, if there are any."""
    if not 2 <= max_categories < train.n_rows:
        return None
    indexer = VectorIndexer(
        inputCol=INPUT_VECTOR,
        outputCol=_MODEL_VECTOR,
        maxCategories=max_categories,
        handleInvalid="keep",
    ).fit(train.vectors)
    return indexer if indexer.categoryMaps else None


def _fit_random_forest(
    train: TrainingRows, settings: Hyperparameters
) -> list[Transformer]:
    forest = RandomForestClassifier(
        featuresCol=INPUT_VECTOR,
        numTrees=settings.n_forest_trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
    )
    return [forest.fit(train.vectors)]


def _fit_perceptron(
    train: TrainingRows, settings: Hyperparameters
) -> list[Transformer]:
    # Standardise the inputs: sigmoid units learn little from unscaled features in 100 iterations.
    scaler = StandardScaler(
        inputCol=INPUT_VECTOR, outputCol=_MODEL_VECTOR, withMean=True
    )
    scaler_model = scaler.fit(train.vectors)
    mlp = MultilayerPerceptronClassifier(
        featuresCol=_MODEL_VECTOR,
        layers=[train.n_features, *settings.hidden_layers, N_CLASSES],
        maxIter=settings.max_iterations,
        seed=settings.seed,
    )
    return [scaler_model, mlp.fit(scaler_model.transform(train.vectors))]
