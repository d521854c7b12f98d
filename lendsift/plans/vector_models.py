"""Train and compare classifiers on precomputed feature vectors, such as credit bureau data.

The input is read from a stored table with ``features``, ``label`` and, except for
cross-validation, ``side`` columns. Rows whose ``side`` isn't 'train' form the test set.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsift.hyperparameters import DEFAULT_HYPERPARAMETERS, Hyperparameters
from lendsift.operators.classifiers import CLASSIFIERS, Classifier
from lendsift.operators.evaluation import Confusion
from lendsift.operators.fitting import TrainingTask, run_training_tasks
from lendsift.operators.reduction import PrincipalAxes
from lendsift.operators.splitting import is_train
from lendsift.operators.statistics import Scatter
from lendsift.operators.vectors import FEATURES, filter_valid_vectors
from lendsift.plans.trials import Outcome
from lendsift.reporting import log_report
from lendsift.sources.workspace import materialize, scratch_space

COMPONENT_COUNTS = (1, 2, 3, 5, 8)
N_FOLDS = 5


def filter_labelled_examples(df: DataFrame, size: int) -> DataFrame:
    """Return the rows with ``size`` finite features and a label of 0 or 1."""
    return filter_valid_vectors(df, size).filter(F.col("label").isin(0, 1))


def train_classifiers(
    examples: DataFrame,
    size: int,
    kinds: Sequence[str],
    settings: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> list[Classifier]:
    """Train one classifier of each kind concurrently on the training set."""
    task = TrainingTask("train", examples.filter(is_train()), size, kinds)
    return run_training_tasks([task], lambda _, classifier: classifier, settings)


def train_and_evaluate(
    examples: DataFrame,
    size: int,
    kind: str,
    settings: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> Outcome:
    """Train one classifier, score the test set and report the evaluation metrics."""
    [classifier] = train_classifiers(examples, size, [kind], settings)
    scored = classifier.score(examples.filter(~is_train())).drop(FEATURES)
    predictions = materialize(scored, "predictions")
    confusion = Confusion.of(predictions)
    log_report("confusion matrix", actual_by_predicted=confusion.matrix)
    metrics = log_report("classification", **classifier.describe(), **confusion.facts())
    return Outcome(predictions, metrics)


def sweep_component_counts(
    examples: DataFrame,
    size: int,
    counts: Sequence[int] = COMPONENT_COUNTS,
    kind: str = "gbt",
) -> list[dict[str, Any]]:
    """Return the explained variance and test metrics for each number of principal components.

    The leading components don't depend on how many are requested, so one projection is reused.
    """
    pca = PrincipalAxes.of(Scatter.of(examples.filter(is_train()), size), max(counts))
    with scratch_space(examples.sparkSession) as scratch:
        projected = scratch.store(
            examples.withColumn(FEATURES, pca.reduced()), "components"
        )

        def select_components(k: int, condition: Column) -> DataFrame:
            return projected.filter(condition).withColumn(
                FEATURES, F.slice(FEATURES, 1, k)
            )

        def evaluate(task: TrainingTask, classifier: Classifier) -> dict[str, Any]:
            k = task.n_features
            return log_report(
                "component count",
                n_components=k,
                explained_share=pca.share_of(sum(pca.eigenvalues[:k])),
                **Confusion.of(
                    classifier.score(select_components(k, ~is_train()))
                ).facts(),
            )

        tasks = [
            TrainingTask(k, select_components(k, is_train()), k, [kind]) for k in counts
        ]
        return run_training_tasks(tasks, evaluate)


def cross_validate(
    examples: DataFrame,
    size: int,
    key: str,
    kinds: Sequence[str] = CLASSIFIERS,
    n_folds: int = N_FOLDS,
) -> list[dict[str, Any]]:
    """Run k-fold cross-validation and return metrics for each classifier and held-out fold.

    Folds are assigned by the integer ``key``, so no key leaks between train and test. Rows with
    a null key are dropped.
    """
    with_fold = examples.dropna(subset=key).withColumn(
        "fold", F.pmod(key, F.lit(n_folds)).cast("int")
    )
    with scratch_space(examples.sparkSession) as scratch:
        df = scratch.store(with_fold, "folds")

        def evaluate_fold(task: TrainingTask, classifier: Classifier) -> dict[str, Any]:
            confusion = Confusion.of(classifier.score(df.filter(df.fold == task.name)))
            return log_report(
                "fold", fold=task.name, **classifier.describe(), **confusion.facts()
            )

        folds = sorted(fold for [fold] in df.select("fold").distinct().collect())
        tasks = [
            TrainingTask(fold, df.filter(df.fold != fold), size, kinds)
            for fold in folds
        ]
        return run_training_tasks(tasks, evaluate_fold)
