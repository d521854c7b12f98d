"""Train multiple classifiers on multiple datasets with bounded concurrency."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from lendsift.concurrency import map_concurrently
from lendsift.hyperparameters import DEFAULT_HYPERPARAMETERS, Hyperparameters
from lendsift.operators.classifiers import Classifier
from lendsift.operators.training_rows import dealt_out

# Each running fit holds a copy of its data in the cluster, so lower this for large datasets.
CONCURRENT_FITS_CONF = "spark.lendsift.concurrentFits"
DEFAULT_CONCURRENT_FITS = 9

Result = TypeVar("Result")


@dataclass(frozen=True)
class TrainingTask:
    """A training dataset and the classifier types to fit on it."""

    name: Hashable
    train: DataFrame
    n_features: int
    kinds: Sequence[str]


def run_training_tasks(
    tasks: Sequence[TrainingTask],
    on_fitted: Callable[[TrainingTask, Classifier], Result],
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> list[Result]:
    """Call ``on_fitted`` on each classifier as soon as it is trained; return results in order.

    Each task's data is counted and partitioned once, shared by all of its classifiers, and
    released after the last one finishes.
    """
    if not tasks:
        return []
    spark = tasks[0].train.sparkSession
    max_concurrent_fits = int(
        spark.conf.get(CONCURRENT_FITS_CONF, str(DEFAULT_CONCURRENT_FITS))
    )

    def run_task(task: TrainingTask) -> list[Result]:
        with dealt_out(task.train, task.n_features) as train_data:

            def fit(kind: str) -> Result:
                return on_fitted(task, Classifier.fit_dealt(kind, train_data, params))

            return map_concurrently(spark, fit, task.kinds, max_concurrent_fits)

    max_concurrent_tasks = max(
        max_concurrent_fits // max(len(task.kinds) for task in tasks), 1
    )
    task_results = map_concurrently(spark, run_task, tasks, max_concurrent_tasks)
    return [result for results in task_results for result in results]
