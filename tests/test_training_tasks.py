"""Tests for the Spark task count per training pass, as every model scans its data dozens of times."""

import pytest
from pyspark.sql import functions as F

from lendsift.operators import training_rows
from lendsift.operators.classifiers import Classifier
from lendsift.operators.training_rows import dealt_out, training_partition_count
from lendsift.plans import vector_models
from lendsift.sources.tables import table_path
from tests.support import FAST_HYPERPARAMETERS

MAX_TASKS = 32


def create_examples_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id AS row_id",
        "int(sin(id) > 0) AS label",
        "array(sin(id), cos(id)) AS features",
    )


def test_repartitioning_preserves_row_count_in_capped_balanced_partitions(spark):
    with dealt_out(create_examples_df(spark, 1_000_000), 2) as partitioned:
        partition_sizes = [
            n
            for _, n in partitioned.vectors.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 1_000_000
    assert len(partition_sizes) == MAX_TASKS and max(partition_sizes) < 1.1 * min(
        partition_sizes
    )


@pytest.mark.parametrize(
    ("n_rows", "n_parts"),
    [
        (0, 1),
        (75_000, 3),
        (800_000, 32),
        (7_500_000, 32),
        (45_000_000, 45),
        (10**9, 1000),
    ],
)
def test_partition_count_grows_only_when_partitions_are_full(n_rows, n_parts):
    assert training_partition_count(n_rows) == n_parts


@pytest.fixture
def tasks_per_fit(monkeypatch):
    """Record the tasks per pass for each fit, partitioning small tables as if they were large."""
    task_counts = []
    original_fit = Classifier.fit_dealt

    def fit_spy(classifier, rows, settings):
        task_counts.append(rows.vectors.rdd.getNumPartitions())
        return original_fit(classifier, rows, settings)

    monkeypatch.setattr(training_rows, "MIN_ROWS_PER_PART", 5)
    monkeypatch.setattr(Classifier, "fit_dealt", fit_spy)
    return task_counts


def run_random_forest_job(job, spark, tables, folder):
    input_paths = (table_path(tables, name) for name in ("train_record", "test_record"))
    job(
        spark,
        *input_paths,
        folder.path,
        selectors=["slice"],
        classifiers=["rf"],
        settings=FAST_HYPERPARAMETERS,
    )


def test_cross_validation_caps_tasks_per_fold(spark, tasks_per_fit):
    folds = vector_models.cross_validate(
        create_examples_df(spark, 600), 2, "row_id", ["rf"], n_folds=2
    )
    assert [fold["n_train"] for fold in folds] == [300, 300]
    assert tasks_per_fit == [MAX_TASKS] * 2


def test_component_count_sweep_caps_tasks_per_fit(spark, tasks_per_fit):
    examples_df = create_examples_df(spark, 400).withColumn(
        "side", F.expr("if(row_id < 300, 'train', 'test')")
    )
    results = vector_models.sweep_component_counts(examples_df, 2, [1, 2], "rf")
    assert [result["n_test"] for result in results] == [100, 100]
    assert tasks_per_fit == [MAX_TASKS] * 2
