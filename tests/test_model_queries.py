"""Tests for model training queries, using held-out accuracy and recomputing reported metrics."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from lendsift.queries import (
    classification,
    history_sql,
    preparation,
    preparation_sql,
    vectors,
)
from tests.support import read_rows, run_sql


@pytest.fixture(scope="module")
def examples(sample_tables):
    def is_valid_example(row):
        features = np.array(row["features"] or [], dtype=float)
        return (
            len(features) == 12
            and np.isfinite(features).all()
            and row["label"] in (0, 1)
        )

    return pd.DataFrame(
        filter(is_valid_example, read_rows(sample_tables, "feature_rows"))
    )


def majority_class_accuracy(labels):
    return max(labels.mean(), 1 - labels.mean())


def accuracy(predictions):
    return (predictions.label == predictions.prediction).mean()


def assert_predictions_match_scores(predictions):
    assert predictions.score.between(0, 1).all()
    assert (predictions.prediction == (predictions.score > 0.5)).all()


def score_gap_by_income(decisions):
    score = decisions.score
    income = decisions.amt_income
    return score[income > 60_000].mean() - score[income < 25_000].mean()


def reference_prepared_split(folder, applications, credit_reports, train=None):
    """The prepared rows of both sides of the ordered split, by SQL; ``train`` replaces one."""
    folder.mkdir()
    pq.write_table(applications, folder / "application_record.parquet")
    pq.write_table(credit_reports, folder / "credit_record.parquet")
    sorted_sql = f"{history_sql.ORDERED_SPLIT} ORDER BY ALL"
    indexed_sql = f"SELECT row_number() OVER () AS row_id, * FROM ({sorted_sql})"
    for split in ("train", "test"):
        rows = run_sql(
            f"SELECT * EXCLUDE side FROM ({indexed_sql}) WHERE side = '{split}'", folder
        )
        pq.write_table(rows, folder / f"{split}_record.parquet")
    if train is not None:
        pq.write_table(train, folder / "train_record.parquet")
    prepared = run_sql(preparation_sql.PREPARED_FEATURES, folder).to_pandas()
    return prepared.query("side == 'train'"), prepared.query("side == 'test'")


@pytest.mark.parametrize(
    ("query", "size"),
    [
        (classification.gbt_classify, {"n_trees": 10}),
        (classification.random_forest_classify, {"n_trees": 20}),
        (classification.mlp_classify, {"layers": [12, 5, 5, 2]}),
    ],
)
def test_classifier_reports_model_size_and_metrics(
    spark, small_tables, reported, query, size
):
    predictions = query(spark, small_tables).toArrow().to_pandas()
    [metrics], [confusion] = reported("classification"), reported("confusion matrix")
    matrix = pd.crosstab(predictions.label, predictions.prediction).values
    assert confusion["actual_by_predicted"] == matrix.tolist()
    assert {**size, "n_features": 12, "n_classes": 2}.items() <= metrics.items()
    assert (
        metrics["accuracy"]
        == pytest.approx(accuracy(predictions))
        == 1 - metrics["test_error"]
    )
    f1 = 2 * matrix.diagonal() / (matrix.sum(axis=0) + matrix.sum(axis=1))
    assert metrics["weighted_f1"] == pytest.approx(
        np.average(f1, weights=matrix.sum(axis=1))
    )
