"""Queries that evaluate past model runs from the prediction log.

A prediction is evaluated only if its label is known and scoring succeeded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsift.operators import evaluation, model_runs, scores
from lendsift.operators.ordering import top_n_per_group
from lendsift.sources.tables import read_table

PER_RUN = ["run_id"]
PREVIEW_ROWS = 5


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest predictions per run, ranked deterministically."""
    sort_keys = [F.asc_nulls_last("prediction"), "log_id"]
    preview_df = top_n_per_group(
        _read_prediction_log(spark, data_dir), PER_RUN, sort_keys, PREVIEW_ROWS
    )
    return preview_df.select("run_id", "place", "log_id", "id", "label", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dense confusion matrix for each run."""
    counts = evaluation.confusion_counts(_read_prediction_log(spark, data_dir), PER_RUN)
    return evaluation.densify_confusion_matrix(counts, PER_RUN)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each run."""
    counts = evaluation.confusion_counts(_read_prediction_log(spark, data_dir), PER_RUN)
    return evaluation.class_metrics(counts, PER_RUN)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, error rate, weighted F1 and the majority-class baseline for each run."""
    runs = _read_model_runs(spark, data_dir).select("run_id", "selector", "classifier")
    return model_runs.metrics_per_run(runs, _read_prediction_log(spark, data_dir))


def best_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most accurate selector and classifier combination for each logged experiment."""
    runs = _read_model_runs(spark, data_dir).select(
        "run_id", "experiment_id", "selector", "classifier"
    )
    best_runs = model_runs.best_run_per_experiment(
        runs, _read_prediction_log(spark, data_dir)
    )
    return best_runs.select("experiment_id", *best_runs.drop("experiment_id").columns)


def accuracy_by_income_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and acceptance counts by run and applicant income type."""
    applications = read_table(spark, data_dir, "application_record")
    return model_runs.accuracy_by_attribute(
        _read_prediction_log(spark, data_dir), applications, "name_income_type"
    )


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two runs in an experiment agree, and how often each alone is correct."""
    return model_runs.pairwise_agreement(
        _read_model_runs(spark, data_dir), _read_prediction_log(spark, data_dir)
    )


def run_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cutoff-independent ranking metrics (ROC AUC, KS and Gini) for each run."""
    return scores.ranking_metrics(_read_prediction_log(spark, data_dir), PER_RUN)


def run_cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count acceptances and errors per run at score cutoffs 0.05, 0.10, ..., not just 0.5."""
    return scores.cutoff_table(_read_prediction_log(spark, data_dir), PER_RUN)


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")
