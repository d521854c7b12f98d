"""Streaming jobs that process all available input and return their persisted output.

Pass the ``output`` of a previous run to resume it and process only newly arrived files.
"""

from pyspark.sql import DataFrame, SparkSession

from lendsift.sources.tables import table_path
from lendsift.sources.workspace import resolve_output_path
from lendsift.streaming.credit import run_label_balance, run_line_ingest
from lendsift.streaming.decisions import run_daily_accuracy
from lendsift.streaming.forms import (
    run_category_watch,
    run_form_preparation,
    run_form_scoring,
)


def stream_ingest_credit_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each credit CSV line once and return skipped, rejected and loaded counts per file."""
    lines_path = table_path(data_dir, "credit_csv")
    return run_line_ingest(
        spark, lines_path, resolve_output_path(spark, "line_ingest", output)
    )


def stream_label_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the class balance per channel for incoming credit reports joined to applications."""
    return run_label_balance(
        spark,
        table_path(data_dir, "credit_record"),
        table_path(data_dir, "application_record"),
        table_path(data_dir, "train_record"),
        resolve_output_path(spark, "label_balance", output),
    )


def stream_prepare_applications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a normalized feature vector per incoming application using training set encodings."""
    output = resolve_output_path(spark, "form_vectors", output)
    return run_form_preparation(spark, *_get_feed_and_train_paths(data_dir), output)


def stream_unseen_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming nulls and categories unseen in training, per day and categorical column."""
    output = resolve_output_path(spark, "category_watch", output)
    return run_category_watch(spark, *_get_feed_and_train_paths(data_dir), output)


def stream_score_applications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming application once, using a model saved before the stream started."""
    output = resolve_output_path(spark, "form_decisions", output)
    return run_form_scoring(spark, *_get_feed_and_train_paths(data_dir), output)


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update accuracy and error counts per model run and day as predictions are logged."""
    log_path = table_path(data_dir, "prediction_log")
    return run_daily_accuracy(
        spark, log_path, resolve_output_path(spark, "daily_accuracy", output)
    )


def _get_feed_and_train_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "application_feed"), table_path(
        data_dir, "train_record"
    )
