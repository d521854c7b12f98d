"""Data cleaning jobs: drop sparse columns and quarantine invalid vectors."""

from pyspark.sql import DataFrame, SparkSession

from lendsift import schemas
from lendsift.concurrency import run_concurrently
from lendsift.operators.completeness import sparse_column_report
from lendsift.operators.vectors import filter_invalid_vectors, filter_valid_vectors
from lendsift.reporting import log_report, create_local_dataframe
from lendsift.sources.job_folder import open_job_folder
from lendsift.sources.locations import Location
from lendsift.sources.tables import read_records


def run_sparse_column_removal(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Drop sparse answer columns from the feed, deduplicate it and write the ``events`` table.

    Returns a report showing whether each answer column was dropped.
    """
    folder = open_job_folder(spark, output, [feed], job="sparse column removal")
    events_df = read_records(spark, feed, schemas.APPLICATION_FEED)
    report_df = sparse_column_report(
        events_df, schemas.ANSWERS.names, once_per=schemas.EVENT_ID
    )
    report_rows = [row.asDict() for row in report_df.collect()]
    sparse_columns = [entry["column_name"] for entry in report_rows if entry["dropped"]]
    # Redelivered events are exact duplicates, so distinct() is enough to remove them.
    (folder / "events").publish_table(events_df.drop(*sparse_columns).distinct())
    log_report("sparse column removal", dropped=sparse_columns)
    return create_local_dataframe(spark, report_rows, report_df.schema.toDDL())


def run_vector_validation(
    spark: SparkSession,
    vectors: str,
    output: str,
    size: int = schemas.BUREAU_VECTOR_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``usable`` and the rest, with reasons, to ``quarantine``; return both."""
    folder = open_job_folder(
        spark, output, [vectors], job="vector validation", size=size
    )
    df = Location(spark, vectors).read_table()
    valid_df, quarantine_df = run_concurrently(
        spark,
        lambda: (folder / "usable").publish_table(filter_valid_vectors(df, size)),
        lambda: (folder / "quarantine").publish_table(filter_invalid_vectors(df, size)),
    )
    return valid_df, quarantine_df
