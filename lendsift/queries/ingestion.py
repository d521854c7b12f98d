"""Queries for CSV ingestion, CSV export and upserts from the application change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsift import schemas
from lendsift.operators.csv_lines import infer_types, get_rejected_lines
from lendsift.plans.export import run_export
from lendsift.plans.ingest import run_ingest
from lendsift.plans.upsert import run_upsert
from lendsift.sources.tables import read_table, table_path
from lendsift.sources.workspace import resolve_output_path


def ingest_applications_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest application CSV lines into a typed table, quarantining malformed lines."""
    output = resolve_output_path(spark, "applications", output)
    source_path = table_path(data_dir, "application_csv")
    return run_ingest(spark, source_path, schemas.APPLICATION, output).records


def ingest_credit_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest credit CSV lines into a typed table, quarantining malformed lines."""
    output = resolve_output_path(spark, "credit", output)
    return run_ingest(
        spark, table_path(data_dir, "credit_csv"), schemas.CREDIT, output
    ).records


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed lines in both CSV sources with rejection reasons, for the provider to fix."""
    source_schemas = {
        "application_csv": schemas.APPLICATION,
        "credit_csv": schemas.CREDIT,
    }
    output_cols = ["line_id", "file_name", "line_no", "reason", "column_name"]
    applications, credit = (
        get_rejected_lines(read_table(spark, data_dir, name), schema).select(
            F.lit(name).alias("table_name"), *output_cols
        )
        for name, schema in source_schemas.items()
    )
    return applications.unionByName(credit)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each application file and the common types across all files."""
    return infer_types(
        read_table(spark, data_dir, "application_csv"), schemas.APPLICATION
    )


def export_applications_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export applications to CSV and read them back; only empty strings change, becoming null."""
    output = resolve_output_path(spark, "export", output)
    return run_export(spark, table_path(data_dir, "application_record"), output)


def upsert_applications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each applicant's latest feed record and return the merged applications table."""
    applications_path = table_path(data_dir, "application_record")
    feed_path = table_path(data_dir, "application_feed")
    merged_df = run_upsert(
        spark,
        applications_path,
        feed_path,
        resolve_output_path(spark, "upsert", output),
    )
    return merged_df.drop("submitted_at")
