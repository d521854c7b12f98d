"""Streaming jobs that ingest raw credit history lines and label typed credit reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendsift import schemas
from lendsift.concurrency import run_concurrently
from lendsift.operators.csv_lines import (
    parse_valid_records,
    count_lines_per_file,
    get_rejected_lines,
)
from lendsift.operators.labels import get_accepted_statuses, label_from_status
from lendsift.operators.partitions import n_shuffle_partitions
from lendsift.sources.job_folder import open_job_folder
from lendsift.sources.stored_tables import AppendTable, VersionedTable, publish_bucketed
from lendsift.sources.tables import read_extract, read_records, stream_table
from lendsift.streaming.batches import TriggerConfig, add_to_totals, run_batches


def run_line_ingest(
    spark: SparkSession, lines: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Append lines to ``records`` or ``quarantine``; return the per-file counts in ``account``."""
    folder = open_job_folder(spark, output, [], job="line ingest", stream=lines)
    stream_df = stream_table(spark, lines, schemas.CSV_LINES, pace.files_per_batch)
    records = AppendTable(
        folder / "records", parse_valid_records(stream_df, schemas.CREDIT).schema
    )
    quarantine = AppendTable(
        folder / "quarantine", get_rejected_lines(stream_df, schemas.CREDIT).schema
    )
    line_counts = VersionedTable(
        folder / "account", count_lines_per_file(stream_df, schemas.CREDIT).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = count_lines_per_file(batch_df, schemas.CREDIT)
        run_concurrently(
            spark,
            lambda: records.append(
                batch_id, parse_valid_records(batch_df, schemas.CREDIT)
            ),
            lambda: quarantine.append(
                batch_id, get_rejected_lines(batch_df, schemas.CREDIT)
            ),
            lambda: add_to_totals(line_counts, batch_id, counts_df, ["file_name"]),
        )

    run_batches(stream_df, write_batch, folder, pace)
    return line_counts.read()


def run_label_balance(
    spark: SparkSession,
    credit: str,
    applications: str,
    train: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update and return the ``balance`` table of joined row counts per channel and label.

    The accepted statuses and the form counts per applicant and channel are saved on the first run
    and reused on restart. The form counts are bucketed by applicant, so no batch shuffles them.
    Reports are also pre-aggregated by applicant before the join to reduce skew from hot keys.
    """
    folder = open_job_folder(spark, output, [], job="label balance", stream=credit)

    def compute_accepted_statuses() -> list[str]:
        return get_accepted_statuses(read_extract(spark, train))

    def count_forms() -> DataFrame:
        join_key = schemas.APPLICANT_ID
        forms_df = read_records(spark, applications, schemas.APPLICATION)
        counts_df = forms_df.groupBy(join_key, "code_channel").agg(
            F.count("*").alias("n_forms")
        )
        return publish_bucketed(
            folder / "forms_per_channel",
            counts_df,
            join_key,
            n_shuffle_partitions(spark),
        )

    accepted_statuses, form_counts_df = run_concurrently(
        spark,
        lambda: (folder / "accepted_statuses.json").publish_json(
            compute_accepted_statuses
        ),
        count_forms,
    )
    schema = StructType.fromDDL("code_channel string, label int, n_rows bigint")
    balance = VersionedTable(folder / "balance", schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_counts_df = batch_df.groupBy(schemas.APPLICANT_ID, "label").agg(
            F.count("*").alias("n_reports")
        )
        joined_df = report_counts_df.join(
            form_counts_df, schemas.APPLICANT_ID
        ).selectExpr("code_channel", "label", "n_reports * n_forms AS n_rows")
        add_to_totals(balance, batch_id, joined_df, ["code_channel", "label"])

    stream_df = stream_table(spark, credit, schemas.CREDIT, pace.files_per_batch)
    labelled_df = stream_df.select(
        schemas.APPLICANT_ID, label_from_status(accepted_statuses)
    ).dropna()
    run_batches(labelled_df, write_batch, folder, pace)
    return balance.read()
