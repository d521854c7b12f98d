"""Ingest CSV data into a typed table and quarantine malformed lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendsift.concurrency import run_concurrently
from lendsift.operators.csv_lines import parse_valid_records, get_rejected_lines
from lendsift.reporting import log_report
from lendsift.sources.job_folder import REPORT_FILE, open_job_folder
from lendsift.sources.tables import read_lines


@dataclass(frozen=True)
class IngestedDataset:
    """The output tables and row counts of an ingest job."""

    records: DataFrame
    quarantine: DataFrame
    n_accepted: int
    n_rejected: int


def run_ingest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    input_format: str = "parquet",
) -> IngestedDataset:
    """Write the ``records`` and ``quarantine`` tables from CSV files or a table of raw lines.

    The job is idempotent: a rerun writes only missing outputs and never duplicates rows.
    """
    folder = open_job_folder(
        spark, output, [source], job="ingest", schema=schema.simpleString()
    )
    lines = read_lines(spark, source, input_format)
    records, quarantine = run_concurrently(
        spark,
        lambda: (folder / "records").publish_table(parse_valid_records(lines, schema)),
        lambda: (folder / "quarantine").publish_table(
            get_rejected_lines(lines, schema)
        ),
    )

    def count_stored_rows() -> dict[str, int]:
        n_accepted, n_rejected = run_concurrently(
            spark, records.count, quarantine.count
        )
        return {"n_accepted": n_accepted, "n_rejected": n_rejected}

    counts = log_report(
        "ingest", **(folder / REPORT_FILE).publish_json(count_stored_rows)
    )
    return IngestedDataset(records, quarantine, **counts)
