"""Upsert a feed of new and corrected applications into a stored application table.

The table is merge-on-read: it stores the base rows and, for each merged feed, that feed's latest
record per applicant. A merge therefore writes no more rows than its feed contains, and no row is
stored twice. At read time, each applicant's latest record supersedes the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendsift import schemas
from lendsift.concurrency import run_concurrently
from lendsift.operators.corrections import get_latest_applications, upsert_applications
from lendsift.sources.job_folder import open_job_folder
from lendsift.sources.locations import Location
from lendsift.sources.stored_tables import AppendTable
from lendsift.sources.tables import read_records

# Source event metadata stored with each application, for comparison with later events.
EVENT_COLUMNS = [
    schemas.APPLICATION_FEED["event_id"],
    schemas.APPLICATION_FEED["submitted_at"],
]
STORED_APPLICATION_SCHEMA = StructType(schemas.APPLICATION.fields + EVENT_COLUMNS)


def run_upsert(
    spark: SparkSession, applications: str, feed: str, output: str
) -> DataFrame:
    """Merge ``feed`` into the applications stored under ``output``, and return the result.

    The first run initializes the table from ``applications``. Later runs may supply any subset
    of the feed, in any order; already merged files are skipped. Events without an applicant ID
    are quarantined in the ``without_id`` table.
    """
    folder = open_job_folder(spark, output, [applications], job="upsert")
    base_df = read_records(spark, applications, schemas.APPLICATION)
    events = read_records(spark, feed, schemas.APPLICATION_FEED)
    feed_name = f"feed-{Location(spark, feed).fingerprint()['digest']}"
    run_concurrently(
        spark,
        lambda: (folder / "originals").publish_table(base_df),
        lambda: _get_corrections_table(folder).append(
            feed_name, get_latest_applications(events)
        ),
        lambda: _get_missing_id_table(folder).append(
            feed_name, events.filter(F.isnull(schemas.APPLICANT_ID))
        ),
    )
    return read_applications(folder)


def read_applications(folder: Location) -> DataFrame:
    """Read the current applications from an upsert job's output folder."""
    base_df = (folder / "originals").read_table(schemas.APPLICATION)
    return upsert_applications(base_df, _get_corrections_table(folder).read())


def read_events_without_id(folder: Location) -> DataFrame:
    """Read and deduplicate the events quarantined for a missing applicant ID."""
    return _get_missing_id_table(folder).read().distinct()


def _get_corrections_table(folder: Location) -> AppendTable:
    return AppendTable(folder / "corrections", STORED_APPLICATION_SCHEMA)


def _get_missing_id_table(folder: Location) -> AppendTable:
    return AppendTable(folder / "without_id", schemas.APPLICATION_FEED)
