"""Upsert new and corrected applications into the application table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsift.operators.joins import join_on_key
from lendsift.operators.ordering import top_n_per_group
from lendsift.schemas import APPLICANT_ID


def get_latest_applications(events: DataFrame) -> DataFrame:
    """Return each applicant's latest application, breaking ties by the highest ``event_id``."""
    newest_first = [F.desc_nulls_last("submitted_at"), F.desc("event_id")]
    valid_events = events.filter(F.isnotnull(APPLICANT_ID))
    return top_n_per_group(valid_events, [APPLICANT_ID], newest_first).select(
        events.columns
    )


def upsert_applications(existing: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert each applicant's latest application from ``events``, replacing all their old rows.

    Columns that exist only in ``events`` are null in unchanged rows. Events with a null applicant
    ID are ignored.
    """
    unchanged = join_on_key(
        existing, events.select(APPLICANT_ID).distinct(), APPLICANT_ID, "left_anti"
    )
    return get_latest_applications(events).unionByName(
        unchanged, allowMissingColumns=True
    )
