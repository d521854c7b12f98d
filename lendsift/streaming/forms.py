"""Streaming jobs for incoming application forms, deduplicated by event ID.

Artifacts fitted on the training extract are saved in the job folder on the first run. Restarts
reload them, so rows are processed consistently even if the extract has changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendsift import schemas
from lendsift.operators.categories import Codebook, code_column
from lendsift.operators.models import ANSWER_FEATURES, TEXT_ANSWERS, FormModel
from lendsift.operators.vectors import assemble_features
from lendsift.schemas import EVENT_ID
from lendsift.sources.job_folder import open_job_folder
from lendsift.sources.locations import Location
from lendsift.sources.stored_tables import VersionedTable
from lendsift.sources.tables import read_extract, stream_table
from lendsift.streaming.batches import (
    DeduplicatedEventTable,
    TriggerConfig,
    add_to_totals,
    run_batches,
)

VECTOR_SCHEMA = "event_id bigint, id bigint, features array<double>"
DECISION_SCHEMA = "event_id bigint, id bigint, amt_income double, scored boolean, score double, prediction int"
# ``is_known`` has one element per text answer column, which is null if the answer is null.
CHECKED_EVENT_SCHEMA = "event_id bigint, event_day date, is_known array<boolean>"
DAILY_COUNT_SCHEMA = "event_day date, column_name string, n_events bigint, n_null bigint, n_unseen bigint"


def run_form_preparation(
    spark: SparkSession,
    feed: str,
    train: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each form's L1-normalised features to the ``vectors`` table and return the table.

    Forms with null or non-finite numbers are dropped; unseen categories get the next unused code.
    """
    folder = open_job_folder(spark, output, [], job="form preparation", stream=feed)
    codebook = _load_or_fit_codebook(folder, train)
    vectors = DeduplicatedEventTable(folder / "vectors", VECTOR_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        encoded_df = codebook.fill_unknown(codebook.encode(batch_df))
        vectors.append_new(
            batch_id,
            batch_df,
            assemble_features(encoded_df, ANSWER_FEATURES, unit_l1=True),
        )

    run_batches(_read_application_stream(spark, feed, pace), write_batch, folder, pace)
    return vectors.batches.read()


def run_form_scoring(
    spark: SparkSession,
    feed: str,
    train: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each form's prediction to the ``decisions`` table and return the table.

    Without training rows, no forms are scored and the model isn't saved, so the next run retrains.
    """
    folder = open_job_folder(spark, output, [], job="form scoring", stream=feed)
    model = _load_or_train_model(folder / "model", train)
    decisions = DeduplicatedEventTable(folder / "decisions", DECISION_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Scoring the few duplicates is cheaper than shuffling full rows to deduplicate first.
        decisions.append_new(
            batch_id, batch_df, model.decide(batch_df, allow_unknown_text=True)
        )

    run_batches(_read_application_stream(spark, feed, pace), write_batch, folder, pace)
    return decisions.batches.read()


def run_category_watch(
    spark: SparkSession,
    feed: str,
    train: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update and return the ``daily_counts`` table of null and unseen categorical values.

    Events are dated by ``submitted_at``, falling back to ``received_at`` when it is null.
    """
    folder = open_job_folder(spark, output, [], job="category watch", stream=feed)
    codebook = _load_or_fit_codebook(folder, train)
    checked_events = DeduplicatedEventTable(
        folder / "checked_events", CHECKED_EVENT_SCHEMA
    )
    daily_counts = VersionedTable(
        folder / "daily_counts", StructType.fromDDL(DAILY_COUNT_SCHEMA)
    )
    is_known = [
        F.when(F.isnotnull(name), F.isnotnull(code_column(name)))
        for name in TEXT_ANSWERS
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = codebook.encode(batch_df).select(
            EVENT_ID,
            F.coalesce("submitted_at", "received_at").cast("date").alias("event_day"),
            F.array(*is_known).alias("is_known"),
        )
        appended_df = checked_events.append_new(batch_id, batch_df, events_df)
        add_to_totals(
            daily_counts,
            batch_id,
            _count_per_day(appended_df),
            ["event_day", "column_name"],
        )

    required_columns = [EVENT_ID, "submitted_at", "received_at", *TEXT_ANSWERS]
    run_batches(
        _read_application_stream(spark, feed, pace).select(required_columns),
        write_batch,
        folder,
        pace,
    )
    return daily_counts.read()


def _read_application_stream(
    spark: SparkSession, feed: str, pace: TriggerConfig
) -> DataFrame:
    return stream_table(spark, feed, schemas.APPLICATION_FEED, pace.files_per_batch)


def _load_or_train_model(model_location: Location, train: str) -> FormModel:
    if not model_location.exists():
        model = FormModel.fit(read_extract(model_location.spark, train))
        if not model.classifier.is_trained:
            return model
        model_location.publish_once(model.save)
    return FormModel.load(model_location)


def _load_or_fit_codebook(folder: Location, train: str) -> Codebook:
    def fit_and_save(staging_location: Location) -> None:
        Codebook.fit(read_extract(folder.spark, train), TEXT_ANSWERS).save(
            staging_location
        )

    return Codebook.load((folder / "codebook").publish_once(fit_and_save))


def _count_per_day(events_df: DataFrame) -> DataFrame:
    return (
        events_df.select(
            "event_day", F.posexplode("is_known").alias("place", "is_known")
        )
        .groupBy("event_day", F.get(F.lit(TEXT_ANSWERS), "place").alias("column_name"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(F.isnull("is_known")).alias("n_null"),
            F.count_if(~F.col("is_known")).alias("n_unseen"),
        )
    )
