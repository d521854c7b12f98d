"""Streaming job that monitors each model run's daily accuracy from the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsift import schemas
from lendsift.operators.model_runs import daily_accuracy
from lendsift.operators.ordering import top_n_per_group
from lendsift.sources.job_folder import open_job_folder
from lendsift.sources.stored_tables import VersionedTable
from lendsift.sources.tables import stream_table
from lendsift.streaming.batches import TriggerConfig, run_batches


def run_daily_accuracy(
    spark: SparkSession, log: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Update and return the ``daily_accuracy`` table, keyed by run and day.

    Counts are held in streaming state, one small row per run and day. Each micro-batch emits
    the updated rows, which are upserted into the table.
    """
    folder = open_job_folder(spark, output, [], job="daily accuracy", stream=log)
    accuracy_df = daily_accuracy(
        stream_table(spark, log, schemas.PREDICTION_LOG, pace.files_per_batch)
    )
    table = VersionedTable(folder / "daily_accuracy", accuracy_df.schema)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.latest_version() == batch_id:
            # This replayed batch is already committed, but must run to update Spark's state store.
            updates_df.write.format("noop").mode("append").save()
            return
        combined_df = table.read().unionByName(updates_df)
        latest_df = top_n_per_group(
            combined_df, ["run_id", "scored_day"], [F.desc("n_rows")]
        )
        table.commit(batch_id, latest_df)

    run_batches(accuracy_df, upsert_batch, folder, pace, output_mode="update")
    return table.read()
