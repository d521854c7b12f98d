"""Shared streaming helpers: micro-batch execution, event deduplication and running totals.

Spark replays an interrupted batch with the same batch ID, and table writes are idempotent per
batch ID. Together these give exactly-once output across restarts. No watermarks are used, so
late-arriving rows are never dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendsift.schemas import EVENT_ID
from lendsift.sources.locations import Location
from lendsift.sources.stored_tables import AppendTable, VersionedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings.

    With an ``interval`` such as "1 minute", the job runs indefinitely. Without one, it processes
    the available files and stops, resuming from the checkpoint on the next run.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def run_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: Location,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with each micro-batch and its ID, checkpointing under ``folder``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", (folder / "checkpoint").path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class DeduplicatedEventTable:
    """An append-only table deduplicated on ``event_id``, however late duplicates arrive.

    Deduplicating in streaming state would retain every ID indefinitely. The table already stores
    the IDs, along with the min and max ID of each batch. IDs increase over time, so a new batch is
    anti-joined against only the few earlier batches whose range contains one of its IDs.
    """

    def __init__(self, location: Location, schema_ddl: str):
        self.batches = AppendTable(location, StructType.fromDDL(schema_ddl))
        self._ranges = {
            batch_id: self._range_of(batch_id) for batch_id in self.batches.batch_ids()
        }

    def append_new(
        self, batch_id: int, source_df: DataFrame, output_df: DataFrame
    ) -> DataFrame:
        """Append the unseen events in ``output_df``, which must be derived from ``source_df``."""
        events_df = output_df.select(self.batches.schema.names).dropDuplicates(
            [EVENT_ID]
        )
        if overlapping_batches := self._batches_around(source_df.select(EVENT_ID)):
            events_df = events_df.join(
                self.batches.read_batches(overlapping_batches), EVENT_ID, "left_anti"
            )
        appended_df = self.batches.append(batch_id, events_df)
        self._ranges[str(batch_id)] = self._range_of(batch_id)
        return appended_df

    def _range_of(self, batch_id: int | str) -> list[int | None]:
        def compute_range() -> list[int | None]:
            return list(_get_event_id_range(self.batches.read_batches([batch_id])))

        return (self.batches.folder(batch_id) / "_event_ids.json").publish_json(
            compute_range
        )

    def _batches_around(self, ids_df: DataFrame) -> list[str]:
        ranges = [
            (batch_id, *bounds)
            for batch_id, bounds in self._ranges.items()
            if None not in bounds
        ]
        min_id, max_id = _get_event_id_range(ids_df) if ranges else (None, None)
        range_exprs = [
            f"if({EVENT_ID} BETWEEN {batch_min:d} AND {batch_max:d}, '{batch_id}', NULL)"
            for batch_id, batch_min, batch_max in ranges
            if min_id is not None and batch_min <= max_id and min_id <= batch_max
        ]
        if not range_exprs:
            return []
        batch_ids_df = ids_df.selectExpr(
            f"explode(array_compact(array({', '.join(range_exprs)})))"
        )
        return [batch_id for [batch_id] in batch_ids_df.distinct().collect()]


def _get_event_id_range(events_df: DataFrame) -> Row:
    return events_df.agg(F.min(EVENT_ID), F.max(EVENT_ID)).first()


def add_to_totals(
    totals: VersionedTable, batch_id: int, counts_df: DataFrame, keys: Sequence[str]
) -> None:
    """Add a batch's counts to the running totals, summing every non-key column."""
    sum_exprs = [
        F.sum(name).alias(name) for name in totals.schema.names if name not in keys
    ]
    totals.commit(
        batch_id, totals.read().unionByName(counts_df).groupBy(*keys).agg(*sum_exprs)
    )
