"""Parquet tables persisted across job runs, with one published directory per commit.

Commits are identified by name or number and are idempotent, so they can be safely replayed after
a restart. Each table supports only one writer at a time.
"""

import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendsift.functions.values import quoted
from lendsift.sources.locations import Location

# Retain the previous version as well as the current one for in-flight readers.
RETAINED_VERSIONS = 2


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch: ``batch=0``, ``batch=1``, ..."""

    location: Location
    schema: StructType

    def append(self, batch_id: int | str, df: DataFrame) -> DataFrame:
        """Append a batch unless it already exists, and return the stored batch."""
        return self.folder(batch_id).publish_table(df.select(self.schema.names))

    def batch_ids(self) -> list[str]:
        return _list_partition_values("batch", self.location)

    def folder(self, batch_id: int | str) -> Location:
        return self.location / f"batch={batch_id}"

    def read(self) -> DataFrame:
        if not self.location.exists():
            return _create_empty_dataframe(self.location.spark, self.schema)
        return self.location.read_table(self.schema).select(self.schema.names)

    def read_batches(self, batch_ids: Iterable[int | str]) -> DataFrame:
        """Read the given batches without listing the other partitions."""
        paths = [self.folder(batch_id).path for batch_id in batch_ids]
        return self.location.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as full snapshots; the highest ``version=N`` directory is current.

    Each instance retains the last ``RETAINED_VERSIONS`` versions it wrote. It never deletes
    versions written by other runs.
    """

    location: Location
    schema: StructType
    _removals: deque[Callable] = field(
        default_factory=deque, init=False, repr=False, compare=False
    )

    def latest_version(self) -> int | None:
        return max(
            map(int, _list_partition_values("version", self.location)), default=None
        )

    def commit(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as ``version``, unless that version or a later one already exists."""
        latest = self.latest_version()
        if latest is not None and version <= latest:
            return
        writer = df.select(self.schema.names).write
        delete_version = self._folder(version).publish_revocably(
            lambda staging: writer.parquet(staging.path)
        )
        self._removals.append(delete_version)
        if len(self._removals) > RETAINED_VERSIONS:
            self._removals.popleft()()

    def read(self) -> DataFrame:
        version = self.latest_version()
        if version is None:
            return _create_empty_dataframe(self.location.spark, self.schema)
        return self._folder(version).read_table(self.schema)

    def _folder(self, version: int) -> Location:
        return self.location / f"version={version}"


def publish_bucketed(
    location: Location, df: DataFrame, key: str, n_buckets: int
) -> DataFrame:
    """Write ``df`` bucketed by ``key`` unless ``location`` exists, and return the stored table.

    A join on the bucket key then shuffles only the other side.
    """
    spark = location.spark

    def write_buckets(staging: Location) -> None:
        writer = (
            df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=staging.qualified_path)
        (staging / "_buckets.json").write_json(n_buckets)

    n_stored_buckets = (
        location.publish_once(write_buckets) / "_buckets.json"
    ).read_json()
    escaped_path = location.qualified_path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({df.schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({quoted(key)}) INTO {n_stored_buckets:d} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, keeping its data files.

    Spark only supports bucketing through catalog tables.
    """
    table_name = f"lendsift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _list_partition_values(partition_key: str, location: Location) -> list[str]:
    entries = (name.partition("=") for name in location.names())
    return [value for name, _, value in entries if name == partition_key]


def _create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(columns).limit(0)
