"""The shared folder named by ``spark.checkpoint.dir``, where intermediate tables are kept."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendsift.reporting import log_report
from lendsift.sources.locations import Location

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors. It must be configured unless in local mode."""
    context = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or context.getCheckpointDir()
    if path is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder on shared storage"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lendsift-"))
        path = context.getCheckpointDir()
    return Location(spark, path)


def new_scratch_location(spark: SparkSession, name: str) -> Location:
    """Return a unique temporary location scoped to the Spark application."""
    return get_shared_folder(spark).new_temporary_child("scratch") / name


def resolve_output_path(spark: SparkSession, job: str, output_path: str | None) -> str:
    """Log and return ``output_path``, defaulting to a new persistent path in the shared folder."""
    path = output_path or get_shared_folder(spark).new_child(job).path
    log_report(job, output=path)
    return path


@dataclass(frozen=True)
class ScratchSpace:
    """A folder of intermediate tables that survive executor loss."""

    folder: Location

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as a new Parquet table and read it back."""
        table = self.folder.new_child(name)
        df.write.parquet(table.path)
        return table.read_table(df.schema)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space whose tables are deleted on exit and must not be read afterwards."""
    with get_shared_folder(spark).borrowing_child("scratch") as folder:
        yield ScratchSpace(folder)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a temporary table that callers can read until the application ends."""
    folder = get_shared_folder(df.sparkSession).new_temporary_child("scratch")
    return ScratchSpace(folder).store(df, name)
