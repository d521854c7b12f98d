"""Paths on shared storage, with atomic publishing of outputs."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Location:
    """A file or directory on a Hadoop-compatible file system.

    Outputs are written to a hidden staging path and renamed on success. Any existing output is
    therefore complete, so an interrupted job only needs existence checks to resume.
    """

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the scheme; independent of the working directory."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified URI, for non-Spark readers."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return [entry.getPath().getName() for entry in entries]

    def fingerprint(self) -> dict[str, Any]:
        """Return the path, file count, total size and a digest of each file's path, size and mtime.

        Spark performs the file listing, so this scales to millions of files.
        """
        if not self._file_system.globStatus(self._hadoop_path):
            raise FileNotFoundError(f"there is no input at {self.path}")
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        totals_df = files_df.selectExpr(
            "count(*) AS n_files",
            "sum(length) AS n_bytes",
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)) AS digest",
        )
        return {"path": self.qualified_path, **totals_df.first().asDict()}

    def new_child(self, prefix: str) -> "Location":
        """Return a unique child location without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def new_temporary_child(self, prefix: str) -> "Location":
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self.new_child(prefix)
        self._file_system.mkdirs(child._hadoop_path)
        self._file_system.deleteOnExit(child._hadoop_path)
        return child

    @contextmanager
    def borrowing_child(self, prefix: str) -> Iterator["Location"]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        child = self.new_temporary_child(prefix)
        try:
            yield child
        finally:
            self._file_system.delete(child._hadoop_path, True)
            self._file_system.cancelDeleteOnExit(child._hadoop_path)

    @contextmanager
    def publishing(self) -> Iterator["Location"]:
        """Yield a staging location to write to, and rename it to this path on success."""
        if self.exists():
            raise FileExistsError(f"refusing to overwrite {self.path}")
        parent = (
            self._file_system.makeQualified(self._hadoop_path).getParent().toString()
        )
        staging = Location(self.spark, parent).new_child("_draft")
        try:
            yield staging
            if self.exists():
                raise FileExistsError(f"another writer published {self.path} first")
            staging.move_to(self)
        except Exception:
            self._file_system.delete(staging._hadoop_path, True)
            raise

    def publish_once(self, write: Callable[["Location"], Any]) -> "Location":
        """Stage and publish the output of ``write``, unless this path already exists."""
        if not self.exists():
            with self.publishing() as staging:
                write(staging)
        return self

    def publish_revocably(
        self, write: Callable[["Location"], Any]
    ) -> Callable[[], Any]:
        """Stage and publish the output of ``write``, and return a callback that deletes it."""
        with self.publishing() as staging:
            write(staging)
        return lambda: self._file_system.delete(self._hadoop_path, True)

    def move_to(self, target: "Location") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def create_table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new Parquet table and read it back."""
        with self.publishing() as staging:
            df.write.parquet(staging.path)
        return self.read_table(df.schema)

    def publish_table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet unless this path exists, and return the stored table."""
        return self.read_table(df.schema) if self.exists() else self.create_table(df)

    def publish_json(self, compute: Callable[[], Any]) -> Any:
        """Write ``compute()`` as JSON unless this path exists, and return the stored value."""
        return self.publish_once(
            lambda staging: staging.write_json(compute())
        ).read_json()

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table at this path. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def write_json(self, value: Any) -> None:
        content = json.dumps(value, indent=2).encode()
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
