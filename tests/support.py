"""Helpers for building small tables and comparing results."""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from lendsift.hyperparameters import Hyperparameters
from lendsift.sources.locations import Location

# For pipeline tests where model quality doesn't matter.
FAST_HYPERPARAMETERS = Hyperparameters(
    max_depth=2, n_boosted_trees=2, n_forest_trees=3, max_iterations=5
)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01, sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(
    rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_table(
    path: Path, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def read_rows(tables_dir: str | Path, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(Path(tables_dir) / f"{table_name}.parquet").to_pylist()


def run_queries_concurrently(
    spark: SparkSession, queries: Iterable[Callable], tables_dir: str
) -> dict[Callable, Future[pa.Table]]:
    """Run queries concurrently, since each one uses only a single core on small tables."""
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        return {
            query: pool.submit(lambda query: query(spark, tables_dir).toArrow(), query)
            for query in queries
        }


def run_sql(sql: str, tables_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL with every Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order. NaN equals NaN, and doubles use a relative tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row}, expected {expected_row}"


def format_schema(table: pa.Table) -> str:
    """Format the table's column names and types as a Spark DDL string."""
    types = (from_arrow_type(field.type).simpleString() for field in table.schema)
    return ", ".join(
        f"{name} {data_type}" for name, data_type in zip(table.column_names, types)
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, tables_dir: str | Path
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, tables_dir)
    actual_schema = format_schema(actual)
    expected_schema = format_schema(expected)
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema}, expected {expected_schema}"
    assert_same_rows(actual, expected)


def area_under_roc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negative_scores = np.sort(scores[labels == 0])
    positive_scores = scores[labels == 1]
    u_statistic = (
        sum(
            np.searchsorted(negative_scores, positive_scores, side).sum()
            for side in ("left", "right")
        )
        / 2
    )
    return u_statistic / (len(negative_scores) * len(positive_scores))


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[tuple[str, set[str]]]]:
    """Yield a list that is populated on exit with the location and columns of each executed file scan."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_execution_id = get_latest_execution_id() + 1
    yield scans
    for execution_id in range(first_execution_id, get_latest_execution_id() + 1):
        plan = status_store.execution(execution_id).get().physicalPlanDescription()
        matches = re.findall(r"Location: (.*)\n(?:.+\n)*?ReadSchema: (.*)", plan)
        scans += [
            (location, set(re.findall(r"(\w+):", schema)))
            for location, schema in matches
        ]


@contextmanager
def stopping_at(ending: str) -> Iterator[None]:
    """Inject and expect a job failure just before the output with this path suffix is published."""
    original_publishing = Location.publishing

    @contextmanager
    def publish_or_fail(location: Location) -> Iterator[Location]:
        with original_publishing(location) as staging_location:
            yield staging_location
            if location.path.endswith(ending):
                raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Location, "publishing", publish_or_fail)
        yield


def get_modification_times(directory: str | Path) -> dict[Path, int]:
    """Return the mtime of every file under the directory, to verify that a rerun rewrites nothing."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
    assert mtimes, f"nothing was written to {directory}"
    return mtimes


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.10g}"))
    return 1, value


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
