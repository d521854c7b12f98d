"""Helpers for reporting job results as log lines or small DataFrames of fitted values."""

import json
import logging
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger("lendsift")


def log_report(topic: str, **fields: Any) -> dict[str, Any]:
    """Log ``fields`` as one JSON line at INFO level and return them."""
    logger.info("%s: %s", topic, json.dumps(fields))
    return fields


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame of model parameters or scores with the schema given by ``ddl``.

    Converting through Arrow produces a local relation, which can be read without Python workers.
    """
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
