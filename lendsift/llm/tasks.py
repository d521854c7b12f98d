"""Helpers for passing text to Python UDFs in Arrow batches of a few megabytes."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit, unless already configured, and return ``df``.

    Splitting a batch into words or chunks uses many times the memory of the raw text.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    return df


def elementwise_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row of a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    return F.arrow_udf(apply, return_type)
