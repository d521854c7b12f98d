"""Scalar column expressions: missing-value checks, finiteness checks and safe casts."""

import math
import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

# An optionally signed ASCII integer, which may be padded with ASCII spaces or control characters.
PADDED_INTEGER = r"\A[\x00-\x20\x7F]*+[+-]?[0-9]++[\x00-\x20\x7F]*+\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    case_expr = F.when(F.lit(False), None)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_nan(field: StructField) -> Column:
    """Return true for NaN in a floating-point column. The string "NaN" does not count."""
    return F.isnan(field.name) if is_floating(field) else F.lit(False)


def is_missing(field: StructField) -> Column:
    """Return true for null and NaN. Empty strings, zero and infinity are not missing."""
    return F.isnull(field.name) | is_nan(field)


def is_finite(column: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    column = F.col(column) if isinstance(column, str) else column
    return column.isNotNull() & (F.abs(column.cast("double")) < math.inf)


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing non-finite values with null so aggregates skip them."""
    return F.when(is_finite(name), F.col(name).cast("double"))


def try_parse_int(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, returning null if it is invalid.

    Spark throws and catches an exception internally for each failed cast, so a regex filters
    out non-integer strings first, leaving only the range check to the cast.
    """
    return F.when(text.rlike(PADDED_INTEGER), text.try_cast("int"))
