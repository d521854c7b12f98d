"""Column expressions for strict validation and parsing of raw CSV lines.

Spark's CSV reader is permissive: it trims numbers, pads short lines and tolerates unclosed
quotes. Malformed input must be rejected line by line instead, so lines are validated with
regular expressions. All repetitions are possessive, which keeps matching time linear and stack
depth constant regardless of field length.
"""

import csv

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendsift.functions.values import first_match

# Column types, ordered from narrowest to widest.
TYPE_ORDER = ("int", "bigint", "double", "string")


def _bounded_digits_pattern(max_value: int) -> str:
    """Build a regex matching unsigned integers up to and including ``max_value``.

    A match has fewer digits, is smaller at the first differing digit, or equals ``max_value``.
    """
    digits = str(max_value)
    smaller = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"(?=[0-9])0*+(?:[0-9]{{0,{len(digits) - 1}}}+|{'|'.join(smaller)}|{digits})"


def _integer_pattern(bits: int) -> str:
    bound = 2 ** (bits - 1)
    return f"(?:[+-]?+{_bounded_digits_pattern(bound - 1)}|-0*+{bound})"


_NUMERIC_PATTERNS = {
    "int": _integer_pattern(32),
    "bigint": _integer_pattern(64),
    "double": r"(?:[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|NaN)",
}
_UNQUOTED_CONTENT = r'[^",]*+'
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_ANY_FIELD = f'(?>"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'


def _field_pattern(field: StructField) -> str:
    data_type = field.dataType.simpleString()
    if data_type not in TYPE_ORDER:
        raise ValueError(
            f"{field.name} is {data_type}, but CSV lines can only hold {TYPE_ORDER}"
        )
    numeric_pattern = _NUMERIC_PATTERNS.get(data_type)
    return (
        f'(?:{numeric_pattern}|"{numeric_pattern}?"|)'
        if numeric_pattern
        else _ANY_FIELD
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_header(header: str) -> list[str]:
    """Parse a header line into unquoted column names."""
    return next(csv.reader([header]))


def is_skipped(line: Column, schema: StructType) -> Column:
    """Return true for empty lines and header lines anywhere in the file."""
    return (line == "") | line.startswith(f"{schema.names[0].upper()},")


def has_field_count(line: Column, n_fields: int) -> Column:
    """Return true if the line has exactly ``n_fields`` fields with valid quoting."""
    return _full_match(line, f"{_ANY_FIELD}(?:,{_ANY_FIELD}){{{n_fields - 1}}}+")


def matches_schema(line: Column, schema: StructType) -> Column:
    """Return true if the line matches the schema's field count, types and numeric ranges."""
    return _full_match(line, ",".join(_field_pattern(field) for field in schema))


def rejection_reason(line: Column, schema: StructType) -> Column:
    """Return a struct with the rejection ``reason`` and, for invalid numbers, ``column_name``."""

    def build_error(reason: str, column_name: str | None = None) -> Column:
        invalid_column = F.lit(column_name).cast("string")
        return F.struct(
            F.lit(reason).alias("reason"), invalid_column.alias("column_name")
        )

    def is_invalid_field(index: int, field: StructField) -> Column:
        return ~line.rlike(
            rf"\A(?:{_ANY_FIELD},){{{index}}}+{_field_pattern(field)}(?:,|\z)"
        )

    return first_match(
        [
            (
                ~_full_match(line, f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+"),
                build_error("quoting"),
            ),
            (~has_field_count(line, len(schema)), build_error("field_count")),
            *(
                (is_invalid_field(index, field), build_error("number", field.name))
                for index, field in enumerate(schema)
                if not isinstance(field.dataType, StringType)
            ),
        ]
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields, stripping outer quotes. Inner quotes stay escaped."""
    pattern = F.lit(f'\\G"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?+,')
    unquoted = F.regexp_extract_all(F.concat(line, F.lit(",")), pattern, 1)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def cast_fields(fields_col: str, schema: StructType) -> list[Column]:
    """Cast the split fields of a valid line to the schema's columns. Empty fields become null."""

    def build_cast_sql(index: int, field: StructField) -> str:
        value_sql = f"nullif({fields_col}[{index}], '')"
        if isinstance(field.dataType, StringType):
            return f"""replace({value_sql}, '""', '"')"""
        return f"cast({value_sql} AS {field.dataType.simpleString()})"

    return [
        F.expr(build_cast_sql(i, field)).alias(field.name)
        for i, field in enumerate(schema)
    ]


def type_rank(value: Column) -> Column:
    """Return the ``TYPE_ORDER`` index of the narrowest type for a value, or null if it is empty."""
    cases = [
        (_full_match(value, _NUMERIC_PATTERNS[name]), TYPE_ORDER.index(name))
        for name in _NUMERIC_PATTERNS
    ]
    return first_match(
        [(value == "", None), *cases], otherwise=TYPE_ORDER.index("string")
    )


def type_name(rank: Column) -> Column:
    """Return the type name at index ``rank`` of ``TYPE_ORDER``."""
    return F.get(F.lit(list(TYPE_ORDER)), rank)
