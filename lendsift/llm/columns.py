"""Document table column names and expressions shared across operators."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"
N_CHARS = "n_chars"

# Composite key that identifies a document in an operator's intermediate tables.
DOCUMENT_KEY = ("ordinal", "text_hash")
_MAX_ORDINAL = 2**63 - 1


def text_or_empty(name: str = TEXT) -> Column:
    """Return a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def utf8_bytes(name: str = TEXT) -> Column:
    return text_or_empty(name).cast("binary")


def document_key() -> list[Column]:
    """Return key columns that identify and order documents, even with duplicate or null ids.

    Null ids sort last.
    """
    ordinal = F.coalesce(F.col(DOC_ID).cast("bigint"), F.lit(_MAX_ORDINAL))
    return [
        expr.alias(name)
        for expr, name in zip((ordinal, F.xxhash64(TEXT)), DOCUMENT_KEY)
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even when used inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def literal_array(values: Iterable[int | str], element_type: str) -> Column:
    """Build a constant array that keeps query planning fast even with thousands of elements.

    Values must be numbers or strings without commas.
    """
    joined = ",".join(map(str, values))
    return (F.split(F.lit(joined), ",") if joined else F.array()).cast(
        f"array<{element_type}>"
    )


def range_index(key: Column, boundaries: Sequence[int | str], key_type: str) -> Column:
    """Count the ascending ``boundaries`` less than or equal to ``key`` using binary search."""
    boundary_array = literal_array(boundaries, key_type)
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(literal_array(steps, "int"), F.lit(0), advance)
