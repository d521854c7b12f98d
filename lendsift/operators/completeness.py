"""Row and column completeness checks. Null and NaN count as missing; empty strings do not."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lendsift.functions.values import is_missing
from lendsift.operators.profiling import profile_columns
from lendsift.schemas import text_columns

MIN_FILLED_FRACTION = 0.8
MAX_MISSING_FRACTION = 0.4


def keep_complete_rows(
    df: DataFrame,
    columns: Sequence[str],
    min_filled_fraction: float = MIN_FILLED_FRACTION,
) -> DataFrame:
    """Keep rows with values in at least the given fraction of ``columns``, rounded to a count."""
    return df.dropna(
        thresh=round(len(columns) * min_filled_fraction), subset=list(columns)
    )


def is_incomplete(
    schema: StructType,
    columns: Sequence[str],
    min_filled_fraction: float = MIN_FILLED_FRACTION,
) -> Column:
    """Return a predicate matching the rows that ``keep_complete_rows`` drops."""
    n_missing = sum(
        (is_missing(schema[name]).cast("int") for name in columns), F.lit(0)
    )
    return len(columns) - n_missing < round(len(columns) * min_filled_fraction)


def sparse_column_report(
    df: DataFrame,
    columns: Sequence[str],
    once_per: str | None = None,
    max_missing_fraction: float = MAX_MISSING_FRACTION,
) -> DataFrame:
    """Report each column's missing fraction, flagging those above the threshold as ``dropped``.

    With ``once_per``, rows are deduplicated on that key and their missing-value flags, so the
    values themselves are not shuffled.
    """
    missing_flags = df.withColumns(
        {name: is_missing(df.schema[name]) for name in columns}
    )
    if once_per:
        missing_flags = missing_flags.select(once_per, *columns).distinct()

    def build_aggregates(field: StructField) -> dict[str, Column]:
        return {"n_rows": F.count("*"), "n_missing": F.count_if(field.name)}

    missing_fraction = F.coalesce(F.try_divide("n_missing", "n_rows"), F.lit(0.0))
    return profile_columns(missing_flags, columns, build_aggregates).withColumns(
        {
            "missing_share": missing_fraction,
            "dropped": missing_fraction > max_missing_fraction,
        }
    )


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, as a CSV round trip does."""
    return df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in text_columns(df.schema)}
    )
