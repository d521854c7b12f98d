"""Schemas for the issuer's tables and the column groups used by the jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

APPLICANT_ID = "id"
EVENT_ID = "event_id"
ROW_ID = "row_id"
STATUS = "status"

BUREAU_VECTOR_SIZE = 12
EMBEDDING_SIZE = 64


def _build_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


ANSWERS = StructType(
    _build_fields(
        code_channel=StringType(),
        flag_own_car=StringType(),
        flag_own_home=StringType(),
        cnt_children=IntegerType(),
        amt_income=DoubleType(),
        name_income_type=StringType(),
        name_education=StringType(),
        name_household=StringType(),
        name_housing=StringType(),
        days_birth=IntegerType(),
        days_employed=IntegerType(),
        flag_mobile=IntegerType(),
        flag_work_phone=IntegerType(),
        flag_phone=IntegerType(),
        flag_email=IntegerType(),
        occupation=StringType(),
        cnt_household=DoubleType(),
    )
)
_MONTHLY_REPORT_FIELDS = _build_fields(
    months_balance=IntegerType(), status=StringType()
)

APPLICATION = StructType(_build_fields(id=LongType()) + ANSWERS.fields)
CREDIT = StructType(_build_fields(id=LongType()) + _MONTHLY_REPORT_FIELDS)
JOINED = StructType(APPLICATION.fields + _MONTHLY_REPORT_FIELDS)
EXTRACT = StructType(_build_fields(row_id=LongType()) + JOINED.fields)

APPLICATION_FEED = StructType(
    _build_fields(
        event_id=LongType(),
        submitted_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    )
    + APPLICATION.fields
)
CSV_LINES = StructType(
    _build_fields(
        line_id=LongType(),
        file_name=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    )
)
PREDICTION_LOG = StructType(
    _build_fields(
        log_id=LongType(),
        run_id=LongType(),
        id=LongType(),
        label=IntegerType(),
        prediction=DoubleType(),
        score=DoubleType(),
        scored_at=TimestampNTZType(),
    )
)


def text_columns(schema: StructType) -> list[str]:
    """Return the string column names in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def numeric_columns(schema: StructType) -> list[str]:
    """Return the numeric column names in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


def columns_containing(schema: StructType, substring: str) -> list[str]:
    """Return the column names containing ``substring`` (case-insensitive) in schema order."""
    return [name for name in schema.names if substring.lower() in name.lower()]
