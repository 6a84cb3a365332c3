"""Parse ad server CSV exports and validate each line against the log schema.

Spark's CSV reader tolerates malformed quotes and excess decimal places. Billing data must not
be silently coerced, so lines are matched against strict regular expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    NumericType,
    StringType,
)

from availcast.functions.dates import parse_date
from availcast.sources.inputs import LOG_RECORD

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),){{{len(LOG_RECORD)}}}\z"
_KEY_COLUMNS = ("log_id", "week_start", "ad_unit")
_NUMERIC_COLUMNS = [
    name for name, data_type in LOG_RECORD.items() if isinstance(data_type, NumericType)
]


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed log columns and add a validation ``status``.

    Headers and empty lines are skipped. The status is the first match among ``bad_shape``,
    ``missing_key``, ``bad_week`` (not a Monday in ISO format), ``bad_number`` and ``ok``. The log
    columns are null unless the status is ``ok``.
    """
    line = F.col("line_text")
    raw_fields = {name: F.get("fields", index) for index, name in enumerate(LOG_RECORD)}

    missing_keys = [raw_fields[name].isNull() for name in _KEY_COLUMNS]
    invalid_numbers = [
        raw_fields[name].isNotNull() & F.col(name).isNull() for name in _NUMERIC_COLUMNS
    ]
    status = (
        F.when(~F.array_size("fields").eqNullSafe(len(LOG_RECORD)), "bad_shape")
        .when(F.greatest(*missing_keys), "missing_key")
        .when(~F.weekday("week_start").eqNullSafe(0), "bad_week")
        .when(F.greatest(*invalid_numbers), "bad_number")
        .otherwise("ok")
    )
    parsed_cols = (
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in LOG_RECORD
    )
    return (
        lines_df.filter((line != "") & ~line.startswith("log_id,"))
        .withColumn("fields", F.transform(_split(line), _unquote))
        .withColumns(
            {
                name: _strict_cast(raw_fields[name], data_type)
                for name, data_type in LOG_RECORD.items()
            }
        )
        .withColumn("status", status)
        .select(*lines_df.columns, "status", *parsed_cols)
    )


def _split(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null for a malformed quoted line.

    Most lines contain no quotes and need only a plain split.
    """
    terminated_line = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(_RECORD_PATTERN),
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),")),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``, returning null on invalid format, overflow or decimal rounding."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_date(text)
    value = text.try_cast(data_type)
    if isinstance(data_type, LongType):
        is_valid = text.rlike(r"\A[0-9]+\z")
    elif isinstance(data_type, DecimalType):
        is_valid = text.rlike(rf"\A-?[0-9]+(\.[0-9]{{1,{data_type.scale}}}0*)?\z")
    else:
        is_valid = text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z") & (
            F.abs(value) < float("inf")
        )
    return F.when(is_valid, value)
