"""Schema definition and validation helpers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(9, 4)


class SchemaError(ValueError):
    """Raised when column names or types do not match the declared schema."""


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def require_columns(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise ``SchemaError`` listing any missing or mistyped columns. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


def records_table(
    spark: SparkSession, records: Iterable[Mapping | Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, such as manually entered deals for a proposal.

    Values are validated against the schema. Missing keys become null; unknown keys raise an error.
    """
    records = list(records)
    keys = {key for record in records if isinstance(record, Mapping) for key in record}
    if unknown_keys := keys.difference(schema.names):
        raise SchemaError(
            f"Records hold undeclared columns: {', '.join(sorted(unknown_keys))}"
        )
    return spark.createDataFrame(records, schema)
