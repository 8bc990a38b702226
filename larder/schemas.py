"""Helpers for declaring, validating and enforcing table schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from larder.errors import SchemaError

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
DOUBLES = ArrayType(DOUBLE)
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# For each declared type, the other types that may be cast to it.
_COMPATIBLE_TYPES = {
    INT: (ByteType, ShortType),
    LONG: (IntegralType,),
    DOUBLE: (NumericType,),
    TIMESTAMP: (TimestampNTZType,),
}


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(base: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended to ``base``."""
    return StructType([*base, *schema(**columns)])


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def empty_table(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
        for f in table_schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def require_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise a ``SchemaError`` listing any required columns that are missing."""
    actual_cols = set(actual_cols)
    missing = [name for name in dict.fromkeys(required_cols) if name not in actual_cols]
    if missing:
        raise SchemaError(f"{dataset_name} lacks the column(s) {', '.join(missing)}")


def require_schema(
    actual_schema: StructType, expected_schema: StructType, dataset_name: str
) -> None:
    """Raise a ``SchemaError`` unless every expected column is present with a compatible type."""
    require_columns(actual_schema.names, expected_schema.names, dataset_name)
    for field in expected_schema:
        actual_type = actual_schema[field.name].dataType
        allowed_types = (NullType, *_COMPATIBLE_TYPES.get(field.dataType, ()))
        if (
            actual_type.simpleString() != field.dataType.simpleString()
            and not isinstance(actual_type, allowed_types)
        ):
            raise SchemaError(
                f"{dataset_name} holds {field.name} as {actual_type.simpleString()}, "
                f"but it is declared as {field.dataType.simpleString()}"
            )


def conform_to_schema(
    df: DataFrame,
    expected_schema: StructType,
    dataset_name: str,
    *,
    keep_nan: bool = False,
    keep_others: bool = False,
) -> DataFrame:
    """Validate ``df`` against a schema, then select the schema's columns cast to their declared types.

    Unless ``keep_nan`` is set, NaN becomes null, because Spark would count it as a value and sort
    it above every number. Timestamps without a time zone are treated as UTC regardless of the
    session time zone. With ``keep_others``, all columns are kept in their original order and only
    the declared ones are converted.
    """
    actual_schema = df.schema
    require_schema(actual_schema, expected_schema, dataset_name)

    def build_cast_expr(name: str) -> str:
        expr = quote_identifier(name)
        if name not in expected_schema.names:
            return expr
        actual_type = actual_schema[name].dataType
        target_type = expected_schema[name].dataType.simpleString()
        if isinstance(actual_type, TimestampNTZType):
            epoch_micros = (
                f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {expr})"
            )
            expr = f"timestamp_micros({epoch_micros})"
        elif actual_type.simpleString() != target_type:
            expr = f"CAST({expr} AS {target_type})"
        if actual_type in (FLOAT, DOUBLE) and not keep_nan:
            expr = f"nanvl({expr}, NULL)"
        return f"{expr} AS {quote_identifier(name)}"

    return df.selectExpr(
        *map(
            build_cast_expr,
            actual_schema.names if keep_others else expected_schema.names,
        )
    )
