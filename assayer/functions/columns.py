"""Helpers for quoting column names and classifying columns from the schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, transform
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from assayer.errors import InputError

NUMERIC = "numeric"
STRING = "string"
OTHER = "other"

# A column whose name contains one of these keywords is treated as a time column.
TIME_WORDS = ("date", "time", "day", "month", "year", "hour", "minute", "second")

FLOATING_TYPES = (FloatType, DoubleType)
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _escape_variable_substitution(sql: str) -> str:
    """Split ``${`` with an empty variable, since Spark substitutes ``${...}`` anywhere in SQL."""
    return sql.replace("${", "$${assayer.nothing}{")


def quote(name: str) -> str:
    """Quote a SQL identifier so that dots, spaces and backticks are treated literally."""
    return _escape_variable_substitution(_quote_identifier(name))


def string_sql(text: str) -> str:
    """Return the text as an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return _escape_variable_substitution(f"'{escaped}'")


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(_quote_identifier(name))


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, ..., which also disambiguates duplicate names."""
    return df.toDF(*(f"c{index}" for index in range(len(df.columns))))


def unpivot(
    df: DataFrame, value_exprs: Mapping[int, str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot SQL expressions of the same type into ``column_id`` and ``value`` rows.

    Grouping by these integer ids is nearly twice as fast as grouping by the column names from
    Spark's built-in ``unpivot``.
    """
    ids = ", ".join(map(str, value_exprs))
    expressions = ", ".join(value_exprs.values())
    exploded_df = df.selectExpr(
        *keep_cols, f"posexplode(array({expressions})) AS (slot, value)"
    )
    return exploded_df.selectExpr(
        *keep_cols, f"array({ids})[slot] AS column_id", "value"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def to_string_sql(field: StructField) -> str:
    """Build SQL to convert a column to string: hex for binary, JSON if nested, else a cast."""
    name = quote(field.name)
    if isinstance(field.dataType, BinaryType):
        return f"hex({name})"
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        return f"to_json({name})"
    return f"string({name})"


def role(data_type: DataType) -> str:
    """Classify a data type as numeric, string (categorical) or other (not analysed)."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    return STRING if isinstance(data_type, StringType) else OTHER


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the integer, floating-point and decimal column names, in schema order."""
    return [field.name for field in df.schema if role(field.dataType) == NUMERIC]


def string_columns(df: DataFrame) -> list[str]:
    """Return the string column names, in schema order."""
    return [field.name for field in df.schema if role(field.dataType) == STRING]


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns with any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def time_column(df: DataFrame) -> str | None:
    """Return the first column matching ``TIME_WORDS``, else the first date or timestamp column."""
    name_matches = [
        name for name in df.columns if any(word in name.lower() for word in TIME_WORDS)
    ]
    return next(iter(name_matches + columns_of_type(df, *TIME_TYPES)), None)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``InputError`` if any of the columns is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise InputError(f"Columns not found: {', '.join(missing)}")


def require_numeric(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``InputError`` if any of the columns is missing or non-numeric."""
    names = list(names)
    require_columns(df, names)
    numeric = numeric_columns(df)
    non_numeric = [name for name in names if name not in numeric]
    if non_numeric:
        raise InputError(f"Columns are not numeric: {', '.join(non_numeric)}")
