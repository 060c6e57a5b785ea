"""Schema helpers and null-safe column expressions.

Spark has two notions of "missing" for floating point columns, NULL and NaN,
while the cleaning rules have one. Every operator therefore reads float
columns through :func:`missing_value_free`, which maps NaN to NULL, and tests
missingness with :func:`is_missing`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name of the column that records a row's position in its source file. It is
# carried through staging so that "first" has a meaning, but it is never a
# data column: reports, fills and warehouse tables leave it out.
ROW_ORDER = "_row_order"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (*_INTEGRAL, *_FLOATING, T.DecimalType))


def data_columns(df: DataFrame) -> list[str]:
    """All columns except the row-order column."""
    return [c for c in df.columns if c != ROW_ORDER]


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Numeric data columns (integral, floating or decimal), booleans excluded."""
    skip = set(exclude) | {ROW_ORDER}
    return [f.name for f in df.schema.fields if _is_numeric(f.dataType) and f.name not in skip]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != ROW_ORDER]


def missing_value_free(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL for float types, unchanged otherwise."""
    col = F.col(name)
    if is_float_type(df.schema[name].dataType):
        return F.nanvl(col, F.lit(None).cast(df.schema[name].dataType))
    return col


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the value is NULL, or NaN for float columns."""
    col = F.col(name)
    if is_float_type(df.schema[name].dataType):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def typed_fill_literal(dtype: T.DataType, value) -> Column | None:
    """A fill literal in the column's own type, or None when the type has no fill.

    Building the literal in the column's type keeps the fill valid under ANSI
    mode, where mixing text and numbers in one expression raises an error.
    """
    if _is_numeric(dtype):
        return F.lit(value).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit(str(value))
    if isinstance(dtype, T.BooleanType):
        return F.lit(bool(value))
    return None
