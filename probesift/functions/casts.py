"""Dictionary-driven casts to text and to double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT_OK = (T.StringType, T.NumericType, T.BooleanType, T.DateType, T.TimestampType,
            T.TimestampNTZType)
_DOUBLE_OK = (T.StringType, T.NumericType, T.BooleanType)


def to_text(col: Column, dtype: T.DataType, name: str) -> Column:
    """Categorical value as text: integers as decimal text, strings unchanged."""
    if isinstance(dtype, T.StringType):
        return col
    if not isinstance(dtype, _TEXT_OK):
        raise TypeError(f"column {name!r} of type {dtype.simpleString()} cannot become a categorical")
    return col.cast("string")


def to_double(col: Column, dtype: T.DataType, name: str) -> Column:
    """Numerical value as double; text is trimmed and parsed, unparseable text is NULL."""
    if isinstance(dtype, T.DoubleType):
        return col
    if isinstance(dtype, T.StringType):
        return F.trim(col).try_cast("double")
    if not isinstance(dtype, _DOUBLE_OK):
        raise TypeError(f"column {name!r} of type {dtype.simpleString()} cannot become a numerical")
    return col.cast("double")
