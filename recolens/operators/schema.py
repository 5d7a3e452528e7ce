"""Copying rows into a declared column list and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLANK_IS_NULL = (T.NumericType, T.DateType, T.TimestampType, T.BooleanType)


def conform_schema(df: DataFrame, schema: T.StructType, source: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``df`` as exactly the columns of ``schema``, in its order and types.

    ``source`` maps a declared column to the input column (or nested field)
    it is copied from; by default the names are the same. A text value ''
    becomes NULL in numeric, date, time and boolean columns, as it does when
    a text extract is loaded into a typed table. Any other value that does
    not convert fails the query (ANSI casts) instead of turning into NULL
    unnoticed. A declared column missing from the input is an error.
    """
    source = source or {}
    cols = []
    for field in schema.fields:
        src = F.col(source.get(field.name, field.name))
        if isinstance(field.dataType, _BLANK_IS_NULL):
            src = F.when(src.cast("string") == F.lit(""), F.lit(None)).otherwise(src)
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)
