"""Cleaning rules for values that arrive in several spellings of "missing"."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(col, sentinel: str) -> Column:
    """NULL where the value is exactly ``sentinel``, else the value."""
    return F.nullif(_col(col), F.lit(sentinel))


def is_blank(col) -> Column:
    """True for NULL or ''; no trimming."""
    c = _col(col)
    return c.isNull() | (c == F.lit(""))


def blank_group_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Set every column of ``cols`` to NULL on rows where all of them are blank.

    A column is blank when it is NULL or ''. Rows where only some columns are
    blank keep their values, so a lone '' stays '' and a lone NULL stays NULL.
    All columns are replaced in one projection, so each test sees the
    original values.
    """
    cols = list(cols)
    all_blank = None
    for c in cols:
        all_blank = is_blank(c) if all_blank is None else (all_blank & is_blank(c))
    return df.withColumns({c: F.when(all_blank, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c in cols})


def map_labels(col, mapping: Mapping[str, str], default: str | None) -> Column:
    """Simple CASE: each key of ``mapping`` maps to its value, anything else to ``default``."""
    c = _col(col)
    out = None
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)) if out is None else out.when(c == F.lit(key), F.lit(value))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def fill_missing(df: DataFrame, column: str, value, dtype: str | None = None) -> DataFrame:
    """Set ``column`` to ``value`` where it is NULL, adding it (typed) if absent."""
    if column not in df.columns:
        df = df.withColumn(column, F.lit(None).cast(dtype or "string"))
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))
