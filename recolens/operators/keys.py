"""Composite-key checks.

A duplicate key means the upstream data is wrong (two metadata rows for one
video, two snapshots of one channel on one day); the jobs then refuse to
produce output instead of silently picking a row. Keys holding a NULL part
never collide, as in a SQL primary key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class DuplicateKeyError(RuntimeError):
    """Raised by assert_unique_key when a composite key occurs twice."""


def _non_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Keys (with no NULL part) that occur in more than one row, with their row count.

    A grouped count, so hot keys are combined map-side before the shuffle.
    """
    keys = list(keys)
    return (
        df.where(_non_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def enforce_unique_key(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """The rows of ``df``, failing the query that reads them if a key repeats.

    The check is part of the plan, so it runs in the same job as whatever
    consumes the rows, and every query built on top fails too. It is a count
    over a window partitioned by the key, kept in a filter that Catalyst
    cannot prune: a projection above it does not remove it, and filters on
    non-key columns are not pushed below it. When the input is already
    hash-partitioned by a subset of the key, no extra shuffle is planned.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys)
    n = "__key_rows"
    message = F.concat(
        F.lit(f"duplicate key in {table}: "),
        F.to_json(F.struct(*[F.col(k) for k in keys])),
        F.lit(" occurs "),
        F.col(n).cast("string"),
        F.lit(" times"),
    )
    checked = (
        df.withColumn(n, F.count(F.lit(1)).over(w))
        .where(F.when(_non_null(keys) & (F.col(n) > 1), F.raise_error(message)).otherwise(F.lit(True)))
    )
    return checked.drop(n)


def assert_unique_key(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Eager check: raise DuplicateKeyError if any key (with no NULL part) repeats.

    Runs one distributed job; only up to five offending keys reach the driver.
    """
    bad = find_duplicate_keys(df, keys).limit(5).collect()
    if bad:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in bad)
        raise DuplicateKeyError(f"duplicate key in {table} on {list(keys)}: {shown}")
