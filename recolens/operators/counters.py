"""Daily changes of cumulative counters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lag_or_self(col: str, key: Sequence[str], order: str | Sequence) -> Column:
    """Previous row's value in the key's order; a first row gets its own value.

    A previous NULL stays NULL. ``order`` is one column or a list of sort
    columns; give a total order within the key for a repeatable result.
    """
    w = Window.partitionBy(*key).orderBy(*([order] if isinstance(order, str) else order))
    return F.expr(f"lag(`{col}`, 1, `{col}`)").over(w)


def positive_change(current: Column, previous: Column) -> Column:
    """current - previous when that is positive, else 0 (also for NULLs)."""
    diff = current - previous
    return F.when(diff > 0, diff).otherwise(F.lit(0).cast("long"))


def counter_deltas(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    counters: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add, per counter, the positive change from the key's previous row.

    ``counters`` maps a source column to (delta column, cumulative column).
    The previous row is the one before in ``order`` within the key, however
    old. A first row, a fall or a NULL on either side gives 0, so a delta is
    never NULL or negative and deltas need not add up to the counter's
    change. All counters share one window, so one sort per key.
    """
    w = Window.partitionBy(*key).orderBy(order)
    cols = {}
    for src, (delta, cumulative) in counters.items():
        cols[delta] = positive_change(F.col(src), F.lag(F.col(src)).over(w))
        cols[cumulative] = F.col(src)
    return df.withColumns(cols)
