"""Joins used to attach dimensions and per-day facts to edges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prefixed(dim: DataFrame, prefix: str, columns: Mapping[str, str]) -> DataFrame:
    """Project ``dim`` to ``{new_name: source_column}`` under a role prefix."""
    return dim.select(*[F.col(src).alias(f"{prefix}{dst}") for dst, src in columns.items()])


def join_roles(
    edges: DataFrame,
    dim: DataFrame,
    roles: Mapping[str, Column | str],
    dim_key: str,
    dim_columns: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join one dimension to the edges once per role.

    ``roles`` maps a column prefix (e.g. 'seed_') to the edge column holding
    that role's key (nested fields allowed). For every role the dimension is
    projected to ``dim_columns`` with the prefix and joined on its key. With
    the default inner join an edge missing either side is dropped.
    """
    out = edges
    for prefix, key in roles.items():
        key_col = F.col(key) if isinstance(key, str) else key
        side = prefixed(dim, prefix, {**{"__key": dim_key}, **dim_columns}).withColumnRenamed(f"{prefix}__key", "__key")
        out = out.join(side, key_col == side["__key"], how).drop("__key")
    return out


def join_null_sentinel(df: DataFrame, key: Column, dim: DataFrame, dim_key: str, sentinel: str) -> DataFrame:
    """Inner join on ``coalesce(key, sentinel) = dim_key``.

    A NULL key survives only if the dimension has a row for the sentinel;
    an unknown non-NULL key is dropped. This is neither a left join nor a
    null-safe equality.
    """
    return df.join(dim, F.coalesce(key, F.lit(sentinel)) == dim[dim_key], "inner")
