"""Top-k rows per group in two phases.

A window over a whole group sorts that group in one task; for a group that
holds a large share of the data (one busy day, one hot channel) that task
dominates the job. Rows are first ranked within (group, salt) buckets, where
the salt is a hash of the row's tie-break key; the global top k of a group
is always inside the union of its buckets' top k, so the second ranking
sees at most k x buckets rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    position_col: str = "position",
    salt_on: Sequence[str] | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    ``order`` must be a total order within a group (end it with a unique
    tie-break column) so the result is deterministic. ``salt_on`` names the
    columns hashed into buckets (default: all non-group columns).
    """
    group = list(group)
    salt_cols = list(salt_on) if salt_on else [c for c in df.columns if c not in group]
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    local = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn(position_col, F.row_number().over(w2)).where(F.col(position_col) <= k)
