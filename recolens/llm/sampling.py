"""Bounded, repeatable samples for fitting the small models of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_ids(rows: DataFrame, n: int, seed: int) -> DataFrame:
    """At most ``n`` rows in an order that depends on ``doc_id`` and ``seed`` alone."""
    return rows.where(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(n)


def held_out(folds: int = 5) -> F.Column:
    """Rows kept apart from fitting: the CRC-32 of the id, as text, is a multiple of ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
