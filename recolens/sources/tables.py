"""The seven source tables, read with declared schemas.

Every reader applies the declared schema instead of inferring one, so a
source file with extra columns or a different physical order still yields
the same logical table, and nested fields are typed up front. Reading only
declares the scan: Catalyst prunes unused columns and nested fields and
pushes date filters into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    # one row per (crawl day, seed video, rank)
    "related_videos": _struct(
        ("creation_date", T.DateType()),
        ("relatedToVideoId", S),
        ("id", _struct(("videoId", S))),
        ("rank", T.IntegerType()),
    ),
    # video metadata
    "videos": _struct(
        ("id", S),
        (
            "snippet",
            _struct(
                ("publishedAt", S),
                ("channelId", S),
                ("categoryId", S),
                ("title", S),
                ("tags", T.ArrayType(S, True)),
            ),
        ),
    ),
    # video categories; ('NULL', 'Null Value') stands for "no category"
    "categories": _struct(("id", S), ("title", S)),
    # one row per (tweet, posted link)
    "user_urls": _struct(
        ("tweet_id", L),
        ("user_id", S),
        ("url", S),
        ("created_at", T.TimestampType()),
        ("creation_date", T.DateType()),
    ),
    # where a posted link leads after redirects
    "resolved_urls": _struct(("url", S), ("validated_url", S)),
    # daily cumulative channel counters
    "channel_snapshots": _struct(
        ("creation_date", T.DateType()),
        ("id", S),
        (
            "statistics",
            _struct(("viewcount", L), ("subscribercount", L), ("videocount", L), ("commentcount", L)),
        ),
    ),
    # daily classification of channels against anchor channels
    "channel_relations": _struct(
        ("related_date", T.DateType()),
        ("related_channel_id", S),
        ("graph_channel_id", S),
        ("relationship", S),
    ),
}


def source_path(root: str, name: str) -> str:
    """Location of a source table under a root folder."""
    return os.path.join(root, f"{name}.parquet")


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(root, name))


def read_sources(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Read several source tables (all seven by default)."""
    return {n: read_source(spark, root, n) for n in (names or SOURCE_SCHEMAS)}


def day(value: str | dt.date) -> Column:
    """A date literal."""
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def scan_date_range(df: DataFrame, date_col: str, start, end) -> DataFrame:
    """Rows with ``date_col`` between two days, both inclusive.

    Written as a plain comparison on the column so the Parquet reader
    receives it as pushed filters (and partition pruning when the table is
    partitioned by that column).
    """
    return df.where(F.col(date_col).between(day(start), day(end)))
