"""Daily channel statistics from cumulative counter snapshots.

A snapshot holds a channel's cumulative views, subscribers, videos and
comments on a day. The daily figure of a counter is its positive change
since the channel's previous snapshot, however old; a first snapshot, a
fall (corrections, rounding, deletions) or a NULL on either side gives 0.
The raw value is kept beside it as the cumulative figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolens.operators.counters import counter_deltas
from recolens.operators.keys import enforce_unique_key, find_duplicate_keys
from recolens.params import as_date
from recolens.sources.tables import read_source, scan_date_range

# Counters of a snapshot: source field -> (daily column, cumulative column).
COUNTERS = {
    "viewcount": ("view_count", "cumulative_view_count"),
    "subscribercount": ("subscriber_count", "cumulative_subscriber_count"),
    "videocount": ("video_count", "cumulative_video_count"),
    "commentcount": ("comment_count", "cumulative_comment_count"),
}
STAT_FIELDS = [c for pair in COUNTERS.values() for c in pair]
STATS_COLUMNS = ["creation_date", "channel_id", *STAT_FIELDS]
STATS_KEY = ["creation_date", "channel_id"]
ENHANCED_VIEW = "enhanced_channel_stats"


def enhanced_channel_stats(snapshots: DataFrame) -> DataFrame:
    """Counter deltas over every channel's whole history (no date filter, no key check).

    One window per channel ordered by day computes all eight columns. A
    channel has at most a few snapshots per day, so its window group is
    bounded by the length of the history.
    """
    flat = snapshots.select(
        "creation_date",
        F.col("id").alias("channel_id"),
        *[F.col(f"statistics.{src}").alias(src) for src in COUNTERS],
    )
    return counter_deltas(flat, ["channel_id"], "creation_date", COUNTERS).select(*STATS_COLUMNS)


def publish_enhanced_view(spark: SparkSession, snapshots: DataFrame, name: str = ENHANCED_VIEW) -> DataFrame:
    """Create or replace the named view of counter deltas and return a query of it."""
    enhanced_channel_stats(snapshots).createOrReplaceTempView(name)
    return spark.table(name)


def channel_daily_stats_unchecked(snapshots: DataFrame, start, end) -> DataFrame:
    """Deltas over the whole history, then the date range, without the key check.

    The date filter sits above the window, so the first day in range still
    sees an earlier snapshot. Only ``creation_date <= end`` is safe to push
    below the window (later snapshots never affect earlier deltas), and it
    is applied at the scan.
    """
    history = snapshots.where(F.col("creation_date") <= F.lit(as_date(end)))
    return scan_date_range(enhanced_channel_stats(history), "creation_date", start, end)


def channel_daily_stats(snapshots: DataFrame, start, end) -> DataFrame:
    """Daily statistics in range; the query fails on a duplicate (day, channel).

    The key-check window is partitioned by (day, channel), which the delta
    window's partitioning by channel already satisfies: no extra shuffle.
    """
    return enforce_unique_key(channel_daily_stats_unchecked(snapshots, start, end), STATS_KEY, "channel_daily_stats")


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "channel_snapshots")


def enhanced_channel_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the view over the whole snapshot table and read it back."""
    return publish_enhanced_view(spark, _snapshots(spark, root))


def channel_daily_stats_job(spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20") -> DataFrame:
    return channel_daily_stats(_snapshots(spark, root), start, end)


def channel_growth_job(spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20") -> DataFrame:
    """Per channel over the range: first and last day and views, and total gains."""
    daily = channel_daily_stats_job(spark, root, start, end)
    g = daily.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("snapshot_days"),
        F.min("creation_date").alias("first_date"),
        F.max("creation_date").alias("last_date"),
        F.min_by("cumulative_view_count", "creation_date").alias("first_views"),
        F.max_by("cumulative_view_count", "creation_date").alias("last_views"),
        F.sum("view_count").alias("views_gained"),
        F.sum("subscriber_count").alias("subscribers_gained"),
        F.sum("video_count").alias("videos_gained"),
        F.sum("comment_count").alias("comments_gained"),
    )
    return g


def channel_weekly_growth_job(spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20") -> DataFrame:
    """Per channel and ISO week: summed daily gains of every counter.

    A gain belongs to the week of its own snapshot; ``week_start`` is the
    week's Monday, which may lie before ``start``.
    """
    week = F.date_trunc("week", "creation_date").cast("date").alias("week_start")
    gains = {"view_count": "views_gained", "subscriber_count": "subscribers_gained", "video_count": "videos_gained", "comment_count": "comments_gained"}
    return channel_daily_stats_job(spark, root, start, end).groupBy("channel_id", week).agg(*[F.sum(c).alias(name) for c, name in gains.items()])


def duplicate_snapshot_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Channel-days with several snapshots; conflicting when their counters differ."""
    snaps = _snapshots(spark, root)
    stats_key = F.to_json(
        F.struct(F.col("statistics").isNull().alias("n"), F.col("statistics")), {"ignoreNullFields": "false"}
    )
    g = snaps.where(F.col("id").isNotNull()).groupBy("creation_date", F.col("id").alias("channel_id")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(stats_key).alias("variants")
    )
    return g.where(F.col("row_count") > 1).select(
        "creation_date", "channel_id", "row_count", (F.col("variants") > 1).alias("conflicting")
    )


def _with_previous(snaps: DataFrame) -> DataFrame:
    """Snapshots with the previous snapshot's day and counters, same channel.

    Channel-days with two snapshots, and the snapshot right after them,
    have no well-defined previous value; they are flagged ``ambiguous``.
    """
    flat = snaps.select(
        "creation_date",
        F.col("id").alias("channel_id"),
        *[F.col(f"statistics.{src}").alias(src) for src in COUNTERS],
    )
    day_rows = F.count(F.lit(1)).over(Window.partitionBy("channel_id", "creation_date"))
    flat = flat.withColumn("day_rows", day_rows)
    w = Window.partitionBy("channel_id").orderBy("creation_date")
    return flat.select(
        "*",
        F.lag("creation_date").over(w).alias("previous_date"),
        F.lag("day_rows").over(w).alias("previous_day_rows"),
        *[F.lag(src).over(w).alias(f"previous_{src}") for src in COUNTERS],
    ).withColumn(
        "ambiguous", (F.col("day_rows") > 1) | (F.coalesce(F.col("previous_day_rows"), F.lit(1)) > 1)
    )


def counter_falls_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots where a counter went down since the previous snapshot."""
    x = _with_previous(_snapshots(spark, root)).where(~F.col("ambiguous"))
    names = {"viewcount": "view", "subscribercount": "subscriber", "videocount": "video", "commentcount": "comment"}
    per_counter = x.select(
        "creation_date",
        "channel_id",
        "previous_date",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(label).alias("counter"),
                        F.col(f"previous_{src}").alias("previous_value"),
                        F.col(src).alias("value"),
                    )
                    for src, label in names.items()
                ]
            )
        ).alias("c"),
    )
    return per_counter.where(
        F.col("c.previous_value").isNotNull() & F.col("c.value").isNotNull() & (F.col("c.value") < F.col("c.previous_value"))
    ).select("creation_date", "channel_id", "c.counter", "previous_date", "c.previous_value", "c.value")


def snapshot_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of more than one day between a channel's consecutive snapshot days."""
    days = _snapshots(spark, root).select(F.col("id").alias("channel_id"), "creation_date").distinct()
    w = Window.partitionBy("channel_id").orderBy("creation_date")
    x = days.select(
        "channel_id",
        F.col("creation_date").alias("gap_before"),
        F.lag("creation_date").over(w).alias("gap_after"),
    )
    return x.where(F.datediff("gap_before", "gap_after") > 1).select(
        "channel_id", "gap_after", "gap_before", (F.datediff("gap_before", "gap_after") - 1).cast("int").alias("missing_days")
    )


def find_duplicate_stats_keys(daily: DataFrame) -> DataFrame:
    """(creation_date, channel_id) keys that occur more than once."""
    return find_duplicate_keys(daily, STATS_KEY)
