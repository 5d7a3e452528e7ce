"""Who shared which channel when: posted links resolved to videos and channels.

A posted link points at a video when one of its resolutions is a page on
the video host whose first video parameter names a known video. The share
jobs only look at the resolution's host and that parameter; the path is not
checked, short and mobile hosts are not the video host, and the host match
is exact (case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolens.functions.urls import url_host, url_param
from recolens.params import DatasetParams
from recolens.sources.tables import read_source, scan_date_range

SHARE_COLUMNS = ["user_id", "channel_id", "creation_date"]


def resolved_link_parts(resolved: DataFrame, param: str = "v") -> DataFrame:
    """Every resolution with the host and video parameter parsed from it."""
    return resolved.select(
        "url",
        "validated_url",
        url_host("validated_url").alias("host"),
        url_param("validated_url", param).alias("video_param"),
    )


def link_videos(resolved: DataFrame, host: str, param: str) -> DataFrame:
    """Distinct (url, video_param) for resolutions on the video host."""
    parts = resolved_link_parts(resolved, param)
    return (
        parts.where((F.col("host") == F.lit(host)) & F.col("video_param").isNotNull())
        .select("url", F.col("video_param").alias("video_id"))
        .distinct()
    )


def shared_link_targets(resolved: DataFrame, videos: DataFrame, host: str = "www.video.example", param: str = "v") -> DataFrame:
    """Distinct (url, video_id, channel_id) for links resolving to a known video.

    NULL and '' channels are kept; a link with two resolutions or a video
    with two metadata rows may give several rows.
    """
    v = videos.select(F.col("id").alias("video_id"), F.col("snippet.channelId").alias("channel_id"))
    return link_videos(resolved, host, param).join(v, "video_id", "inner").select("url", "video_id", "channel_id").distinct()


def user_channel_shares(
    user_urls: DataFrame,
    resolved: DataFrame,
    videos: DataFrame,
    first,
    last,
    host: str = "www.video.example",
    param: str = "v",
) -> DataFrame:
    """Distinct (user_id, channel_id, creation_date) over share days [first, last].

    ``first`` and ``last`` both None read the whole share history. NULL channels are dropped ('' is kept); a NULL user is kept as a value.
    The link map is small next to the posts and is joined by url; posts of a
    few very popular links make that join skewed, which adaptive execution
    splits. The final DISTINCT is combined map-side, so repeated posts and
    second resolutions cost little before the shuffle.
    """
    targets = shared_link_targets(resolved, videos, host, param).where(F.col("channel_id").isNotNull())
    if first is not None or last is not None:
        user_urls = scan_date_range(user_urls, "creation_date", first, last)
    posts = user_urls.select("user_id", "url", "creation_date")
    return posts.join(targets.select("url", "channel_id"), "url", "inner").select(*SHARE_COLUMNS).distinct()


def shares_for(spark: SparkSession, root: str, params: DatasetParams) -> DataFrame:
    """Shares over the days the trailing windows of ``params`` need."""
    return user_channel_shares(
        read_source(spark, root, "user_urls"),
        read_source(spark, root, "resolved_urls"),
        read_source(spark, root, "videos"),
        params.share_first,
        params.share_last,
        params.host,
        params.param,
    )


def user_channel_shares_job(
    spark: SparkSession,
    root: str,
    start="2019-10-20",
    end="2020-02-20",
    window_days: int = 60,
    offset_days: int = 0,
    host: str = "www.video.example",
    param: str = "v",
) -> DataFrame:
    """Shares from start+offset-(T-1) to end+offset."""
    p = DatasetParams(start=start, end=end, window_days=window_days, offset_days=offset_days, host=host, param=param)
    return shares_for(spark, root, p)


def resolved_link_parts_job(spark: SparkSession, root: str, param: str = "v") -> DataFrame:
    return resolved_link_parts(read_source(spark, root, "resolved_urls"), param)


def shared_link_targets_job(spark: SparkSession, root: str, host: str = "www.video.example", param: str = "v") -> DataFrame:
    return shared_link_targets(read_source(spark, root, "resolved_urls"), read_source(spark, root, "videos"), host, param)


def channel_daily_sharers_job(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per (day, channel), distinct non-NULL users who shared it that day (no window)."""
    shares = user_channel_shares_job(spark, root, **params)
    return (
        shares.where(F.col("user_id").isNotNull())
        .groupBy("creation_date", "channel_id")
        .agg(F.count(F.lit(1)).alias("user_count"))
    )


def video_daily_sharers_job(
    spark: SparkSession,
    root: str,
    first="2019-08-22",
    last="2020-02-20",
    host: str = "www.video.example",
    param: str = "v",
) -> DataFrame:
    """Per (day, video), distinct users whose posts resolve to it, and those posts.

    Only posts by a known (non-NULL) user are counted. A post counts once
    per video however many of its resolutions lead there.
    """
    known = read_source(spark, root, "videos").select(F.col("id").alias("video_id")).distinct()
    targets = link_videos(read_source(spark, root, "resolved_urls"), host, param).join(known, "video_id", "left_semi")
    posts = scan_date_range(read_source(spark, root, "user_urls"), "creation_date", first, last).where(
        F.col("user_id").isNotNull()
    )
    return (
        posts.select("user_id", "url", "creation_date")
        .join(targets, "url", "inner")
        .groupBy("creation_date", "video_id")
        .agg(F.count_distinct("user_id").alias("user_count"), F.count(F.lit(1)).alias("link_rows"))
    )


def top_sharers_job(spark: SparkSession, root: str, k: int = 100, **params) -> DataFrame:
    """The k users with the most distinct shared channels over the share range.

    A global top-k: ``orderBy().limit()`` is planned as a per-partition
    top-k followed by a merge of k rows per partition, never a full sort.
    """
    shares = user_channel_shares_job(spark, root, **params).where(F.col("user_id").isNotNull())
    per_user = shares.groupBy("user_id").agg(
        F.count_distinct("channel_id").alias("channel_count"),
        F.count_distinct("creation_date").alias("day_count"),
        F.count(F.lit(1)).alias("share_count"),
    )
    order = [F.col("channel_count").desc(), F.col("share_count").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "user_id",
        "channel_count",
        "day_count",
        "share_count",
    )


def share_resolution_funnel_job(spark: SparkSession, root: str, host: str = "www.video.example", param: str = "v") -> DataFrame:
    """Per collection day: posts, resolved, on the video host, naming a known video, with a channel.

    Link facts are reduced to one row per url first (any resolution
    qualifies), so every post is counted once per column.
    """
    resolved = read_source(spark, root, "resolved_urls")
    videos = read_source(spark, root, "videos").select(
        F.col("id").alias("video_id"), F.col("snippet.channelId").isNotNull().alias("has_channel")
    )
    vfacts = videos.groupBy("video_id").agg(F.max("has_channel").alias("has_channel"))
    parts = resolved_link_parts(resolved, param).withColumn("on_host", F.coalesce(F.col("host") == F.lit(host), F.lit(False)))
    parts = parts.join(vfacts, parts["video_param"] == vfacts["video_id"], "left")
    on_video = F.col("on_host") & F.col("video_id").isNotNull()
    url_facts = parts.groupBy("url").agg(
        F.max(F.col("on_host")).alias("host_ok"),
        F.max(on_video).alias("video_ok"),
        F.max(on_video & F.coalesce(F.col("has_channel"), F.lit(False))).alias("channel_ok"),
    )
    posts = read_source(spark, root, "user_urls").select("url", "creation_date")
    x = posts.join(url_facts, "url", "left")

    def n(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    return x.groupBy("creation_date").agg(
        F.count(F.lit(1)).alias("link_rows"),
        n(F.col("host_ok").isNotNull()).alias("resolved_rows"),
        n(F.coalesce(F.col("host_ok"), F.lit(False))).alias("host_rows"),
        n(F.coalesce(F.col("video_ok"), F.lit(False))).alias("video_rows"),
        n(F.coalesce(F.col("channel_ok"), F.lit(False))).alias("channel_rows"),
    )


def link_host_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Per collection day and resolution host: joined (post, resolution) rows and distinct users."""
    parts = resolved_link_parts(read_source(spark, root, "resolved_urls")).select("url", "host")
    posts = read_source(spark, root, "user_urls").select("user_id", "url", "creation_date")
    return (
        posts.join(parts, "url", "inner")
        .groupBy("creation_date", "host")
        .agg(F.count(F.lit(1)).alias("link_rows"), F.count_distinct("user_id").alias("user_count"))
    )


def unresolved_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Posted links with no resolution yet: the link resolver's queue."""
    resolved = read_source(spark, root, "resolved_urls").select("url")
    posts = read_source(spark, root, "user_urls").where(F.col("url").isNotNull())
    return (
        posts.join(resolved, "url", "left_anti")
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.min("creation_date").alias("first_seen"),
            F.max("creation_date").alias("last_seen"),
        )
    )
