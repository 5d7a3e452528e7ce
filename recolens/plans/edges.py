"""Recommendation edges and the reports built on them.

An edge is one crawled "related videos" entry: on day d, video S (the seed)
listed video R at position rank. The edges carry both videos' publish time,
channel and category title, read from the video metadata and the category
dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolens.functions.cleaning import blank_group_to_null, sentinel_to_null
from recolens.operators.keys import enforce_unique_key, find_duplicate_keys
from recolens.operators.topk import top_k_per_group
from recolens.params import DatasetParams
from recolens.sources.tables import read_source, scan_date_range

# Category id that stands for "no category", and the title it carries.
NO_CATEGORY_ID = "NULL"
NO_CATEGORY_TITLE = "Null Value"

EDGE_KEY = ["recommendation_date", "seed_video_id", "rank"]
EDGE_COLUMNS = [
    "recommendation_date",
    "seed_video_id",
    "seed_published_at",
    "seed_channel_id",
    "category_seed",
    "recommended_video_id",
    "recommended_published_at",
    "recommended_channel_id",
    "category_recommended",
    "rank",
]


def video_catalog(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Cleaned video dimension (video_id, published_at, channel_id, category_title).

    Each video joins every category row whose id equals its categoryId, or
    the 'no category' row when categoryId is NULL; a video with no such row
    is dropped. Publish time and channel both become NULL when both are
    blank (NULL or ''). The title 'Null Value' becomes NULL. The category
    table is a small dimension (one row per category); Spark broadcasts it
    because its measured size is under the broadcast threshold, so the
    videos are not shuffled for this join, and falls back to a shuffle
    join should the table ever outgrow that threshold.
    """
    cats = categories.select(F.col("id").alias("category_key"), F.col("title").alias("category_title"))
    v = videos.select(
        F.col("id").alias("video_id"),
        F.col("snippet.publishedAt").alias("published_at"),
        F.col("snippet.channelId").alias("channel_id"),
        F.coalesce(F.col("snippet.categoryId"), F.lit(NO_CATEGORY_ID)).alias("category_key"),
    )
    joined = v.join(cats, "category_key", "inner").drop("category_key")
    joined = joined.withColumn("category_title", sentinel_to_null("category_title", NO_CATEGORY_TITLE))
    return blank_group_to_null(joined, ["published_at", "channel_id"])


def raw_edges(related: DataFrame, start, end) -> DataFrame:
    """(recommendation_date, seed_video_id, recommended_video_id, rank) of the crawl, in range."""
    return scan_date_range(related, "creation_date", start, end).select(
        F.col("creation_date").alias("recommendation_date"),
        F.col("relatedToVideoId").alias("seed_video_id"),
        F.col("id.videoId").alias("recommended_video_id"),
        F.col("rank"),
    )


def unchecked_edges(related: DataFrame, videos: DataFrame, categories: DataFrame, start, end) -> DataFrame:
    """Edges joined to both videos' metadata, before the key check.

    The same catalog is joined twice, under two aliases, and its columns
    are renamed only after the joins: both join sides are then the same
    plan, so Spark scans and shuffles the video table once and reuses that
    exchange for the second join. The recommended side is joined first and
    the seed side last, so the rows end up hash-partitioned by seed video,
    which the (day, seed, rank) key check reuses without another shuffle.
    One recommended video may fill a large share of all rows; adaptive
    execution splits that skewed join partition.
    """
    catalog = video_catalog(videos, categories)
    rec, seed = catalog.alias("rec"), catalog.alias("seed")
    e = raw_edges(related, start, end).alias("e")
    e = e.join(rec, F.col("e.recommended_video_id") == F.col("rec.video_id"), "inner")
    e = e.join(seed, F.col("e.seed_video_id") == F.col("seed.video_id"), "inner")
    return e.select(
        F.col("e.recommendation_date").alias("recommendation_date"),
        F.col("e.seed_video_id").alias("seed_video_id"),
        F.col("seed.published_at").alias("seed_published_at"),
        F.col("seed.channel_id").alias("seed_channel_id"),
        F.col("seed.category_title").alias("category_seed"),
        F.col("e.recommended_video_id").alias("recommended_video_id"),
        F.col("rec.published_at").alias("recommended_published_at"),
        F.col("rec.channel_id").alias("recommended_channel_id"),
        F.col("rec.category_title").alias("category_recommended"),
        F.col("e.rank").alias("rank"),
    )


def recommendation_edges(related: DataFrame, videos: DataFrame, categories: DataFrame, start, end) -> DataFrame:
    """Daily ranked edges with both videos' metadata; fails on a duplicate (day, seed, rank)."""
    return enforce_unique_key(unchecked_edges(related, videos, categories, start, end), EDGE_KEY, "recommendation_edges")


def _edges_job(spark: SparkSession, root: str, params: DatasetParams) -> DataFrame:
    return recommendation_edges(
        read_source(spark, root, "related_videos"),
        read_source(spark, root, "videos"),
        read_source(spark, root, "categories"),
        params.start,
        params.end,
    )


def recommendation_edges_job(spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20") -> DataFrame:
    """Edges over the source tables in ``root``."""
    return _edges_job(spark, root, DatasetParams(start=start, end=end))


def video_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned video dimension over the whole videos table."""
    return video_catalog(read_source(spark, root, "videos"), read_source(spark, root, "categories"))


# ---------------------------------------------------------------- reports


def duplicate_edge_keys_job(spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20") -> DataFrame:
    """Keys that would make the edge key check fail, with their joined row counts."""
    e = unchecked_edges(
        read_source(spark, root, "related_videos"),
        read_source(spark, root, "videos"),
        read_source(spark, root, "categories"),
        start,
        end,
    )
    return find_duplicate_keys(e, EDGE_KEY, "row_count").select(*EDGE_KEY, "row_count")


def duplicate_video_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Video ids with more than one metadata row, and how many distinct rows they have.

    Rows are compared as a whole, NULL equal to NULL: the snippet struct is
    serialised with every field (nulls included) and counted distinct.
    """
    videos = read_source(spark, root, "videos").where(F.col("id").isNotNull())
    row_key = F.to_json(F.struct(F.col("snippet").isNull().alias("n"), F.col("snippet")), {"ignoreNullFields": "false"})
    return (
        videos.groupBy(F.col("id").alias("video_id"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(row_key).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def missing_video_metadata_job(spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20") -> DataFrame:
    """Ids the crawl mentions (seed or recommended) that the metadata table lacks."""
    related = scan_date_range(read_source(spark, root, "related_videos"), "creation_date", start, end)
    mentions = related.select(
        "creation_date",
        F.explode(F.array_distinct(F.array(F.col("relatedToVideoId"), F.col("id.videoId")))).alias("video_id"),
    ).where(F.col("video_id").isNotNull())
    known = read_source(spark, root, "videos").select(F.col("id").alias("video_id"))
    return (
        mentions.join(known, "video_id", "left_anti")
        .groupBy("video_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("creation_date").alias("first_seen"),
            F.max("creation_date").alias("last_seen"),
        )
    )


def dropped_edges_report_job(spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20") -> DataFrame:
    """Per day, raw crawl rows and why those that are not edges were dropped.

    Each row is classed once: seed unknown, else recommended unknown (or
    NULL), else no category row for one side, else kept. Video facts are
    reduced to one row per id first, so no crawl row is multiplied.
    """
    videos = read_source(spark, root, "videos")
    categories = read_source(spark, root, "categories")
    cats = categories.select(F.col("id").alias("category_key")).distinct().withColumn("has_category", F.lit(True))
    facts = (
        videos.where(F.col("id").isNotNull())
        .select(F.col("id").alias("vid"), F.coalesce(F.col("snippet.categoryId"), F.lit(NO_CATEGORY_ID)).alias("category_key"))
        .join(cats, "category_key", "left")
        .groupBy("vid")
        .agg(F.max(F.coalesce(F.col("has_category"), F.lit(False))).alias("in_catalog"))
    )
    related = scan_date_range(read_source(spark, root, "related_videos"), "creation_date", start, end).select(
        "creation_date", F.col("relatedToVideoId").alias("seed"), F.col("id.videoId").alias("rec")
    )
    seed_f = facts.select(F.col("vid").alias("seed"), F.col("in_catalog").alias("seed_cat"), F.lit(True).alias("seed_known"))
    rec_f = facts.select(F.col("vid").alias("rec"), F.col("in_catalog").alias("rec_cat"), F.lit(True).alias("rec_known"))
    x = related.join(seed_f, "seed", "left").join(rec_f, "rec", "left")
    seed_known = F.coalesce(F.col("seed_known"), F.lit(False))
    rec_known = F.coalesce(F.col("rec_known"), F.lit(False))
    both_cat = F.coalesce(F.col("seed_cat"), F.lit(False)) & F.coalesce(F.col("rec_cat"), F.lit(False))
    cls = (
        F.when(~seed_known, F.lit("missing_seed"))
        .when(~rec_known, F.lit("missing_recommended"))
        .when(~both_cat, F.lit("no_category"))
        .otherwise(F.lit("kept"))
    )
    x = x.withColumn("cls", cls)

    def n(name):
        return F.sum(F.when(F.col("cls") == name, 1).otherwise(0)).cast("long")

    return x.groupBy(F.col("creation_date").alias("recommendation_date")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        n("kept").alias("kept_rows"),
        n("missing_seed").alias("missing_seed_rows"),
        n("missing_recommended").alias("missing_recommended_rows"),
        n("no_category").alias("no_category_rows"),
    )


def rank_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Shape of each (day, seed) list: size, highest rank, missing and repeated ranks.

    Rows are counted per rank first, so distinct ranks are just rows then and
    the crawl isn't multiplied for several distinct counts.
    """
    related = read_source(spark, root, "related_videos").where(F.col("relatedToVideoId").isNotNull())
    ranks = related.groupBy("creation_date", F.col("relatedToVideoId").alias("seed_video_id"), "rank").agg(F.count(F.lit(1)).alias("n"))
    g = ranks.groupBy("creation_date", "seed_video_id").agg(
        F.sum("n").alias("row_count"),
        F.max("rank").alias("max_rank"),
        F.coalesce(F.sum(F.when(F.col("rank").isNotNull(), F.col("n") - 1)), F.lit(0)).cast("long").alias("repeated_ranks"),
        F.count(F.when(F.col("rank") >= 1, F.lit(1))).alias("positive_ranks"),
    )
    return g.select(
        "creation_date",
        "seed_video_id",
        "row_count",
        "max_rank",
        F.when(F.col("max_rank") >= 1, F.col("max_rank").cast("long") - F.col("positive_ranks"))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("missing_ranks"),
        "repeated_ranks",
    )


def category_flow_job(spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20") -> DataFrame:
    """Daily edge counts by (seed category, recommended category), NULL its own group."""
    e = _edges_job(spark, root, DatasetParams(start=start, end=end))
    return e.groupBy("recommendation_date", "category_seed", "category_recommended").agg(
        F.count(F.lit(1)).alias("edge_count")
    )


def channel_recommendation_graph_job(spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20") -> DataFrame:
    """Daily weighted channel-to-channel graph: edges, distinct seeds and best rank per channel pair."""
    e = _edges_job(spark, root, DatasetParams(start=start, end=end))
    return (
        e.where(F.col("seed_channel_id").isNotNull() & F.col("recommended_channel_id").isNotNull())
        .groupBy("recommendation_date", "seed_channel_id", "recommended_channel_id")
        .agg(
            F.count(F.lit(1)).alias("edge_count"),
            F.count_distinct("seed_video_id").alias("seed_videos"),
            F.min("rank").alias("best_rank"),
        )
    )


def self_channel_rate_job(spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20") -> DataFrame:
    """Per day, the share of edges whose recommended video is on the seed's channel."""
    e = _edges_job(spark, root, DatasetParams(start=start, end=end))
    g = (
        e.where(F.col("seed_channel_id").isNotNull() & F.col("recommended_channel_id").isNotNull())
        .groupBy("recommendation_date")
        .agg(
            F.count(F.lit(1)).alias("edges"),
            F.sum(F.when(F.col("seed_channel_id") == F.col("recommended_channel_id"), 1).otherwise(0))
            .cast("long")
            .alias("same_channel_edges"),
        )
    )
    return g.withColumn("same_channel_share", F.col("same_channel_edges") / F.col("edges"))


def video_seed_counts(edges: DataFrame) -> DataFrame:
    """Per (day, recommended video): distinct seeds and best rank."""
    return edges.groupBy("recommendation_date", "recommended_video_id").agg(
        F.count_distinct("seed_video_id").alias("seed_count"),
        F.min("rank").alias("best_rank"),
    )


def most_recommended_videos_job(
    spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20", k: int = 20
) -> DataFrame:
    """Per day, the k videos recommended from the most distinct seeds."""
    e = _edges_job(spark, root, DatasetParams(start=start, end=end))
    counts = video_seed_counts(e)
    top = top_k_per_group(
        counts,
        ["recommendation_date"],
        [F.col("seed_count").desc(), F.col("recommended_video_id").asc()],
        k,
        salt_on=["recommended_video_id"],
    )
    return top.select(
        "recommendation_date", F.col("position").cast("int"), "recommended_video_id", "seed_count", "best_rank"
    )


def approx_most_recommended_videos_job(
    spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20", k: int = 20, lg_config_k: int = 16
) -> DataFrame:
    """Per day, the k videos with the most distinct seeds, by estimated seed counts.

    Distinct seeds per (day, video) are estimated with HLL sketches that are
    merged map-side, so no (day, video, seed) triple is shuffled; each
    group's state is bounded by the sketch size however popular the video.
    Small sets are kept as exact coupon lists by the sketch and large ones
    have a relative standard error of about 0.4% at lg_config_k = 16;
    estimates are deterministic. The top k per day are then picked in two
    phases.
    """
    e = _edges_job(spark, root, DatasetParams(start=start, end=end))
    est = e.groupBy("recommendation_date", "recommended_video_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("seed_video_id", lg_config_k)).cast("double").alias("seed_count_estimate")
    )
    top = top_k_per_group(
        est,
        ["recommendation_date"],
        [F.col("seed_count_estimate").desc(), F.col("recommended_video_id").asc()],
        k,
        salt_on=["recommended_video_id"],
    )
    return top.select(
        "recommendation_date", F.col("position").cast("int"), "recommended_video_id", "seed_count_estimate"
    )
