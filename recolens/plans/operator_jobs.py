"""Jobs that run one building block of the dataset over the whole source tables.

Each job shows one step of the recommendation dataset on its own, on the
real tables, so the step can be checked and timed in isolation: a date-range
scan, a nested projection, the cleaning rules, the role and sentinel joins,
URL parsing, the label mapping, a key check, a schema conform and the
previous-snapshot lookup. The pipelines in the other modules compose the
same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recolens.functions.cleaning import blank_group_to_null, fill_missing, map_labels, sentinel_to_null
from recolens.functions.urls import url_host, url_param
from recolens.operators.counters import lag_or_self
from recolens.operators.joins import join_null_sentinel, join_roles
from recolens.operators.keys import find_duplicate_keys
from recolens.operators.schema import conform_schema
from recolens.params import DatasetParams
from recolens.plans.edges import EDGE_KEY, NO_CATEGORY_ID, NO_CATEGORY_TITLE, recommendation_edges
from recolens.plans.leaning import RELATIONSHIP_LABELS, channel_label_daily, channel_leaning
from recolens.sources.tables import read_source, scan_date_range

START, END = "2019-10-20", "2020-02-20"

# Declared columns and types of the video table the metadata is loaded into.
VIDEO_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

# Key of one classification row: day, classified channel, anchor.
RELATION_KEY = ["related_date", "related_channel_id", "graph_channel_id"]


def scan_date_range_job(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Crawl rows with a day between ``start`` and ``end``, both inclusive.

    The range is a plain comparison on the date column, so it reaches the
    Parquet reader as pushed filters.
    """
    rows = scan_date_range(read_source(spark, root, "related_videos"), "creation_date", start, end)
    return rows.select(
        "creation_date",
        F.col("relatedToVideoId").alias("seed_video_id"),
        F.col("id.videoId").alias("recommended_video_id"),
        "rank",
    )


def project_nested_job(spark: SparkSession, root: str) -> DataFrame:
    """Video metadata with the nested snippet fields projected to flat, renamed columns.

    Only the selected struct fields are read from Parquet (nested column
    pruning); the tags array is never loaded.
    """
    return read_source(spark, root, "videos").select(
        F.col("id").alias("video_id"),
        F.col("snippet.publishedAt").alias("published_at"),
        F.col("snippet.channelId").alias("channel_id"),
        F.col("snippet.categoryId").alias("category_id"),
        F.col("snippet.title").alias("title"),
    )


def conform_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Video metadata loaded into the declared video table: publish time typed, '' as NULL."""
    videos = read_source(spark, root, "videos")
    return conform_schema(
        videos,
        VIDEO_TABLE_SCHEMA,
        {
            "video_id": "id",
            "published_at": "snippet.publishedAt",
            "channel_id": "snippet.channelId",
            "category_id": "snippet.categoryId",
            "title": "snippet.title",
        },
    )


def filter_predicates_job(spark: SparkSession, root: str, anchor=DatasetParams.anchor, start=START, end=END) -> DataFrame:
    """Classification rows in range against one anchor with a labelled relationship and a channel.

    A conjunction of an equality, an IN list and IS NOT NULL; all of them
    reach the Parquet reader as pushed filters.
    """
    rows = scan_date_range(read_source(spark, root, "channel_relations"), "related_date", start, end)
    return rows.where(
        (F.col("graph_channel_id") == F.lit(anchor))
        & F.col("relationship").isin(list(RELATIONSHIP_LABELS))
        & F.col("related_channel_id").isNotNull()
    ).select("related_date", "related_channel_id", "relationship")


def map_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Every classification row with the label its relationship maps to.

    IDENTITY and KINSHIP map to 'RIGHT', anything else (other values, other
    spellings, NULL) to 'LEFT': the plain CASE with a default. The dataset
    applies it only after keeping the three labelled relationships.
    """
    rights = {k: v for k, v in RELATIONSHIP_LABELS.items() if v == "RIGHT"}
    rel = read_source(spark, root, "channel_relations")
    return rel.select(
        "related_date",
        "related_channel_id",
        "graph_channel_id",
        "relationship",
        map_labels("relationship", rights, "LEFT").alias("political_leaning"),
    )


def sentinel_to_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Each video's category title, with the 'no category' title turned into NULL."""
    videos = read_source(spark, root, "videos").select(
        F.col("id").alias("video_id"), F.col("snippet.categoryId").alias("category_id")
    )
    cats = read_source(spark, root, "categories")
    joined = join_null_sentinel(videos, F.col("category_id"), cats, "id", NO_CATEGORY_ID)
    return joined.select("video_id", "category_id", sentinel_to_null("title", NO_CATEGORY_TITLE).alias("category_title"))


def blank_group_to_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Videos with publish time and channel both set to NULL where both are blank (NULL or '')."""
    v = read_source(spark, root, "videos").select(
        F.col("id").alias("video_id"),
        F.col("snippet.publishedAt").alias("published_at"),
        F.col("snippet.channelId").alias("channel_id"),
    )
    return blank_group_to_null(v, ["published_at", "channel_id"])


def join_null_sentinel_job(spark: SparkSession, root: str) -> DataFrame:
    """Videos joined to their category row; a NULL category id joins the 'no category' row.

    An unknown category id drops the video. The category table is small,
    so Spark broadcasts it by its measured size (a shuffle join beyond the
    broadcast threshold).
    """
    videos = read_source(spark, root, "videos").select(
        F.col("id").alias("video_id"), F.col("snippet.categoryId").alias("category_id")
    )
    cats = read_source(spark, root, "categories").select(F.col("id").alias("category_key"), "title")
    joined = join_null_sentinel(videos, F.col("category_id"), cats, "category_key", NO_CATEGORY_ID)
    return joined.select("video_id", "category_id", F.col("title").alias("category_title"))


def join_roles_job(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Crawl rows in range joined to the video table twice, as seed and as recommended.

    An inner join per role: a row whose seed or recommended video has no
    metadata row is dropped, and a video with two metadata rows multiplies
    its rows, exactly as the joins say.
    """
    related = scan_date_range(read_source(spark, root, "related_videos"), "creation_date", start, end)
    videos = read_source(spark, root, "videos")
    joined = join_roles(
        related,
        videos,
        {"recommended_": "id.videoId", "seed_": "relatedToVideoId"},
        "id",
        {"channel_id": "snippet.channelId"},
    )
    return joined.select(
        F.col("creation_date").alias("recommendation_date"),
        F.col("relatedToVideoId").alias("seed_video_id"),
        "seed_channel_id",
        F.col("id.videoId").alias("recommended_video_id"),
        "recommended_channel_id",
        "rank",
    )


def resolve_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Posted links joined to their resolutions; unresolved links are dropped.

    A few popular links carry many posts; adaptive execution splits their
    join partitions.
    """
    posts = read_source(spark, root, "user_urls")
    resolved = read_source(spark, root, "resolved_urls")
    return posts.join(resolved, "url", "inner").select(
        "tweet_id", "user_id", "url", "validated_url", "creation_date"
    )


def url_host_job(spark: SparkSession, root: str) -> DataFrame:
    """Host of every resolved link, NULL when the link is not a valid absolute URL."""
    resolved = read_source(spark, root, "resolved_urls")
    return resolved.select("url", "validated_url", url_host("validated_url").alias("host"))


def url_param_job(spark: SparkSession, root: str, param: str = DatasetParams.param) -> DataFrame:
    """First value of the video parameter of every resolved link, percent-decoded once."""
    resolved = read_source(spark, root, "resolved_urls")
    return resolved.select("url", "validated_url", url_param("validated_url", param).alias("video_param"))


def fill_missing_job(spark: SparkSession, root: str, start=START, end=END, anchor=DatasetParams.anchor) -> DataFrame:
    """Edges with a seed-channel leaning column added and filled where it is NULL.

    The column is added typed and empty, then set from the day's label of
    the seed channel (one label per day and channel, so no edge is
    multiplied); edges whose channel has no label that day keep NULL.
    """
    edges = recommendation_edges(
        read_source(spark, root, "related_videos"),
        read_source(spark, root, "videos"),
        read_source(spark, root, "categories"),
        start,
        end,
    ).select(*EDGE_KEY, "seed_channel_id")
    labels = channel_label_daily(channel_leaning(read_source(spark, root, "channel_relations"), anchor, start, end))
    looked_up = edges.join(
        labels.select(
            F.col("related_date").alias("recommendation_date"),
            F.col("channel_id").alias("seed_channel_id"),
            F.col("political_leaning").alias("found_leaning"),
        ),
        ["recommendation_date", "seed_channel_id"],
        "left",
    )
    filled = fill_missing(looked_up, "seed_political_leaning", F.col("found_leaning"), "string")
    return filled.select(*EDGE_KEY, "seed_channel_id", "seed_political_leaning")


def enforce_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Classification keys (day, channel, anchor) that occur in more than one row.

    These are the rows a primary key on the classification table would
    reject; keys with a NULL part never collide.
    """
    rel = read_source(spark, root, "channel_relations")
    return find_duplicate_keys(rel, RELATION_KEY, "row_count").select(*RELATION_KEY, "row_count")


def lag_or_self_job(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's view count beside the channel's previous snapshot's one.

    A channel's first snapshot gets its own value; a previous NULL stays
    NULL. One window per channel ordered by day; two snapshots of one
    channel on one day are taken in view-count order, NULL first, so the
    result does not depend on the order rows are read in.
    """
    snaps = read_source(spark, root, "channel_snapshots").select(
        "creation_date", F.col("id").alias("channel_id"), F.col("statistics.viewcount").alias("view_count")
    )
    return snaps.select(
        "creation_date",
        "channel_id",
        "view_count",
        lag_or_self("view_count", ["channel_id"], ["creation_date", F.col("view_count").asc_nulls_first()]).alias("previous_view_count"),
    )
