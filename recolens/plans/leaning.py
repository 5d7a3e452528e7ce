"""Political leaning of channels, from a daily classification against anchors.

Each classification row says how a channel relates to an anchor channel on a
day: IDENTITY, KINSHIP, OPPOSITION or NEUTRAL. Against the main anchor,
IDENTITY and KINSHIP read as 'RIGHT' and OPPOSITION as 'LEFT'; NEUTRAL and
any other spelling carry no label. Only exact upper-case values count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolens.functions.cleaning import map_labels
from recolens.sources.tables import read_source, scan_date_range

# Relationship values that carry a label, and the label each one gives.
RELATIONSHIP_LABELS = {"IDENTITY": "RIGHT", "KINSHIP": "RIGHT", "OPPOSITION": "LEFT"}
# When one (day, channel) has rows with both labels, the dataset settles on
# the smaller label, which is this one.
CONFLICT_LABEL = "LEFT"


def channel_leaning(relations: DataFrame, anchor: str, start, end) -> DataFrame:
    """The raw, unkeyed label list (related_date, channel_id, political_leaning).

    One row per classification row in range against ``anchor`` with a
    labelled relationship; repeats are kept and a day may carry both labels.
    """
    rows = scan_date_range(relations, "related_date", start, end).where(
        (F.col("graph_channel_id") == F.lit(anchor)) & F.col("relationship").isin(list(RELATIONSHIP_LABELS))
    )
    return rows.select(
        "related_date",
        F.col("related_channel_id").alias("channel_id"),
        map_labels("relationship", {k: v for k, v in RELATIONSHIP_LABELS.items() if v != "LEFT"}, "LEFT").alias(
            "political_leaning"
        ),
    )


def channel_label_daily(leaning: DataFrame) -> DataFrame:
    """One label per (day, channel): 'LEFT' if any row says so, else 'RIGHT'.

    ``min`` over the labels gives exactly that ('LEFT' < 'RIGHT'), as a
    grouped aggregate combined map-side. label_rows counts rows, repeats
    included. NULL channels have no key and are left out.
    """
    return (
        leaning.where(F.col("channel_id").isNotNull())
        .groupBy("related_date", "channel_id")
        .agg(F.min("political_leaning").alias("political_leaning"), F.count(F.lit(1)).alias("label_rows"))
    )


def _relations(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "channel_relations")


def channel_leaning_job(
    spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20", anchor: str = "UCo0Z_DPFbTZAbuMzMXgduhE"
) -> DataFrame:
    return channel_leaning(_relations(spark, root), anchor, start, end)


def channel_label_daily_job(
    spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20", anchor: str = "UCo0Z_DPFbTZAbuMzMXgduhE"
) -> DataFrame:
    return channel_label_daily(channel_leaning_job(spark, root, start, end, anchor))


def conflicting_channel_labels_job(
    spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20", anchor: str = "UCo0Z_DPFbTZAbuMzMXgduhE"
) -> DataFrame:
    """(day, channel) keys whose rows carry both labels, with row counts per label."""
    leaning = channel_leaning_job(spark, root, start, end, anchor).where(F.col("channel_id").isNotNull())
    g = leaning.groupBy("related_date", "channel_id").agg(
        F.sum(F.when(F.col("political_leaning") == "LEFT", 1).otherwise(0)).cast("long").alias("left_rows"),
        F.sum(F.when(F.col("political_leaning") == "RIGHT", 1).otherwise(0)).cast("long").alias("right_rows"),
    )
    return g.where((F.col("left_rows") > 0) & (F.col("right_rows") > 0))


def channel_leaning_by_anchor_job(spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20") -> DataFrame:
    """Labels against every anchor at once, one per (day, anchor, channel)."""
    rows = scan_date_range(_relations(spark, root), "related_date", start, end).where(
        F.col("related_channel_id").isNotNull() & F.col("relationship").isin(list(RELATIONSHIP_LABELS))
    )
    labelled = rows.select(
        "related_date",
        F.col("graph_channel_id").alias("anchor_id"),
        F.col("related_channel_id").alias("channel_id"),
        map_labels("relationship", {"IDENTITY": "RIGHT", "KINSHIP": "RIGHT"}, "LEFT").alias("political_leaning"),
    )
    return labelled.groupBy("related_date", "anchor_id", "channel_id").agg(
        F.min("political_leaning").alias("political_leaning")
    )


def leaning_changes_job(
    spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20", anchor: str = "UCo0Z_DPFbTZAbuMzMXgduhE"
) -> DataFrame:
    """Days on which a channel's resolved label differs from its previous labelled day.

    A window per channel over its labelled days: at most one row per day,
    so each channel's group is bounded by the number of days.
    """
    daily = channel_label_daily_job(spark, root, start, end, anchor)
    w = Window.partitionBy("channel_id").orderBy("related_date")
    x = daily.select(
        "related_date",
        "channel_id",
        F.lag("related_date").over(w).alias("previous_date"),
        F.lag("political_leaning").over(w).alias("previous_leaning"),
        "political_leaning",
    )
    return x.where(F.col("previous_leaning").isNotNull() & (F.col("previous_leaning") != F.col("political_leaning")))


def relationship_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per (day, anchor, raw relationship value): rows and distinct classified channels."""
    return _relations(spark, root).groupBy(
        "related_date", F.col("graph_channel_id").alias("anchor_id"), "relationship"
    ).agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("related_channel_id").alias("channel_count"))
