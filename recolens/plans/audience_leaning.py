"""How politically mixed each channel's audience is.

A user of a channel is placed by the other channels they shared in the same
trailing window. Building all pairs of one user's channels would answer that,
but takes the square of a heavy user's shares. Instead each user gets two
running counts, of their channels with either label; for a labelled channel
itself the counts are one too high, which matters only where the count is 1
and is put right there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolens.operators.cooccurrence import segments_to_days
from recolens.params import DatasetParams
from recolens.plans.audience import share_intervals
from recolens.plans.leaning import channel_label_daily_job
from recolens.plans.shares import shares_for
from recolens.session import cut_lineage

KINDS = ["right_only_users", "left_only_users", "both_sides_users"]


def label_spans(labels: DataFrame) -> DataFrame:
    """(channel_id, right, left, lo, hi): unbroken runs of days on which a channel has one label."""
    order = Window.partitionBy("channel_id", "political_leaning").orderBy("related_date")
    runs = labels.withColumn("run", F.date_sub("related_date", F.row_number().over(order)))
    spans = runs.groupBy("channel_id", "political_leaning", "run").agg(F.min("related_date").alias("lo"), F.max("related_date").alias("hi"))
    on = lambda side: (F.col("political_leaning") == side).cast("bigint").alias(side.lower())
    return spans.select("channel_id", on("RIGHT"), on("LEFT"), "lo", "hi")


def changes(intervals: DataFrame, key: str, counts: list[str]) -> DataFrame:
    """(key, day, counts): what intervals add to the counts on their first day, and take away after their last."""
    turn = lambda day, sign: F.struct(day.alias("day"), *[(sign * F.col(c)).alias(c) for c in counts])
    return intervals.select(key, F.explode(F.array(turn(F.col("lo"), 1), turn(F.date_add("hi", 1), -1))).alias("at")).select(key, "at.*")


def running_counts(events: DataFrame, key: str, counts: list[str]) -> DataFrame:
    """(key, lo, hi, counts): stretches of days with the same counts, without those where all are 0."""
    daily = events.groupBy(key, "day").agg(*[F.sum(c).alias(c) for c in counts])
    order = Window.partitionBy(key).orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = daily.select(
        key, F.col("day").alias("lo"), F.date_sub(F.lead("day").over(order), 1).alias("hi"), *[F.sum(c).over(so_far).alias(c) for c in counts]
    )
    return stretches.where(" or ".join(f"{c} <> 0" for c in counts))


def overlaps(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Rows of two interval tables that share ``key`` and at least one day, with the days they share."""
    a, b = a.withColumnsRenamed({"lo": "lo_a", "hi": "hi_a"}), b.withColumnsRenamed({"lo": "lo_b", "hi": "hi_b"})
    met = a.join(b, key).where("lo_a <= hi_b and lo_b <= hi_a")
    return met.withColumns({"lo": F.greatest("lo_a", "lo_b"), "hi": F.least("hi_a", "hi_b")}).drop("lo_a", "hi_a", "lo_b", "hi_b")


def kinds(right: Column, left: Column) -> list[Column]:
    """1 for the kind of user who shared so many channels of each side, 0 for the other kinds."""
    return [c.cast("bigint") for c in ((right > 0) & (left == 0), (left > 0) & (right == 0), (right > 0) & (left > 0))]


def channel_audience_leaning(shares: DataFrame, labels: DataFrame, params: DatasetParams) -> DataFrame:
    """Each channel's users per label day, split by the sides of the other channels they shared in the window.

    ``labels`` has one political_leaning per (related_date, channel_id). Users
    who shared no other labelled channel are the unlabelled ones.
    """
    intervals = cut_lineage(share_intervals(shares, params.label_first, params.label_last, params.window_days), "share-intervals")
    sided = cut_lineage(overlaps(intervals, label_spans(labels), "channel_id"), "labelled-intervals")
    users = cut_lineage(running_counts(changes(sided, "user_id", ["right", "left"]), "user_id", ["right", "left"]), "user-sides")
    right, left = F.col("right"), F.col("left")

    size = intervals.select("channel_id", "lo", "hi", F.lit(1).cast("bigint").alias("user_count"), *[F.lit(0).cast("bigint").alias(k) for k in KINDS])
    none = F.lit(0).cast("bigint").alias("user_count")
    split = overlaps(intervals, users, "user_id").select("channel_id", "lo", "hi", none, *[c.alias(k) for c, k in zip(kinds(right, left), KINDS)])
    # The channel itself is one of its users' labelled channels, but doesn't count.
    own = sided.withColumnsRenamed({"right": "own_right", "left": "own_left"})
    own = overlaps(own, users, "user_id").where("(own_right = 1 and right = 1) or (own_left = 1 and left = 1)")
    others = kinds(right - F.col("own_right"), left - F.col("own_left"))
    mended = own.select("channel_id", "lo", "hi", none, *[(b - a).alias(k) for a, b, k in zip(kinds(right, left), others, KINDS)])

    counts = ["user_count", *KINDS]
    stretches = running_counts(changes(size.union(split).union(mended), "channel_id", counts), "channel_id", counts)
    days = segments_to_days(stretches, ["channel_id"], "creation_date")
    rest = F.col("user_count") - sum((F.col(k) for k in KINDS[1:]), F.col(KINDS[0]))
    return days.select("creation_date", "channel_id", *counts, rest.alias("unlabelled_users"))


def channel_audience_leaning_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Whether a channel's users also share channels of the right, the left, both or neither, per day."""
    params = DatasetParams(**kw)
    labels = channel_label_daily_job(spark, root, params.start, params.end, params.anchor)
    return channel_audience_leaning(shares_for(spark, root, params), labels, params)
