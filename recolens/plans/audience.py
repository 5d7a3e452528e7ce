"""Audience of channels among microblog users, over trailing windows of days.

For a label day L and window length T, a channel's audience is the set of
users with a share of it on a day in [L-(T-1), L]; two channels' common
audience is the users with a share of each in that window (possibly on
different days). Window labels run from start+offset to end+offset.

All label days are computed in one plan from the users' active intervals
(see ``recolens.operators.cooccurrence``); no per-day loop is needed.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolens.operators.cooccurrence import (
    active_intervals,
    distinct_count_segments,
    mirror_pairs,
    ordered_pair_segments,
    pair_count_segments,
    pair_counts_on_days,
    segments_to_days,
)
from recolens.params import DatasetParams, as_date
from recolens.plans.edges import recommendation_edges_job
from recolens.plans.leaning import channel_leaning_job
from recolens.plans.shares import shares_for, user_channel_shares
from recolens.sources.tables import read_source
from recolens.session import cut_lineage

CO_AUDIENCE_COLUMNS = ["creation_date", "channel_1", "channel_2", "common_users_count"]


def share_intervals(shares: DataFrame, label_first, label_last, window_days: int) -> DataFrame:
    """(user_id, channel_id, lo, hi): label days on which a user counts for a channel."""
    return active_intervals(shares, "user_id", "channel_id", "creation_date", label_first, label_last, window_days)


def audience_segments(intervals: DataFrame) -> DataFrame:
    """(channel_id, lo, hi, user_count) step function of each channel's audience size."""
    return distinct_count_segments(intervals, "channel_id", "user_count")


def co_audience_segments(intervals: DataFrame) -> DataFrame:
    """(item_1, item_2, lo, hi, common_users_count) for channel pairs item_1 < item_2."""
    return pair_count_segments(intervals, "user_id", "channel_id", count_col="common_users_count")


def ordered_co_audience_segments(shares: DataFrame, params: DatasetParams) -> DataFrame:
    """(item_1, item_2, lo, hi, common_users_count) of every ordered channel pair, equal channels included."""
    iv = cut_lineage(share_intervals(shares, params.label_first, params.label_last, params.window_days), "share-intervals")
    diag = audience_segments(iv).withColumnRenamed("user_count", "common_users_count")
    off = co_audience_segments(iv)
    return ordered_pair_segments(diag, off, "channel_id", "common_users_count")


def channel_co_audience(shares: DataFrame, params: DatasetParams) -> DataFrame:
    """Common users of every ordered channel pair (equal channels included) per label day."""
    days = segments_to_days(ordered_co_audience_segments(shares, params), ["item_1", "item_2"], "creation_date")
    return days.select(
        "creation_date",
        F.col("item_1").alias("channel_1"),
        F.col("item_2").alias("channel_2"),
        F.col("common_users_count").cast("long"),
    )


def channel_audience_size(shares: DataFrame, params: DatasetParams) -> DataFrame:
    """Distinct users per channel and label day."""
    iv = share_intervals(shares, params.label_first, params.label_last, params.window_days)
    days = segments_to_days(audience_segments(iv), ["channel_id"], "creation_date")
    return days.select("creation_date", "channel_id", F.col("user_count").cast("long"))


def _params(start, end, window_days, offset_days, host, param) -> DatasetParams:
    return DatasetParams(start=start, end=end, window_days=window_days, offset_days=offset_days, host=host, param=param)


def channel_co_audience_job(
    spark: SparkSession,
    root: str,
    start="2019-10-20",
    end="2020-02-20",
    window_days: int = 60,
    offset_days: int = 0,
    host: str = "www.video.example",
    param: str = "v",
) -> DataFrame:
    p = _params(start, end, window_days, offset_days, host, param)
    return channel_co_audience(shares_for(spark, root, p), p)


def channel_audience_size_job(
    spark: SparkSession,
    root: str,
    start="2019-10-20",
    end="2020-02-20",
    window_days: int = 60,
    offset_days: int = 0,
    host: str = "www.video.example",
    param: str = "v",
) -> DataFrame:
    p = _params(start, end, window_days, offset_days, host, param)
    return channel_audience_size(shares_for(spark, root, p), p)


def channel_pair_audience(shares: DataFrame, first, last, as_of=None) -> DataFrame:
    """Common users of every ordered channel pair over one fixed range of share days.

    One window of length last-first+1 labelled ``last``; every row is
    stamped with ``as_of`` (default ``last``).
    """
    first, last = as_date(first), as_date(last)
    if first > last:
        raise ValueError("first is after last")
    stamp = as_date(as_of) if as_of is not None else last
    t = (last - first).days + 1
    iv = cut_lineage(share_intervals(shares, last, last, t), "share-intervals")
    diag = audience_segments(iv).withColumnRenamed("user_count", "common_users_count")
    ordered = ordered_pair_segments(diag, co_audience_segments(iv), "channel_id", "common_users_count")
    return ordered.select(
        F.lit(stamp).alias("creation_date"),
        F.col("item_1").alias("channel_1"),
        F.col("item_2").alias("channel_2"),
        F.col("common_users_count").cast("long"),
    )


def channel_pair_audience_job(
    spark: SparkSession,
    root: str,
    first="2019-12-23",
    last="2020-02-20",
    as_of=None,
    host: str = "www.video.example",
    param: str = "v",
) -> DataFrame:
    first, last = as_date(first), as_date(last)
    p = DatasetParams(start=last, end=last, window_days=(last - first).days + 1, host=host, param=param)
    return channel_pair_audience(shares_for(spark, root, p), first, last, as_of)


def edge_audience(edges: DataFrame, shares: DataFrame, params: DatasetParams) -> tuple[DataFrame, DataFrame]:
    """The audience facts that edges need: ``(pairs, sizes)``.

    ``pairs`` has a row (day, c1 = seed channel, c2 = recommended channel,
    common) for the edges between two different channels, with the common users
    in the day's window, NULL if there are none. Only pairs that edges connect
    are computed; where c1 is unknown, rows may repeat. ``sizes`` (day, ch,
    user_count) has every channel's audience, from the per-channel step function,
    which needs no self-join. Days are recommendation days; windows exist only
    for [start+offset, end+offset]. ``edges`` is read several times.
    """
    iv = cut_lineage(share_intervals(shares, params.label_first, params.label_last, params.window_days), "share-intervals")
    sizes = segments_to_days(audience_segments(iv), ["channel_id"], "day").withColumnRenamed("channel_id", "ch")
    asked = edges.select(
        F.col("recommendation_date").alias("day"), F.col("seed_channel_id").alias("item_1"), F.col("recommended_channel_id").alias("item_2")
    ).where(F.col("item_2").isNotNull() & ~F.col("item_1").eqNullSafe(F.col("item_2")))
    common = pair_counts_on_days(iv, "user_id", "channel_id", asked)
    return common.select("day", F.col("item_1").alias("c1"), F.col("item_2").alias("c2"), "common"), sizes


def recommended_pair_audience(edges: DataFrame, shares: DataFrame, params: DatasetParams) -> DataFrame:
    """Co-audience rows only for the channels that edges connect (pairs and both diagonals).

    The rows are the common audience of each distinct (day, seed channel,
    recommended channel) of two different channels, plus the audience size
    of every (day, channel) those edges mention as the diagonal row
    (channel, channel). Both parts are already unique on their keys and
    cannot share a key, so they are simply put together; days where a count
    is undefined have no row.
    """
    known = edges.where(F.col("seed_channel_id").isNotNull() & F.col("recommended_channel_id").isNotNull())
    known = cut_lineage(known.select("recommendation_date", "seed_channel_id", "recommended_channel_id"), "edge-channels")
    pairs, sizes = edge_audience(known, shares, params)
    ends = [known.select(F.col("recommendation_date").alias("day"), F.col(c).alias("ch")) for c in ("seed_channel_id", "recommended_channel_id")]
    sizes = sizes.join(ends[0].union(ends[1]).distinct(), ["day", "ch"], "left_semi")
    pairs = pairs.where("common is not null").select("day", "c1", "c2", "common")
    return pairs.union(sizes.select("day", "ch", "ch", "user_count")).toDF(*CO_AUDIENCE_COLUMNS)


def daily_sizes(segments: DataFrame, first: dt.date) -> DataFrame:
    """(channel_id, sizes): each channel's audience on every day from ``first`` to its last segment, 0 between segments."""
    listed = segments.groupBy("channel_id").agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "user_count"))).alias("segments"))

    def filled(segment, i):
        gap = F.datediff(segment["lo"], F.coalesce(F.get("segments", i - 1)["hi"], F.date_sub(F.lit(first), 1))) - 1
        days = F.datediff(segment["hi"], segment["lo"]) + 1
        return F.concat(F.array_repeat(F.lit(0).cast("bigint"), gap), F.array_repeat(segment["user_count"].cast("bigint"), days))

    return listed.select("channel_id", F.flatten(F.transform("segments", filled)).alias("sizes"))


def audience_overlap_jaccard(shares: DataFrame, params: DatasetParams) -> DataFrame:
    """Jaccard overlap of the two audiences for every co-shared pair channel_1 < channel_2."""
    iv = cut_lineage(share_intervals(shares, params.label_first, params.label_last, params.window_days), "share-intervals")
    sizes = cut_lineage(daily_sizes(audience_segments(iv), params.label_first), "daily-sizes")
    x = co_audience_segments(iv)
    for side in ("1", "2"):
        # Only the sizes of the segment's own days go on to the next join.
        days = F.slice("sizes", F.datediff("lo", F.lit(params.label_first)) + 1, F.datediff("hi", "lo") + 1)
        x = x.join(sizes.withColumnRenamed("channel_id", f"item_{side}"), f"item_{side}").withColumn(f"users_{side}", days).drop("sizes")
    day = F.explode(F.arrays_zip(F.sequence("lo", "hi").alias("creation_date"), "users_1", "users_2")).alias("day")
    x = x.select("item_1", "item_2", "common_users_count", day).select("item_1", "item_2", "common_users_count", "day.*")
    return x.select(
        "creation_date",
        F.col("item_1").alias("channel_1"),
        F.col("item_2").alias("channel_2"),
        F.col("common_users_count").cast("long").alias("common_users"),
        F.col("users_1").cast("long"),
        F.col("users_2").cast("long"),
        (F.col("common_users_count") / (F.col("users_1") + F.col("users_2") - F.col("common_users_count"))).alias("jaccard"),
    )


def audience_overlap_jaccard_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    p = _params(**{**dict(start="2019-10-20", end="2020-02-20", window_days=60, offset_days=0, host="www.video.example", param="v"), **kw})
    return audience_overlap_jaccard(shares_for(spark, root, p), p)


def best_partners(segments: pd.DataFrame, k: int) -> pd.DataFrame:
    """One channel's ``k`` best partners on every day, from the segments it shares with its partners (days as numbers)."""
    ranked = segments.sort_values(["common_users_count", "item_2"], ascending=[False, True], ignore_index=True)
    lo, hi = ranked["lo"].to_numpy(), ranked["hi"].to_numpy()
    best = {day: np.flatnonzero((lo <= day) & (day <= hi))[:k] for day in range(lo.min(), hi.max() + 1)}
    out = ranked.iloc[np.concatenate(list(best.values()))]
    ranks = np.concatenate([np.arange(1, len(rows) + 1) for rows in best.values()])
    return out.assign(day=np.repeat(list(best), [len(rows) for rows in best.values()]), partner_rank=ranks)


def top_co_audience_partners(shares: DataFrame, params: DatasetParams, k: int = 10) -> DataFrame:
    """Per (day, channel), its k partners with the most common users (ties by partner id).

    The segments of each channel meet in one group, which holds a few rows per
    partner; only the best partners are listed by day.
    """
    iv = cut_lineage(share_intervals(shares, params.label_first, params.label_last, params.window_days), "share-intervals")
    segments = mirror_pairs(co_audience_segments(iv), "common_users_count")
    segments = segments.withColumns({"lo": F.unix_date("lo"), "hi": F.unix_date("hi")})
    top = segments.groupBy("item_1").applyInPandas(
        lambda group: best_partners(group, k)[["day", "item_1", "partner_rank", "item_2", "common_users_count"]],
        "day int, item_1 string, partner_rank int, item_2 string, common_users_count bigint",
    )
    return top.select(
        F.date_from_unix_date("day").alias("creation_date"),
        F.col("item_1").alias("channel_id"),
        "partner_rank",
        F.col("item_2").alias("partner_channel_id"),
        "common_users_count",
    )


def top_co_audience_partners_job(spark: SparkSession, root: str, k: int = 10, **kw) -> DataFrame:
    p = _params(**{**dict(start="2019-10-20", end="2020-02-20", window_days=60, offset_days=0, host="www.video.example", param="v"), **kw})
    return top_co_audience_partners(shares_for(spark, root, p), p, k)


def recommended_pair_audience_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    p = _params(**{**dict(start="2019-10-20", end="2020-02-20", window_days=60, offset_days=0, host="www.video.example", param="v"), **kw})
    edges = recommendation_edges_job(spark, root, p.start, p.end)
    return recommended_pair_audience(edges, shares_for(spark, root, p), p)


# ---------------------------------------------------------------- approximate


def approx_channel_audience(shares: DataFrame, params: DatasetParams, lg_config_k: int = 16, block_days: int = 8) -> DataFrame:
    """Estimated distinct users per (label day, channel) from mergeable theta sketches.

    One sketch per (channel, share day) is built map-side. The days of a block
    are merged once, for all windows that hold the whole block; windows that
    hold a part of it take its single days. So a 60-day window merges about
    20 sketches instead of 60. Memory and shuffle per key are bounded
    by the sketch size, not by the audience, which matters for long windows
    and full-history audiences. A theta sketch keeps the smallest hashes, so
    its estimate does not depend on the order of the rows. With lg_config_k =
    16 the relative standard error is about 0.4%, and audiences below 65,536
    are counted exactly.
    """
    t = params.window_days
    daily = (
        shares.where(F.col("user_id").isNotNull())
        .where(F.col("creation_date").between(F.lit(params.share_first), F.lit(params.share_last)))
        .groupBy("channel_id", "creation_date")
        .agg(F.theta_sketch_agg("user_id", lg_config_k).alias("sketch"))
    )
    first_day = F.date_from_unix_date((F.floor(F.unix_date("creation_date") / block_days) * block_days).cast("int"))
    daily = cut_lineage(daily.withColumn("block", first_day), "daily-sketches")
    blocks = daily.groupBy("channel_id", "block").agg(F.theta_union_agg("sketch", lg_config_k).alias("sketch"))
    # A whole block lies in the windows labelled with its last day up to its first day + t - 1.
    whole_from, whole_to = F.date_add("block", block_days - 1), F.date_add("block", t - 1)
    last = F.date_add("creation_date", t - 1)

    def in_windows(sketches: DataFrame, lo: Column, hi: Column) -> DataFrame:
        lo, hi = F.greatest(lo, F.lit(params.label_first)), F.least(hi, F.lit(params.label_last))
        return sketches.select("channel_id", F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("label_day"), "sketch")

    # Blocks longer than the window lie in none; a day met twice changes no union.
    spread = in_windows(blocks, whole_from, whole_to)
    spread = spread.union(in_windows(daily, F.col("creation_date"), F.least(F.date_sub(whole_from, 1), last)))
    spread = spread.union(in_windows(daily, F.greatest(F.col("creation_date"), F.date_add(whole_to, 1)), last))
    return (
        spread.groupBy("label_day", "channel_id")
        .agg(F.theta_sketch_estimate(F.theta_union_agg("sketch", lg_config_k)).cast("double").alias("user_count_estimate"))
        .select(F.col("label_day").alias("creation_date"), "channel_id", "user_count_estimate")
    )


def approx_channel_audience_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    p = _params(**{**dict(start="2019-10-20", end="2020-02-20", window_days=60, offset_days=0, host="www.video.example", param="v"), **kw})
    return approx_channel_audience(shares_for(spark, root, p), p)


def channel_audience_history(shares: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct users who shared each channel from its first share day up to each day.

    One row per (day, channel) with shares that day: the audience over the
    channel's whole share history so far, with no trailing window, for
    growth studies. One HLL sketch per (channel, day) is built map-side;
    a running union per channel, ordered by day, turns them into
    cumulative estimates. A channel's window holds one sketch per share
    day, so its size is bounded by the number of days however popular the
    channel. The estimates are deterministic, exact for small audiences
    (sparse mode) and within about 0.4% relative standard error at
    lg_config_k = 16. NULL users are not counted.
    """
    daily = (
        shares.where(F.col("user_id").isNotNull())
        .groupBy("channel_id", "creation_date")
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    )
    w = Window.partitionBy("channel_id").orderBy("creation_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "creation_date",
        "channel_id",
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True).over(w)).cast("double").alias("user_count_estimate"),
    )


def channel_audience_history_job(
    spark: SparkSession, root: str, host: str = "www.video.example", param: str = "v", lg_config_k: int = 16
) -> DataFrame:
    """Cumulative audience estimates over the whole share table."""
    shares = user_channel_shares(
        read_source(spark, root, "user_urls"),
        read_source(spark, root, "resolved_urls"),
        read_source(spark, root, "videos"),
        None,
        None,
        host,
        param,
    )
    return channel_audience_history(shares, lg_config_k)


def approx_co_audience(shares: DataFrame, params: DatasetParams, sample_percent: int = 100) -> DataFrame:
    """Common users per ordered channel pair and label day, from all users or a sample of them.

    By default every user counts. For an estimate at a fraction of the cost,
    ask for a sample and accept that rare pairs may be missed.

    Users are sampled by a hash of their id (the same users in every window
    and for every channel, so intersections are preserved), the exact
    co-audience is computed on the sample, and counts are scaled by the
    inverse sampling rate. The quadratic pair work shrinks with the rate.
    Pairs whose sampled count is zero are absent.
    """
    if not 0 < sample_percent <= 100:
        raise ValueError("sample_percent must be in (0, 100]")
    sampled = shares.where(F.pmod(F.xxhash64("user_id"), F.lit(100)) < F.lit(sample_percent))
    exact = channel_co_audience(sampled, params)
    return exact.select(
        "creation_date",
        "channel_1",
        "channel_2",
        (F.col("common_users_count") * F.lit(100.0 / sample_percent)).alias("common_users_estimate"),
    )


def approx_co_audience_job(spark: SparkSession, root: str, sample_percent: int = 100, **kw) -> DataFrame:
    p = _params(**{**dict(start="2019-10-20", end="2020-02-20", window_days=60, offset_days=0, host="www.video.example", param="v"), **kw})
    return approx_co_audience(shares_for(spark, root, p), p, sample_percent)



def channel_leaning_inferred(
    shares: DataFrame, labels: DataFrame, first, last, holdout_percent: int = 20
) -> DataFrame:
    """Leaning predicted from co-audience with labelled channels (weighted vote).

    Each labelled channel gets one label over the period: the label of the
    majority of its labelled days, 'LEFT' on a tie (the dataset's conflict
    rule). A hash of the channel id holds out ``holdout_percent`` of the
    labelled channels; the rest are the training labels. Every channel that
    is unlabelled or held out is scored by its common users with the
    training channels over the whole share period [first, last]:
    right_weight and left_weight sum those common users per label. As one
    label may have far more channels, each weight is compared with its sum
    over all scored channels; the prediction is the label with the larger
    share ('LEFT' on a tie). Weights are summed over users, each of whom
    counts its training channels once, so no channel pairs are formed. Held-out rows carry their known label, so
    the held-out accuracy of the rule can be read off the output.
    """
    per_channel = labels.groupBy("channel_id").agg(
        F.sum(F.when(F.col("political_leaning") == "RIGHT", 1).otherwise(0)).alias("r"),
        F.sum(F.when(F.col("political_leaning") == "LEFT", 1).otherwise(0)).alias("l"),
    )
    known = per_channel.select(
        "channel_id",
        F.when(F.col("r") > F.col("l"), F.lit("RIGHT")).otherwise(F.lit("LEFT")).alias("known_leaning"),
        (F.pmod(F.xxhash64("channel_id"), F.lit(100)) < F.lit(holdout_percent)).alias("held_out"),
    )
    train = known.where(~F.col("held_out")).select(
        "channel_id", F.col("known_leaning").alias("neighbour_leaning")
    )
    members = shares.where(F.col("user_id").isNotNull() & F.col("creation_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    members = members.select("user_id", "channel_id").distinct()
    right = F.sum(F.when(F.col("neighbour_leaning") == "RIGHT", 1).otherwise(0))
    by_user = members.join(train, "channel_id").groupBy("user_id").agg(right.alias("r"), (F.count("*") - right).alias("l"))
    votes = members.join(by_user, "user_id", "left").groupBy("channel_id").agg(
        F.coalesce(F.sum("r"), F.lit(0)).alias("right_weight"), F.coalesce(F.sum("l"), F.lit(0)).alias("left_weight")
    )
    scored = votes.join(known, "channel_id", "left").where(
        F.col("known_leaning").isNull() | F.col("held_out")
    )
    totals = scored.agg(F.greatest(F.sum("right_weight"), F.lit(1)).alias("all_right"), F.greatest(F.sum("left_weight"), F.lit(1)).alias("all_left"))
    scored = scored.join(F.broadcast(totals))  # one row
    right_share, left_share = F.col("right_weight") / F.col("all_right"), F.col("left_weight") / F.col("all_left")
    predicted = F.when(right_share > left_share, F.lit("RIGHT")).otherwise(F.lit("LEFT"))
    return scored.select(
        "channel_id",
        predicted.alias("predicted_leaning"),
        "right_weight",
        "left_weight",
        F.coalesce(F.try_divide(F.greatest(right_share, left_share), right_share + left_share), F.lit(0.5)).alias("confidence"),
        F.col("known_leaning"),
        F.when(F.col("known_leaning").isNull(), F.lit("unlabelled")).otherwise(F.lit("held_out")).alias("role"),
    )


def channel_leaning_inferred_job(
    spark: SparkSession,
    root: str,
    start="2019-10-20",
    end="2020-02-20",
    window_days: int = 60,
    host: str = "www.video.example",
    param: str = "v",
    anchor: str = "UCo0Z_DPFbTZAbuMzMXgduhE",
) -> DataFrame:
    p = DatasetParams(start=start, end=end, window_days=window_days, host=host, param=param, anchor=anchor)
    labels = channel_leaning_job(spark, root, start, end, anchor).where(F.col("channel_id").isNotNull())
    return channel_leaning_inferred(shares_for(spark, root, p), labels, p.share_first, p.share_last)
