"""How users and the recommender act over time: posting together, changing lists, leads and lags, and crossing sides."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolens.params import DatasetParams, as_date
from recolens.plans.dataset import dataset_parts, enrich_edges, load_inputs
from recolens.plans.edges import recommendation_edges_job
from recolens.plans.shares import link_videos, user_channel_shares
from recolens.session import cut_lineage
from recolens.sources.tables import read_source

# ---------------------------------------------------------------- posting together


def posted_together(posts: DataFrame, minutes: int = 10, rows_per_block: int = 2_000) -> DataFrame:
    """Different (user_1, user_2, video_id), user_1 < user_2, of users who posted a video at most ``minutes`` apart.

    ``posts`` has user_id, video_id and created_at. Time is cut into slots of
    that length: users in one slot are together, and those in two successive
    slots are if the last post of one and the first of the other lie close
    enough. So each user has one row a slot, however often they post. The
    users of a crowded slot are dealt into blocks, each compared by its own task.
    """
    length = minutes * 60_000_000
    at = F.unix_micros("created_at")
    slots = posts.groupBy("video_id", F.floor(at / length).alias("slot"), "user_id").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    slots = cut_lineage(slots, "posting-slots")
    crowd = slots.groupBy("video_id", "slot").agg(F.ceil(F.count("*") / rows_per_block).alias("blocks"))
    one = slots.join(crowd, ["video_id", "slot"]).select("video_id", "slot", F.pmod(F.xxhash64("user_id"), F.col("blocks")).alias("block"), F.col("user_id").alias("one"), "last")
    meets = F.explode(F.array(F.struct(F.col("slot").alias("slot"), F.lit(False).alias("next")), F.struct((F.col("slot") - 1).alias("slot"), F.lit(True).alias("next"))))
    other = slots.select("video_id", meets.alias("meets"), F.col("user_id").alias("other"), "first").select("video_id", "meets.*", "other", "first")
    other = other.join(crowd, ["video_id", "slot"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    met = one.join(other.drop("blocks"), ["video_id", "slot", "block"]).where(
        F.when(F.col("next"), (F.col("one") != F.col("other")) & (F.col("first") - F.col("last") <= length)).otherwise(F.col("one") < F.col("other"))
    )
    return met.select(F.least("one", "other").alias("user_1"), F.greatest("one", "other").alias("user_2"), "video_id").distinct()


def coordinated_sharing_job(
    spark: SparkSession, root: str, minutes: int = 10, least_videos: int = 2, host: str = "www.video.example", param: str = "v"
) -> DataFrame:
    """Pairs of users who posted at least two videos within minutes of each other, with how many each posted at all."""
    known = read_source(spark, root, "videos").select(F.col("id").alias("video_id")).distinct()
    links = link_videos(read_source(spark, root, "resolved_urls"), host, param).join(known, "video_id", "left_semi")
    posts = read_source(spark, root, "user_urls").where("user_id is not null").select("user_id", "url", "created_at")
    posts = cut_lineage(posts.join(links, "url").select("user_id", "video_id", "created_at"), "video-posts")
    videos = cut_lineage(posts.groupBy("user_id").agg(F.count_distinct("video_id").alias("videos")).where(F.col("videos") >= least_videos), "active-users")
    # Whoever posted fewer videos can be in no pair.
    together = posted_together(posts.join(videos.select("user_id"), "user_id", "left_semi"), minutes)
    pairs = together.groupBy("user_1", "user_2").agg(F.count("*").alias("video_count")).where(F.col("video_count") >= least_videos)
    for side in ("user_1", "user_2"):
        pairs = pairs.join(videos.select(F.col("user_id").alias(side), F.col("videos").alias(f"{side}_videos")), side)
    return pairs.select("user_1", "user_2", "video_count", "user_1_videos", "user_2_videos")


# ---------------------------------------------------------------- spreading


def share_bursts(posts: DataFrame, minutes: int = 60) -> DataFrame:
    """Runs of posts of one video in which each comes at most ``minutes`` after the one before.

    ``posts`` has video_id, created_at, tweet_id and user_id. Posts in one slot
    of that length belong together anyway, so only the slots of a video are put
    in order, and their number doesn't grow with the number of posts.
    """
    length = minutes * 60_000_000
    posts = posts.withColumn("slot", F.floor(F.unix_micros("created_at") / length))
    slots = posts.groupBy("video_id", "slot").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    order = Window.partitionBy("video_id").orderBy("slot")
    joins = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) <= length
    slots = slots.withColumn("begins", F.when(F.coalesce(joins, F.lit(False)), None).otherwise(F.col("first")))
    slots = slots.select("video_id", "slot", F.last("begins", ignorenulls=True).over(order).alias("burst_start"))
    first = F.min(F.when(F.col("user_id").isNotNull(), F.struct("created_at", "user_id")))
    return posts.join(slots, ["video_id", "slot"]).groupBy("video_id", "burst_start").agg(
        F.max("created_at").alias("burst_end"), F.count_distinct("tweet_id").alias("post_count"),
        F.count_distinct("user_id").alias("user_count"), first["user_id"].alias("first_user_id"),
    )


# ---------------------------------------------------------------- changing lists


def related_list_churn(related: DataFrame) -> DataFrame:
    """How many videos of each related list its seed's latest earlier list held, added and dropped.

    An entry is kept if it last stood in exactly that earlier list, so the
    lists are compared without being gathered or joined with each other.
    """
    entries = related.select("creation_date", F.col("relatedToVideoId").alias("seed_video_id"), F.col("id.videoId").alias("video_id")).dropna().distinct()
    before = Window.partitionBy("seed_video_id", "video_id").orderBy("creation_date")
    entries = cut_lineage(entries.withColumn("seen", F.lag("creation_date").over(before)), "list-entries")
    by_seed = Window.partitionBy("seed_video_id").orderBy("creation_date")
    lists = entries.groupBy("seed_video_id", "creation_date").agg(F.count("*").alias("size"))
    lists = lists.withColumns({"previous_date": F.lag("creation_date").over(by_seed), "previous_size": F.lag("size").over(by_seed)}).where("previous_date is not null")
    kept = entries.where("seen is not null").groupBy("seed_video_id", "creation_date", F.col("seen").alias("previous_date")).agg(F.count("*").alias("kept"))
    kept_videos = F.coalesce("kept", F.lit(0))
    return lists.join(kept, ["seed_video_id", "creation_date", "previous_date"], "left").select(
        "creation_date", "seed_video_id", "previous_date", kept_videos.alias("kept_videos"),
        (F.col("size") - kept_videos).alias("added_videos"), (F.col("previous_size") - kept_videos).alias("dropped_videos"),
    )


def related_list_churn_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each seed's related list is replaced from one crawl to the next."""
    return related_list_churn(read_source(spark, root, "related_videos"))


# ---------------------------------------------------------------- leads and lags


def lagged_correlation(x: DataFrame, y: DataFrame, start, end, lags: range) -> DataFrame:
    """(channel_id, lag_days, correlation) of x on each day from start to end with y that many days earlier.

    Both have channel_id, day and n, without rows for days on which n is 0;
    such days count, but are never filled in: they add nothing to the sums that
    a correlation is made of. Series that are constant over the days have no row.
    """
    start, end = as_date(start), as_date(end)
    days = (end - start).days + 1
    x = x.where(F.col("day").between(F.lit(start), F.lit(end)))
    moved = y.select("channel_id", F.explode(F.array(*[F.lit(lag) for lag in lags])).alias("lag_days"), "day", F.col("n").alias("y"))
    moved = moved.withColumn("day", F.date_add("day", F.col("lag_days"))).where(F.col("day").between(F.lit(start), F.lit(end)))
    whole = lambda c: F.col(c).cast("decimal(18,0)")  # sums of products stay exact
    total = lambda a, b: F.coalesce(F.sum(whole(a) * whole(b)), F.lit(0)).cast("decimal(19,0)")
    own = x.groupBy("channel_id").agg(F.sum(whole("n")).cast("decimal(18,0)").alias("sx"), total("n", "n").alias("sxx"))
    both = moved.join(x, ["channel_id", "day"], "left").groupBy("channel_id", "lag_days").agg(
        F.sum(whole("y")).cast("decimal(18,0)").alias("sy"), total("y", "y").alias("syy"), total("n", "y").alias("sxy")
    )
    spread = lambda both_sums, a, b: days * F.col(both_sums) - F.col(a) * F.col(b)
    terms = both.join(own, "channel_id").select("channel_id", "lag_days", spread("sxy", "sx", "sy").alias("xy"), spread("sxx", "sx", "sx").alias("xx"), spread("syy", "sy", "sy").alias("yy"))
    value = F.col("xy").cast("double") / (F.sqrt(F.col("xx").cast("double")) * F.sqrt(F.col("yy").cast("double")))
    return terms.where("xx > 0 and yy > 0").select("channel_id", "lag_days", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)).alias("correlation"))


def share_recommendation_lag_job(
    spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20", most_days: int = 14, host: str = "www.video.example", param: str = "v"
) -> DataFrame:
    """Whether a channel's daily sharers run ahead of its daily recommendations (positive lags) or behind them."""
    edges = recommendation_edges_job(spark, root, start, end).where("recommended_channel_id is not null")
    recommendations = edges.groupBy(F.col("recommended_channel_id").alias("channel_id"), F.col("recommendation_date").alias("day")).agg(F.count("*").alias("n"))
    margin = dt.timedelta(days=most_days)
    posts = [read_source(spark, root, name) for name in ("user_urls", "resolved_urls", "videos")]
    shares = user_channel_shares(*posts, as_date(start) - margin, as_date(end) + margin, host, param)
    sharers = shares.where("user_id is not null").groupBy("channel_id", F.col("creation_date").alias("day")).agg(F.count("*").alias("n"))
    return lagged_correlation(cut_lineage(recommendations, "daily-recommendations"), sharers, start, end, range(-most_days, most_days + 1))


# ---------------------------------------------------------------- crossing sides


def logistic_regression(rows: DataFrame, inputs: list[str], penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Coefficients that minimise the summed log loss of ``y`` plus half the penalty times their squares.

    ``rows`` has the inputs, y (0 or 1) and n, how many observations a row
    stands for. In every Newton step Spark sums the gradient and the matrix of
    second derivatives; only these few numbers reach the driver. A step that
    makes the result worse is halved.
    """
    k, coefficients = len(inputs), np.zeros(len(inputs))
    x = [F.col(name).cast("double") for name in inputs]

    def sums(c: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        score = sum((float(c[i]) * x[i] for i in range(1, k)), float(c[0]) * x[0])
        p = F.col("p")
        loss = F.greatest("s", F.lit(0.0)) - F.col("y") * F.col("s") + F.log1p(F.exp(-F.abs("s")))
        scored = rows.withColumn("s", score).withColumn("p", 1 / (1 + F.exp(-F.col("s"))))
        cells = [(i, j) for i in range(k) for j in range(i, k)]
        total = scored.agg(
            F.sum(F.col("n") * loss), *[F.sum(F.col("n") * (p - F.col("y")) * x[i]) for i in range(k)], *[F.sum(F.col("n") * p * (1 - p) * x[i] * x[j]) for i, j in cells]
        ).first()
        values = np.array([v or 0.0 for v in total], float)
        second = np.zeros((k, k))
        for (i, j), v in zip(cells, values[1 + k :]):
            second[i, j] = second[j, i] = v
        return values[0] + penalty / 2 * (c @ c), values[1 : 1 + k] + penalty * c, second + penalty * np.eye(k)

    loss, gradient, second = sums(coefficients)
    for _ in range(steps):
        step = np.linalg.solve(second, gradient)
        if gradient @ step < 1e-18 * max(1.0, loss):  # twice what is left to gain
            break
        while True:
            moved = sums(coefficients - step)
            if moved[0] <= loss * (1 + 1e-12) or np.abs(step).max() < 1e-12:
                break
            step = step / 2
        coefficients, (loss, gradient, second) = coefficients - step, moved
    return coefficients


def crossing_observations(enriched: DataFrame) -> DataFrame:
    """Recommendations between two labelled channels as inputs of the model, equal ones as one row with their number ``n``."""
    common, seed, recommended = (F.col(f"{side}_user_count") for side in ("common", "seed", "recommended"))
    known = enriched.where("rank is not null and seed_channel_id <> recommended_channel_id and seed_political_leaning is not null and recommended_political_leaning is not null")
    return known.groupBy(
        F.lit(1).alias("intercept"), "rank", (F.col("seed_political_leaning") == "RIGHT").cast("int").alias("seed_right"),
        F.coalesce(common / (seed + recommended - common), F.lit(0.0)).alias("audience_overlap"),
        (F.col("seed_political_leaning") != F.col("recommended_political_leaning")).cast("int").alias("y"),
    ).agg(F.count("*").alias("n"))


def cross_leaning_model_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    """How rank, the seed's side and a shared audience go with a recommendation to the other political side."""
    params = DatasetParams(**kw)
    edges, shares, labels, _ = dataset_parts(load_inputs(spark, root), params)
    edges = cut_lineage(edges, "recommendation-edges")
    rows = cut_lineage(crossing_observations(enrich_edges(edges, params, shares=shares, labels=labels)), "observations")
    terms = ["intercept", "rank", "seed_right", "audience_overlap"]
    found = logistic_regression(rows, terms)
    return spark.createDataFrame([(t, float(c)) for t, c in zip(terms, found)], "term string, coefficient double")
