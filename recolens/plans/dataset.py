"""The recommendation dataset: edges enriched with audience, leaning and statistics.

One row per (day, seed video, rank) edge with 31 columns: the ten edge
columns, the seed channel's, recommended channel's and their common audience
in the day's trailing window, both channels' leaning that day, and both
channels' eight daily counter fields on that exact day. Enrichment never
adds or removes an edge; a missing fact is NULL, never 0.

Plan shape. Leaning, statistics and audience size are facts of a (day,
channel) and are merged into one keyed table by a single grouped union. Those
of the recommended channel, with the common audience, are attached to the
pairs of channels that the edges connect. Pairs and edges then meet by day and
seed channel, where the seed channel's facts are, too. So the wide edge rows
cross the network once, and those of one related list stay side by side, which
keeps them small when compressed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolens.params import DatasetParams
from recolens.plans.audience import edge_audience
from recolens.plans.edges import EDGE_COLUMNS, EDGE_KEY, recommendation_edges
from recolens.plans.leaning import channel_label_daily, channel_leaning
from recolens.plans.shares import user_channel_shares
from recolens.plans.stats import STAT_FIELDS, channel_daily_stats
from recolens.session import cut_lineage
from recolens.sources.tables import read_sources

AUDIENCE_COLUMNS = ["seed_user_count", "recommended_user_count", "common_user_count"]
LEANING_COLUMNS = ["seed_political_leaning", "recommended_political_leaning"]
METRIC_COLUMNS = [f"{side}_{f}" for f in STAT_FIELDS for side in ("seed", "recommended")]
DATASET_COLUMNS = [*EDGE_COLUMNS, *AUDIENCE_COLUMNS, *LEANING_COLUMNS, *METRIC_COLUMNS]


def channel_day_facts(
    labels: DataFrame | None, stats: DataFrame | None, sizes: DataFrame | None = None
) -> DataFrame:
    """One row per (day, channel) with its label, eight counter fields and audience size.

    All inputs are unique on (day, channel) (labels and sizes by
    construction, stats by their key check), so a grouped union with
    ``max`` picks each value; one table then serves both sides of an edge.
    """
    fields = [("political_leaning", "string")] + [(f, "long") for f in STAT_FIELDS] + [("user_count", "long")]

    def part(df: DataFrame, day: str, ch: str, present: list[str]) -> DataFrame:
        return df.select(
            F.col(day).alias("day"),
            F.col(ch).alias("ch"),
            *[(F.col(f).cast(t) if f in present else F.lit(None).cast(t)).alias(f) for f, t in fields],
        )

    parts = []
    if labels is not None:
        parts.append(part(labels, "related_date", "channel_id", ["political_leaning"]))
    if stats is not None:
        parts.append(part(stats, "creation_date", "channel_id", STAT_FIELDS))
    if sizes is not None:
        parts.append(part(sizes, "day", "ch", ["user_count"]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.where(F.col("ch").isNotNull()).groupBy("day", "ch").agg(*[F.max(f).alias(f) for f, _ in fields])


def enrich_edges(
    edges: DataFrame,
    params: DatasetParams,
    shares: DataFrame | None = None,
    labels: DataFrame | None = None,
    stats: DataFrame | None = None,
    audience: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Edges with the requested enrichments.

    Labels and counters alone are joined straight to the edges, once per
    side, so the edges are read once. With audiences, which depend on both
    channels, the edges are read several times and should be stored.
    ``audience`` may hold the result of ``edge_audience`` (for example staged
    tables); otherwise it is computed from ``shares``.
    """
    values = (["political_leaning"] if labels is not None else []) + (STAT_FIELDS if stats is not None else [])
    if shares is None and audience is None:
        facts = channel_day_facts(labels, stats, None)
        for side in ("seed", "recommended"):
            f = facts.select(F.col("day").alias("__day"), F.col("ch").alias("__ch"), *[F.col(c).alias(f"{side}_{c}") for c in values])
            on = (F.col("recommendation_date") == F.col("__day")) & (F.col(f"{side}_channel_id") == F.col("__ch"))
            edges = edges.join(f, on, "left").drop("__day", "__ch")
        return edges
    pairs, sizes = audience or edge_audience(edges, shares, params)
    values = [*values, "user_count"]
    facts = channel_day_facts(labels, stats, sizes).select("day", "ch", F.struct(*values).alias("facts"))
    pairs = pairs.join(facts.withColumnRenamed("ch", "c2"), ["day", "c2"], "left")
    return with_pair_facts(edges, pairs, facts, values)


def with_pair_facts(edges: DataFrame, pairs: DataFrame, facts: DataFrame, values: list[str]) -> DataFrame:
    """Edges with the facts of both channels and their common audience.

    ``pairs`` (day, c1, c2, common, facts) has the recommended channel's facts
    for edges between different channels, ``facts`` (day, ch, facts) those of
    every channel. A channel recommending itself has its own audience as common
    audience. Each pair is put before its edges, which take over what it holds;
    a join by both channels would scatter the entries of a related list.
    """
    day, c1, c2 = "recommendation_date", "seed_channel_id", "recommended_channel_id"
    found = pairs.select(F.col("day").alias(day), F.col("c1").alias(c1), F.col("c2").alias(c2), F.struct("common", "facts").alias("__pair"))
    rows = edges.withColumn("__edge", F.lit(True)).unionByName(found, allowMissingColumns=True).repartition(day, c1)
    before = Window.partitionBy(day, c1, c2).orderBy(F.col("__edge").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__pair", F.first("__pair", ignorenulls=True).over(before)).where("__edge")
    rows = rows.join(facts.select(F.col("day").alias(day), F.col("ch").alias(c1), F.col("facts").alias("__seed")), [day, c1], "left")
    itself = F.col(c1) == F.col(c2)
    recommended = F.when(itself, F.col("__seed")).otherwise(F.col("__pair.facts"))
    common = F.when(itself, F.col("__seed.user_count")).otherwise(F.col("__pair.common"))
    return rows.select(
        *edges.columns,
        *[F.col("__seed")[c].alias(f"seed_{c}") for c in values],
        *[recommended[c].alias(f"recommended_{c}") for c in values],
        common.alias("common_user_count"),
    )


def load_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_sources(spark, root)


def dataset_parts(src: dict[str, DataFrame], params: DatasetParams):
    """The four inputs of the dataset: edges, shares, labels and statistics."""
    edges = recommendation_edges(src["related_videos"], src["videos"], src["categories"], params.start, params.end)
    shares = user_channel_shares(
        src["user_urls"], src["resolved_urls"], src["videos"], params.share_first, params.share_last, params.host, params.param
    )
    labels = channel_label_daily(channel_leaning(src["channel_relations"], params.anchor, params.start, params.end))
    stats = channel_daily_stats(src["channel_snapshots"], params.start, params.end)
    return edges, shares, labels, stats


def recommendation_dataset(src: dict[str, DataFrame], params: DatasetParams) -> DataFrame:
    """The 31-column dataset from the seven source DataFrames.

    The edges are read several times (for their pairs of channels and for
    the result), so they are stored once in the shared work folder: the
    largest source table is scanned, joined and key-checked one time, and a
    lost executor re-reads the stored edges instead of redoing those joins.
    """
    edges, shares, labels, stats = dataset_parts(src, params)
    return assemble(cut_lineage(edges, "recommendation-edges"), shares, labels, stats, params)


def assemble(edges: DataFrame, shares: DataFrame, labels: DataFrame, stats: DataFrame, params: DatasetParams) -> DataFrame:
    """Enrich edges with all three kinds of facts and order the 31 columns."""
    out = enrich_edges(edges, params, shares=shares, labels=labels, stats=stats)
    return out.select(*[F.col(c) for c in DATASET_COLUMNS])


def _p(**kw) -> DatasetParams:
    return DatasetParams(**kw)


def recommendation_dataset_job(
    spark: SparkSession,
    root: str,
    start="2019-10-20",
    end="2020-02-20",
    window_days: int = 60,
    offset_days: int = 0,
    host: str = "www.video.example",
    param: str = "v",
    anchor: str = "UCo0Z_DPFbTZAbuMzMXgduhE",
) -> DataFrame:
    params = _p(start=start, end=end, window_days=window_days, offset_days=offset_days, host=host, param=param, anchor=anchor)
    return recommendation_dataset(load_inputs(spark, root), params)


def recommendation_dataset_shifted_job(spark: SparkSession, root: str, offset_days: int = 1, **kw) -> DataFrame:
    """The dataset with a non-zero offset between recommendation day and window label.

    Windows are labelled day+offset but looked up by the recommendation day
    itself, so an edge gets audience counts only when its day lies in
    [start+offset, end+offset]; then they are the counts of the window
    ending on that day. Leanings and statistics never shift.
    """
    return recommendation_dataset_job(spark, root, offset_days=offset_days, **kw)


def recommendation_audience_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    """The three audience lookups per edge."""
    params = _p(**kw)
    src = load_inputs(spark, root)
    edges, shares, _, _ = dataset_parts(src, params)
    # Read several times, for the pairs of channels and for the result.
    edges = cut_lineage(edges.select(*EDGE_KEY, "seed_channel_id", "recommended_channel_id"), "recommendation-edges")
    out = enrich_edges(edges, params, shares=shares)
    return out.select(*EDGE_KEY, *AUDIENCE_COLUMNS)


def recommendation_leaning_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Both channels' resolved label per edge, looked up by day."""
    params = _p(**kw)
    src = load_inputs(spark, root)
    edges, _, labels, _ = dataset_parts(src, params)
    out = enrich_edges(edges, params, labels=labels)
    return out.select(*EDGE_KEY, *LEANING_COLUMNS)


def recommendation_metrics_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Both channels' eight counter fields per edge, on the exact day."""
    params = _p(**kw)
    src = load_inputs(spark, root)
    edges, _, _, stats = dataset_parts(src, params)
    out = enrich_edges(edges, params, stats=stats)
    return out.select(*EDGE_KEY, *METRIC_COLUMNS)


def enrichment_coverage(dataset: DataFrame) -> DataFrame:
    """Per day, edges and how many received each kind of enrichment."""

    def nn(c):
        return F.count(F.col(c)).alias

    return dataset.groupBy("recommendation_date").agg(
        F.count(F.lit(1)).alias("edge_rows"),
        nn("seed_user_count")("seed_users"),
        nn("recommended_user_count")("recommended_users"),
        nn("common_user_count")("common_users"),
        nn("seed_political_leaning")("seed_leaning"),
        nn("recommended_political_leaning")("recommended_leaning"),
        nn("seed_view_count")("seed_stats"),
        nn("recommended_view_count")("recommended_stats"),
    )


def enrichment_coverage_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    return enrichment_coverage(recommendation_dataset_job(spark, root, **kw))


def leaning_flow_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Daily edge counts by (seed leaning, recommended leaning), NULL its own group.

    Only the leanings matter here, so only the labels are attached; the
    audience and statistics lookups of the full dataset are not computed.
    """
    params = _p(**kw)
    edges, _, labels, _ = dataset_parts(load_inputs(spark, root), params)
    ds = enrich_edges(edges, params, labels=labels)
    return ds.groupBy("recommendation_date", "seed_political_leaning", "recommended_political_leaning").agg(
        F.count(F.lit(1)).alias("edge_count")
    )


def recommendation_leaning_by_rank_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Per day and rank, edge counts by (seed leaning, recommended leaning).

    Shows whether the top positions of the related lists cross leanings
    more or less often than lower ones. NULL leanings are their own group.
    """
    params = _p(**kw)
    edges, _, labels, _ = dataset_parts(load_inputs(spark, root), params)
    ds = enrich_edges(edges, params, labels=labels)
    return ds.groupBy("recommendation_date", "rank", "seed_political_leaning", "recommended_political_leaning").agg(
        F.count(F.lit(1)).alias("edge_count")
    )


def cross_leaning_rate_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Per day, how many recommendations join two labelled channels and how many cross leanings.

    The dataset's headline series in one table: among edges whose seed and
    recommended channels both carry a label that day, the number whose
    labels differ, split by direction, and their share. Days without such
    an edge have no row. Only the labels are attached to the edges.
    """
    params = _p(**kw)
    edges, _, labels, _ = dataset_parts(load_inputs(spark, root), params)
    ds = enrich_edges(edges, params, labels=labels)
    seed, rec = F.col("seed_political_leaning"), F.col("recommended_political_leaning")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    g = (
        ds.where(seed.isNotNull() & rec.isNotNull())
        .groupBy("recommendation_date")
        .agg(
            F.count(F.lit(1)).alias("labelled_edges"),
            n(seed != rec).alias("cross_edges"),
            n((seed == F.lit("LEFT")) & (rec == F.lit("RIGHT"))).alias("left_to_right_edges"),
            n((seed == F.lit("RIGHT")) & (rec == F.lit("LEFT"))).alias("right_to_left_edges"),
        )
    )
    return g.withColumn("cross_share", F.col("cross_edges") / F.col("labelled_edges"))
