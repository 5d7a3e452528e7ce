"""The hand-worked case, end to end, and its variants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recolens.plans.audience import channel_co_audience
from recolens.plans.dataset import DATASET_COLUMNS, enrich_edges, recommendation_dataset
from recolens.plans.edges import recommendation_edges
from recolens.plans.leaning import channel_leaning
from recolens.plans.shares import user_channel_shares
from recolens.plans.stats import STATS_COLUMNS, channel_daily_stats
from tests import golden as g


def _shares(src, p):
    return user_channel_shares(
        src["user_urls"], src["resolved_urls"], src["videos"], p.share_first, p.share_last, p.host, p.param
    )


def test_shares(spark):
    src = g.sources(spark)
    rows = {tuple(r) for r in _shares(src, g.PARAMS).collect()}
    assert rows == g.EXPECTED_SHARES


def test_co_audience(spark):
    src = g.sources(spark)
    rows = {tuple(r) for r in channel_co_audience(_shares(src, g.PARAMS), g.PARAMS).collect()}
    assert rows == g.EXPECTED_CO_AUDIENCE


def test_leaning_keeps_repeats_and_conflicts(spark):
    src = g.sources(spark)
    rows = sorted(tuple(r) for r in channel_leaning(src["channel_relations"], "A", g.PARAMS.start, g.PARAMS.end).collect())
    assert rows == sorted(g.EXPECTED_LEANING)


def test_daily_stats(spark):
    src = g.sources(spark)
    df = channel_daily_stats(src["channel_snapshots"], g.PARAMS.start, g.PARAMS.end)
    assert df.columns == STATS_COLUMNS
    assert {tuple(r) for r in df.collect()} == g.EXPECTED_STATS


def test_dataset(spark):
    src = g.sources(spark)
    ds = recommendation_dataset(src, g.PARAMS)
    assert ds.columns == DATASET_COLUMNS
    rows = {tuple(r) for r in ds.select(*g.DATASET_CHECKED).collect()}
    assert rows == g.EXPECTED_DATASET
    full = ds.where(F.col("recommendation_date") == "2024-01-04").where(F.col("seed_video_id") == "v2")
    r = full.where(F.col("rank") == 1).first()
    assert (r.recommended_cumulative_subscriber_count, r.seed_comment_count, r.recommended_video_count) == (4, 2, 0)


def test_duplicate_video_fails_edges_not_shares(spark):
    videos = g.VIDEOS + [("v2", "2023-12-02", "B", None)]
    src = g.sources(spark, videos=videos)
    edges = recommendation_edges(src["related_videos"], src["videos"], src["categories"], g.PARAMS.start, g.PARAMS.end)
    with pytest.raises(Exception, match="duplicate key in recommendation_edges"):
        edges.collect()
    assert {tuple(r) for r in _shares(src, g.PARAMS).collect()} == g.EXPECTED_SHARES


def test_duplicate_snapshot_fails_stats(spark):
    snaps = g.SNAPSHOTS + [(g.D(2024, 1, 4), "C", 41, 4, 4, 4)]
    src = g.sources(spark, snapshots=snaps)
    with pytest.raises(Exception, match="duplicate key in channel_daily_stats"):
        channel_daily_stats(src["channel_snapshots"], g.PARAMS.start, g.PARAMS.end).collect()
    with pytest.raises(Exception, match="duplicate key"):
        recommendation_dataset(src, g.PARAMS).collect()


def test_without_null_category_edges_of_v2_go(spark):
    src = g.sources(spark, categories=[c for c in g.CATEGORIES if c[0] != "NULL"])
    edges = recommendation_edges(src["related_videos"], src["videos"], src["categories"], g.PARAMS.start, g.PARAMS.end)
    assert [(r.seed_video_id, r.recommended_video_id) for r in edges.collect()] == [("v1", "v3")]


def test_offset_shifts_labels_not_lookups(spark):
    p = g.PARAMS.with_(offset_days=1)
    src = g.sources(spark)
    co = channel_co_audience(_shares(src, p), p)
    assert {r[0] for r in co.select("creation_date").distinct().collect()} == {g.D(2024, 1, 4), g.D(2024, 1, 5)}
    shifted = {(r[0], r[1], r[2]): tuple(r[3:]) for r in recommendation_dataset(src, p).select(
        "recommendation_date", "seed_video_id", "rank", "seed_user_count", "recommended_user_count", "common_user_count",
        "seed_political_leaning", "seed_view_count").collect()}
    base = {(r[0], r[1], r[2]): tuple(r[3:]) for r in recommendation_dataset(src, g.PARAMS).select(
        "recommendation_date", "seed_video_id", "rank", "seed_user_count", "recommended_user_count", "common_user_count",
        "seed_political_leaning", "seed_view_count").collect()}
    assert shifted.keys() == base.keys()
    for k, v in shifted.items():
        if k[0] == g.D(2024, 1, 3):
            assert v[:3] == (None, None, None)
        else:
            assert v == base[k]
        assert v[3:] == base[k][3:]


def test_facts_of_unknown_own_and_repeated_channels(spark):
    """Repeated edges stay, a channel's own audience is common to itself, and an unknown channel hides no facts of the other."""
    d = g.D(2024, 1, 3)
    ends = [("A", "B"), ("A", "B"), ("A", "A"), (None, "B"), (None, "B"), ("A", None), (None, None), ("B", "C")]
    edges = spark.createDataFrame([(d, i, *x) for i, x in enumerate(ends)], "recommendation_date date, n int, seed_channel_id string, recommended_channel_id string")
    pairs = spark.createDataFrame([(d, "A", "B", 2), (d, None, "B", None), (d, None, "B", None), (d, "B", "C", None)], "day date, c1 string, c2 string, common bigint")
    sizes = spark.createDataFrame([(d, "A", 5), (d, "B", 3)], "day date, ch string, user_count bigint")
    rows = enrich_edges(edges, g.PARAMS, audience=(pairs, sizes)).drop("recommendation_date", "seed_channel_id", "recommended_channel_id")
    assert sorted(tuple(r) for r in rows.collect()) == [
        (0, 5, 3, 2), (1, 5, 3, 2), (2, 5, 5, 5), (3, None, 3, None), (4, None, 3, None), (5, 5, None, None), (6, None, None, None), (7, 3, None, None),
    ]
