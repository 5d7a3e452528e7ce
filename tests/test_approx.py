"""Approximate and inferred jobs, checked against the exact jobs they stand in for."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recolens.params import DatasetParams
from recolens.plans.audience import (
    approx_channel_audience,
    approx_channel_audience_job,
    approx_co_audience_job,
    channel_audience_size,
    channel_audience_size_job,
    channel_co_audience_job,
    channel_leaning_inferred_job,
)
from recolens.plans.edges import approx_most_recommended_videos_job, recommendation_edges_job, video_seed_counts
from recolens.plans.shares import shares_for


def test_approx_audience_keys_and_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {(r[0], r[1]): r[2] for r in channel_audience_size_job(spark, root).collect()}
    est = {(r[0], r[1]): r[2] for r in approx_channel_audience_job(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - n) <= 0.05 * n for k, n in exact.items())
    again = {(r[0], r[1]): r[2] for r in approx_channel_audience_job(spark, root).collect()}
    assert again == est


@pytest.mark.parametrize("window_days, block_days", [(1, 8), (5, 8), (8, 8), (9, 4), (30, 7)])
def test_sketches_merged_in_blocks_cover_each_window(spark, data_dir, window_days, block_days):
    root = os.path.join(data_dir, "sf0.001")
    params = DatasetParams(start="2019-12-01", end="2019-12-20", window_days=window_days)
    shares = shares_for(spark, root, params)
    got = {(r[0], r[1]): r[2] for r in approx_channel_audience(shares, params, block_days=block_days).collect()}
    assert got == {(r[0], r[1]): r[2] for r in channel_audience_size(shares, params).collect()}


def test_approx_heavy_hitters(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    counts = video_seed_counts(recommendation_edges_job(spark, root)).collect()
    by_day = {}
    for r in counts:
        by_day.setdefault(r.recommendation_date, {})[r.recommended_video_id] = r.seed_count
    got = approx_most_recommended_videos_job(spark, root).collect()
    listed = {}
    for r in got:
        listed.setdefault(r.recommendation_date, []).append(r)
    for day, rows in listed.items():
        assert len(rows) <= 20
        exact = by_day[day]
        kth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
        must = {v for v, n in exact.items() if n >= 1.1 * kth}
        assert must <= {r.recommended_video_id for r in rows}
        for r in rows:
            assert abs(r.seed_count_estimate - exact[r.recommended_video_id]) <= 0.05 * exact[r.recommended_video_id]
        order = sorted(rows, key=lambda r: (-r.seed_count_estimate, r.recommended_video_id))
        assert [r.position for r in order] == list(range(1, len(rows) + 1))


def test_approx_co_audience_tracks_exact(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    kw = dict(start="2020-01-01", end="2020-01-10")
    exact = channel_co_audience_job(spark, root, **kw)
    est = approx_co_audience_job(spark, root, sample_percent=50, **kw)
    joined = est.join(exact, ["creation_date", "channel_1", "channel_2"])
    assert joined.count() == est.count()
    big = joined.where(F.col("common_users_count") >= 40)
    ratio = big.agg(F.sum("common_users_estimate") / F.sum("common_users_count")).first()[0]
    assert 0.8 < ratio < 1.25


def test_inferred_leaning_is_deterministic_and_scored(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    a = sorted(channel_leaning_inferred_job(spark, root).collect())
    b = sorted(channel_leaning_inferred_job(spark, root).collect())
    assert a == b and a
    for r in a:
        assert r.predicted_leaning in ("LEFT", "RIGHT")
        assert 0.5 <= r.confidence <= 1.0
        assert (r.role == "held_out") == (r.known_leaning is not None)


def test_audience_history_matches_brute_force(spark):
    import datetime as dt

    from recolens.plans.audience import channel_audience_history

    d = dt.date(2020, 1, 1)
    rows = [
        ("u1", "c1", d),
        ("u1", "c1", d),  # repeated row
        ("u2", "c1", d + dt.timedelta(days=2)),
        ("u1", "c1", d + dt.timedelta(days=5)),
        (None, "c1", d + dt.timedelta(days=6)),  # unknown user: not counted
        ("u3", "c2", d),
    ]
    rows += [(f"h{i}", "c2", d + dt.timedelta(days=i % 7)) for i in range(3000)]  # a busy channel
    shares = spark.createDataFrame(rows, "user_id string, channel_id string, creation_date date")
    got = {(r.creation_date, r.channel_id): r.user_count_estimate for r in channel_audience_history(shares).collect()}
    expected = {}
    for user, ch, day in rows:
        if user is None:
            continue
        users = {u for u, c, x in rows if c == ch and x <= day and u is not None}
        expected[(day, ch)] = len(users)
    assert got.keys() == expected.keys()
    for key, n in expected.items():
        assert abs(got[key] - n) <= max(1.0, 0.02 * n), (key, got[key], n)


def test_audience_history_on_tables(spark, data_dir):
    from recolens.plans.audience import channel_audience_history_job
    from recolens.plans.shares import user_channel_shares
    from recolens.sources.tables import read_source

    root = os.path.join(data_dir, "sf0.01")
    shares = user_channel_shares(
        read_source(spark, root, "user_urls"),
        read_source(spark, root, "resolved_urls"),
        read_source(spark, root, "videos"),
        None,
        None,
    ).where(F.col("user_id").isNotNull())
    by_channel = {}
    for r in shares.collect():
        by_channel.setdefault(r.channel_id, []).append((r.creation_date, r.user_id))
    got = channel_audience_history_job(spark, root).collect()
    assert len(got) == len({(c, d) for c, xs in by_channel.items() for d, _ in xs})
    for r in got:
        exact = len({u for d, u in by_channel[r.channel_id] if d <= r.creation_date})
        assert abs(r.user_count_estimate - exact) <= max(1.0, 0.02 * exact)
