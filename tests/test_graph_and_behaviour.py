"""Graph and behaviour jobs against direct calculations on small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from recolens.plans import behaviour

DAY = dt.date(2024, 1, 1)


def links(seed: int, n: int = 12) -> np.ndarray:
    """A made-up weight matrix with channels that lead nowhere and one that only leads to itself."""
    weights = np.random.default_rng(seed).integers(0, 4, (n, n)) * (np.random.default_rng(seed + 1).random((n, n)) < 0.4)
    weights[[2, 5]] = 0
    weights[3] = 0
    weights[3, 3] = 2
    weights[:, 5] += 1
    weights[[2, 5], 5] = 0
    return weights


def edges_of(spark, weights):
    rows = [(f"c{a}", f"c{b}") for a, b in zip(*np.nonzero(weights)) for _ in range(weights[a, b])]
    return spark.createDataFrame(rows + [(None, "c1"), ("c1", None)], "seed_channel_id string, recommended_channel_id string")


@pytest.mark.parametrize("block", [2_000, 10])
def test_users_who_post_together(spark, block):
    rng = np.random.default_rng(3)
    start = dt.datetime(2024, 1, 1)
    posts = [(f"u{int(u)}", f"v{int(v)}", start + dt.timedelta(seconds=int(s))) for u, v, s in zip(rng.integers(0, 40, 400), rng.integers(0, 5, 400), rng.integers(0, 20_000, 400))]
    posts += [("x", "far", start), ("y", "far", start + dt.timedelta(minutes=10)), ("z", "far", start + dt.timedelta(minutes=10, microseconds=1))]
    posts += [(f"crowd{i}", "hot", start + dt.timedelta(seconds=i)) for i in range(200)]
    want = set()
    for (a, v, s), (b, w, t) in combinations(posts, 2):
        if v == w and a != b and abs(s - t) <= dt.timedelta(minutes=10):
            want.add((min(a, b), max(a, b), v))
    got = behaviour.posted_together(spark.createDataFrame(posts + posts[:50], "user_id string, video_id string, created_at timestamp"), 10, block)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_related_list_churn(spark):
    rng = np.random.default_rng(5)
    rows = [(DAY + dt.timedelta(days=int(d)), f"s{int(s)}", (f"v{int(v)}",), 1) for d, s, v in zip(rng.integers(0, 9, 300), rng.integers(0, 6, 300), rng.integers(0, 12, 300))]
    rows += rows[:40] + [(DAY, None, ("v1",), 1), (DAY, "s1", None, 1), (DAY + dt.timedelta(days=20), "s1", (None,), 1)]
    lists = defaultdict(set)
    for day, seed, video, _ in rows:
        if seed and video and video[0]:
            lists[seed, day].add(video[0])
    want = set()
    for (seed, day), new in lists.items():
        if earlier := [d for s, d in lists if s == seed and d < day]:
            old = lists[seed, max(earlier)]
            want.add((day, seed, max(earlier), len(new & old), len(new - old), len(old - new)))
    related = spark.createDataFrame(rows, "creation_date date, relatedToVideoId string, id struct<videoId: string>, rank int")
    assert {tuple(r) for r in behaviour.related_list_churn(related).collect()} == want


def test_lagged_correlation_equals_a_dense_calculation(spark):
    rng = np.random.default_rng(6)
    x, y = {}, {}
    for channel in ("a", "b", ""):
        x[channel], y[channel] = (rng.integers(0, 5, 40) * (rng.random(40) < 0.4) for _ in range(2))
    x["flat"], y["flat"] = np.full(40, 3), rng.integers(0, 5, 40)
    rows = lambda series: [(c, DAY + dt.timedelta(days=i), int(n)) for c, values in series.items() for i, n in enumerate(values) if n]
    frame = lambda series: spark.createDataFrame(rows(series), "channel_id string, day date, n bigint")
    got = behaviour.lagged_correlation(frame(x), frame(y), DAY + dt.timedelta(days=5), DAY + dt.timedelta(days=34), range(-5, 6))
    want = {(c, lag): np.corrcoef(x[c][5:35], y[c][5 - lag : 35 - lag])[0, 1] for c in ("a", "b", "") for lag in range(-5, 6)}
    assert {(r.channel_id, r.lag_days): r.correlation for r in got.collect()} == pytest.approx(want, abs=1e-12)


def test_logistic_regression_reaches_the_minimum(spark):
    rng = np.random.default_rng(7)
    x = np.column_stack([np.ones(500), rng.integers(1, 40, 500), rng.integers(0, 2, 500)])
    y = (rng.random(500) < 1 / (1 + np.exp(-(x @ [0.5, -0.08, 1.0])))).astype(int)
    rows = [(*map(int, a), int(b), 1 + i % 3) for i, (a, b) in enumerate(zip(x, y))]
    frame = spark.createDataFrame(rows, "intercept int, rank int, seed_right int, y int, n int")
    found = behaviour.logistic_regression(frame, ["intercept", "rank", "seed_right"])
    n = np.array([r[-1] for r in rows])
    gradient = x.T @ (n * (1 / (1 + np.exp(-(x @ found))) - y)) + found
    assert np.abs(gradient).max() < 1e-6
    assert behaviour.logistic_regression(frame.withColumn("y", 1 - frame.y), ["intercept", "rank", "seed_right"]) == pytest.approx(-found, abs=1e-8)
    assert not behaviour.logistic_regression(frame.where("false"), ["intercept"]).any()
