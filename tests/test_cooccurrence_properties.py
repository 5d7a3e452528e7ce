"""Trailing-window audiences against a brute-force count, on generated shares.

Shares are made up for the tests: a handful of users (one of them heavy),
channels and days, with repeats, NULL users and days outside the windows.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recolens.operators.cooccurrence import (
    active_intervals,
    distinct_count_segments,
    pair_count_segments,
    pair_counts_on_days,
    rows_for_blocks,
    wanted_interval_pairs,
    segments_to_days,
)
from recolens.params import DatasetParams
from recolens.plans.audience import channel_audience_size, channel_co_audience, top_co_audience_partners

BASE = dt.date(2024, 1, 1)
SCHEMA = "user_id string, channel_id string, creation_date date"

share = st.tuples(
    st.one_of(st.none(), st.sampled_from(["u1", "u2", "u3", "u4", "heavy"])),
    st.sampled_from(["A", "B", "C", "D", "E", ""]),
    st.integers(min_value=0, max_value=20),
)


def brute_force(rows, params: DatasetParams):
    """Distinct users per (label day, channel pair) by scanning every window."""
    out = {}
    d = params.label_first
    while d <= params.label_last:
        lo = d - dt.timedelta(days=params.window_days - 1)
        seen = defaultdict(set)
        for u, c, day in rows:
            if u is not None and lo <= day <= d:
                seen[u].add(c)
        counts = defaultdict(int)
        for chans in seen.values():
            for a in chans:
                for b in chans:
                    counts[(a, b)] += 1
        for (a, b), n in counts.items():
            out[(d, a, b)] = n
        d += dt.timedelta(days=1)
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _rows(raw):
    return [(u, c, BASE + dt.timedelta(days=k)) for u, c, k in raw]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    raw=st.lists(share, min_size=0, max_size=40),
    window=st.integers(min_value=1, max_value=6),
    offset=st.integers(min_value=-2, max_value=2),
    span=st.integers(min_value=0, max_value=6),
)
def test_co_audience_equals_brute_force(spark, raw, window, offset, span):
    rows = _rows(raw)
    p = DatasetParams(start=BASE + dt.timedelta(days=5), end=BASE + dt.timedelta(days=5 + span), window_days=window, offset_days=offset)
    got = {(r[0], r[1], r[2]): r[3] for r in channel_co_audience(_df(spark, rows), p).collect()}
    assert got == brute_force(rows, p)
    sizes = {(r[0], r[1]): r[2] for r in channel_audience_size(_df(spark, rows), p).collect()}
    assert sizes == {(d, a): n for (d, a, b), n in got.items() if a == b}
    for (d, a, b), n in got.items():
        assert got[(d, b, a)] == n
        assert n <= got[(d, a, a)] and n <= got[(d, b, b)]


def test_repeats_change_nothing_and_pairs_filter(spark):
    rows = _rows([("u1", "A", 1), ("u1", "B", 2), ("u2", "A", 2), ("u2", "C", 3), ("u3", "B", 3), ("u3", "C", 3)])
    p = DatasetParams(start=BASE + dt.timedelta(days=2), end=BASE + dt.timedelta(days=4), window_days=3)
    once = {tuple(r) for r in channel_co_audience(_df(spark, rows), p).collect()}
    twice = {tuple(r) for r in channel_co_audience(_df(spark, rows + rows), p).collect()}
    assert once == twice
    iv = active_intervals(_df(spark, rows), "user_id", "channel_id", "creation_date", p.label_first, p.label_last, 3)
    wanted = spark.createDataFrame([("B", "A")], "item_1 string, item_2 string")
    only = segments_to_days(pair_count_segments(iv, "user_id", "channel_id", pairs=wanted), ["item_1", "item_2"], "d")
    full = segments_to_days(pair_count_segments(iv, "user_id", "channel_id"), ["item_1", "item_2"], "d")
    assert {tuple(r) for r in only.collect()} == {tuple(r) for r in full.where(F.col("item_2") == "B").collect()}


def test_heavy_member_is_split_and_exact(spark):
    """One user shares 300 channels; with tiny blocks their pairs spread over many tasks."""
    heavy = [("heavy", f"c{i:03d}", 1 + i % 4) for i in range(300)]
    light = [(f"u{i}", f"c{i:03d}", 2) for i in range(0, 300, 7)]
    rows = _rows(heavy + light)
    p = DatasetParams(start=BASE + dt.timedelta(days=3), end=BASE + dt.timedelta(days=4), window_days=3)
    df = _df(spark, rows)
    iv = active_intervals(df, "user_id", "channel_id", "creation_date", p.label_first, p.label_last, 3)
    salted = pair_count_segments(iv, "user_id", "channel_id", rows_per_block=16)
    days = {(r[0], r[1], r[2]): r[3] for r in segments_to_days(salted, ["item_1", "item_2"], "d").select(
        "d", "item_1", "item_2", "count").collect()}
    expected = {k: v for k, v in brute_force(rows, p).items() if k[1] < k[2]}
    assert days == expected
    wanted = spark.createDataFrame([("c003", "c001"), ("c001", "c003"), ("c007", "c014"), ("c005", "c005"), ("c001", "none")], "item_1 string, item_2 string")
    overlaps = wanted_interval_pairs(iv, "user_id", "channel_id", wanted).select("item_1", "item_2").distinct().collect()
    assert {tuple(r) for r in overlaps} <= {("c001", "c003"), ("c007", "c014")}
    few = segments_to_days(pair_count_segments(iv, "user_id", "channel_id", wanted), ["item_1", "item_2"], "d")
    found = {(r["d"], r["item_1"], r["item_2"]): r["count"] for r in few.collect()}
    assert found == {k: v for k, v in expected.items() if k[1:] in {("c001", "c003"), ("c007", "c014")}}
    diag = segments_to_days(distinct_count_segments(iv, "channel_id"), ["channel_id"], "d")
    assert diag.count() == sum(1 for k in brute_force(rows, p) if k[1] == k[2])


def test_members_send_overlaps_or_intervals_whichever_are_fewer(spark):
    """Members with 3 and 100 items, dealt over 10 blocks: copying intervals to blocks takes 9 and 1000 rows, listing overlaps 3 and 4950."""
    members = [(m, [(i % 10, i, 0, 5) for i in range(n)]) for m, n in ((1, 3), (2, 100))]
    members = spark.createDataFrame(members, "member bigint, spans array<struct<block int, item bigint, lo int, hi int>>")
    rows = rows_for_blocks(members.withColumn("spans", F.sort_array("spans")), 10)
    assert rows.where("partner >= 0").count() == 3
    assert rows.where("partner < 0").groupBy("member").count().collect() == [(2, 1000)]


@pytest.mark.parametrize("some", [False, True])
def test_overlaps_are_dealt_by_pair_and_number(spark, some):
    rows = _rows([("u1", "A", 1), ("u1", "B", 2), ("u2", "A", 2), ("u2", "B", 3)])
    iv = active_intervals(_df(spark, rows), "user_id", "channel_id", "creation_date", BASE, BASE + dt.timedelta(days=4), 3)
    wanted = spark.createDataFrame([("B", "A")], "item_1 string, item_2 string") if some else None
    plan = pair_count_segments(iv, "user_id", "channel_id", wanted)._jdf.queryExecution().executedPlan().toString()
    dealt = set(re.findall(r"hashpartitioning\((.*?), \d+\)", plan))
    assert any(re.fullmatch(r"block_1#\d+, block_2#\d+", keys) for keys in dealt)
    # Overlaps are counted where their blocks meet: none is dealt again by its items or days.
    assert not any(re.search(r"item_1#.*item_2#", keys) for keys in dealt)


def test_asked_pairs_are_answered_where_they_are_counted(spark):
    rows = _rows([(f"u{u}", f"c{c:02d}", 1 + (u * c) % 6) for u in range(12) for c in range(40) if (u + c) % 3])
    p = DatasetParams(start=BASE + dt.timedelta(days=3), end=BASE + dt.timedelta(days=6), window_days=3)
    iv = active_intervals(_df(spark, rows), "user_id", "channel_id", "creation_date", p.label_first, p.label_last, 3)
    pairs = [("c01", "c02"), ("c02", "c01"), ("c30", "c07"), ("c05", "c05"), ("c05", "none"), (None, "c05"), ("c09", None)]
    asked = [(BASE + dt.timedelta(days=d), *pair) for d in (0, 3, 5, 6, 9) for pair in pairs]
    answers = pair_counts_on_days(iv, "user_id", "channel_id", spark.createDataFrame(asked, "day date, item_1 string, item_2 string"), rows_per_block=16)
    counts = brute_force(rows, p)
    assert {tuple(r) for r in answers.collect()} == {(*x, counts.get(x) if x[1] != x[2] else None) for x in asked}
    assert not re.search(r"hashpartitioning\((day|item_)", answers._jdf.queryExecution().executedPlan().toString())
    # Pairs of blocks in which no pair is asked for give none.
    few = pair_count_segments(iv, "user_id", "channel_id", spark.createDataFrame(pairs[:2], "item_1 string, item_2 string"), rows_per_block=16)
    assert {(r["item_1"], r["item_2"]) for r in few.collect()} == {("c01", "c02")}


def test_best_partners_are_ranked_before_days_are_listed(spark):
    rows = _rows([("u1", "A", 1), ("u1", "B", 2), ("u1", "C", 4), ("u2", "A", 2), ("u2", "C", 3), ("u3", "A", 3), ("u3", "C", 3), ("u3", "D", 6)])
    p = DatasetParams(start=BASE + dt.timedelta(days=2), end=BASE + dt.timedelta(days=9), window_days=4)
    top = top_co_audience_partners(_df(spark, rows), p, k=2)
    counts = {k: n for k, n in brute_force(rows, p).items() if k[1] != k[2]}
    expected = set()
    for day, channel in {k[:2] for k in counts}:
        best = sorted((-n, k[2]) for k, n in counts.items() if k[:2] == (day, channel))[:2]
        expected |= {(day, channel, i + 1, partner, -n) for i, (n, partner) in enumerate(best)}
    assert {tuple(r) for r in top.collect()} == expected
    assert "hashpartitioning(creation_date" not in top._jdf.queryExecution().executedPlan().toString()


def test_split_range_gives_same_rows(spark):
    rows = _rows([(u, c, k) for u in ["u1", "u2", "u3"] for c, k in [("A", 1), ("B", 4), ("C", 7), ("A", 9)]])
    whole = DatasetParams(start=BASE + dt.timedelta(days=3), end=BASE + dt.timedelta(days=10), window_days=4)
    left, right = whole.with_(end=BASE + dt.timedelta(days=6)), whole.with_(start=BASE + dt.timedelta(days=7))
    got = {tuple(r) for r in channel_co_audience(_df(spark, rows), whole).collect()}
    parts = {tuple(r) for p in (left, right) for r in channel_co_audience(_df(spark, rows), p).collect()}
    assert got == parts
