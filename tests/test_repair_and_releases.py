"""Source repair, release comparison and the growth model on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from recolens.plans import growth, repair
from recolens.plans.export import recommendation_export_job
from recolens.sources.tables import source_path

DAY = dt.date(2024, 1, 1)


def test_every_row_is_kept_or_on_record(spark, monkeypatch):
    monkeypatch.setattr(repair, "COPIES_PER_STEP", 3)
    rows = [("a", (None,), 1)] * 8 + [("a", None, 1), ("b", None, 1), ("b", None, 1), (None, None, 1), (None, None, 2), ("B", None, 1), ("b ", None, 4)]
    table = spark.createDataFrame(rows, "id string, snippet struct<title: string>, row int")
    judged = repair.judge_rows(table, ["id"])
    kept = judged.where("not conflicting").select("row.*")
    assert kept.schema == table.schema
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([("b", None, 1), (None, None, 1), (None, None, 2), ("B", None, 1), ("b ", None, 4)], key=str)
    removed = sorted((r.reason, r.row.id, r.row.snippet is None) for r in repair.removed_rows(judged).collect())
    assert removed == [("conflicting", "a", False), ("conflicting", "a", True)] + [("repeated", "a", False)] * 7 + [("repeated", "b", True)]
    assert repair.judge_rows(table, []).where("conflicting").count() == 0


def test_an_export_succeeds_on_repaired_sources(spark, data_dir, scratch_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no tables with repeated keys next to the scaled folders")
    first = {r.table_name: r for r in repair.source_repair_job(spark, odd, scratch_dir).collect()}
    kept = os.path.join(scratch_dir, "kept")
    assert any(r.conflicting_rows for r in first.values())
    for name, r in first.items():
        assert spark.read.parquet(source_path(kept, name)).schema == spark.read.parquet(source_path(odd, name)).schema
        assert spark.read.parquet(os.path.join(scratch_dir, "quarantine", f"table_name={name}")).count() == r.repeated_rows + r.conflicting_rows
    for r in repair.source_repair_job(spark, kept).collect():
        assert (r.input_rows, r.repeated_rows, r.conflicting_rows) == (first[r.table_name].kept_rows, 0, 0)
    with pytest.raises(Exception, match="duplicate key"):
        recommendation_export_job(spark, odd)
    assert recommendation_export_job(spark, kept).count() > 0


def dense_fit(rows):
    """Slope and standard error from one column per unit and period."""
    units, periods = (sorted({r[i] for r in rows}) for i in (0, 1))
    fixed = np.array([[r[0] == u for u in units] + [r[1] == p for p in periods] for r in rows], float)
    y, x = (np.array([r[i] for r in rows]) for i in (2, 3))
    rest = lambda v: v - fixed @ np.linalg.lstsq(fixed, v, rcond=None)[0]
    z, e = rest(x), rest(y)
    slope = z @ e / (z @ z)
    e = e - slope * z
    by_unit = [sum(z[i] * e[i] for i, r in enumerate(rows) if r[0] == u) for u in units]
    return slope, np.sqrt(np.sum(np.square(by_unit))) / (z @ z)


def test_slope_within_equals_a_fit_with_all_columns(spark):
    rng = np.random.default_rng(2)
    rows = [(f"c{u}", p, float(0.3 * x + u + np.sin(p) + rng.normal()), float(x)) for u in range(15) for p in range(20) if rng.random() < 0.5 for x in [rng.random() * 3 + u % 3]]
    rows += [("alone", 3, 1.0, 2.0), ("apart", 25, 1.0, 2.0), ("apart", 26, 4.0, 1.0)]
    panel = spark.createDataFrame(rows, "unit string, period int, y double, x double")
    n, slope, error = growth.slope_within(panel, 30)
    assert n == len(rows) and (slope, error) == pytest.approx(dense_fit(rows), rel=1e-9)
    assert growth.slope_within(panel.withColumn("x", panel.period * 0.7), 30) == (n, None, None)
    assert growth.slope_within(panel.where("false"), 30) == (0, None, None)


def test_growth_panel_needs_the_day_before(spark):
    day = lambda i: DAY + dt.timedelta(days=i)
    stats = spark.createDataFrame([("a", day(0), 5, 5), ("a", day(1), 3, 8), ("a", day(2), 0, None), ("a", day(3), 1, 9), ("a", day(4), 2, 11), ("b", day(4), 2, 2)],
                                  "channel_id string, creation_date date, view_count bigint, cumulative_view_count bigint")
    recommended = spark.createDataFrame([("a", day(0), 4), ("a", day(4), 9), (None, day(3), 7)], "channel_id string, creation_date date, n bigint")
    got = growth.growth_panel(stats, recommended, "view_count", "cumulative_view_count", DAY).orderBy("period").collect()
    assert [(r.unit, r.period) for r in got] == [("a", 1), ("a", 4)]
    assert [v for r in got for v in (r.y, r.x)] == pytest.approx([np.log1p(3), np.log1p(4), np.log1p(2), 0.0])
