"""Exact values through text formats, URL parts, offsets and reordered input."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from recolens.functions.urls import url_host, url_param
from recolens.params import DatasetParams
from recolens.plans.audience import approx_channel_audience, channel_leaning_inferred
from recolens.plans.dataset import recommendation_dataset_job
from recolens.plans.export import dataset_daily_incremental_job, export_snapshot, read_snapshot, recommendation_export_resume_job

DAY = dt.date(2020, 1, 1)


def test_formats_keep_every_value(spark, scratch_dir):
    rows = [(" v1 ", "\\N"), ("\\\\N", None), ("", 'a"b,\nc'), (None, "\\"), ("N", "x\\N")]
    df = spark.createDataFrame(rows, "a string, b string")
    for fmt in ("parquet", "csv", "json"):
        path = export_snapshot(spark, df, os.path.join(scratch_dir, fmt), fmt)
        assert {tuple(r) for r in read_snapshot(spark, path, fmt, df.schema).collect()} == set(rows), fmt


def test_url_parts_are_taken_as_written(spark):
    urls = {
        "https://my_host.example/?v=a+b%20c": ("my_host.example", "a+b c"),
        "https://user@my_host.example:8080/": ("my_host.example", None),
        "https://Www.Video.example/watch?v=1": ("Www.Video.example", "1"),
        "/relative?v=2": (None, "2"),
        "https://bad host/?v=3": (None, None),
    }
    got = spark.createDataFrame([(u,) for u in urls], "u string").select("u", url_host("u"), url_param("u", "v")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == urls


def test_daily_table_equals_the_dataset_with_any_offset(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for offset in (-1, 1):
        params = dict(start="2020-01-01", end="2020-01-02", offset_days=offset)
        whole = recommendation_dataset_job(spark, root, **params)
        daily = dataset_daily_incremental_job(spark, root, days_per_run=1, **params)
        assert sorted(map(repr, daily.collect())) == sorted(map(repr, whole.collect()))


def test_finished_export_can_be_run_again(spark, data_dir, scratch_dir):
    root, when = os.path.join(data_dir, "sf0.001"), dt.datetime(2020, 1, 2, 3, 4, 5)
    kw = dict(output_root=scratch_dir, run_time=when, start="2020-01-01", end="2020-01-02")
    first = recommendation_export_resume_job(spark, root, **kw).count()
    os.makedirs(os.path.join(scratch_dir, "_work-20200102-030405", "edges"), exist_ok=True)  # as if stopped before cleaning up
    assert recommendation_export_resume_job(spark, root, **kw).count() == first
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("staged_")]


def test_audience_estimate_ignores_row_order(spark):
    rows = spark.range(150_000).select(F.col("id").cast("string").alias("user_id"), F.lit("c").alias("channel_id"), F.lit(DAY).alias("creation_date"))
    params = DatasetParams(start=DAY, end=DAY, window_days=1)
    found = {approx_channel_audience(rows.repartition(4).orderBy(F.xxhash64("user_id", F.lit(seed))), params).first()[2] for seed in (1, 2)}
    assert len(found) == 1 and abs(found.pop() - 150_000) < 3_000


def test_inferred_leaning_beats_the_commoner_label(spark):
    """Made-up users stay on one side; LEFT has four times as many channels."""
    labels = [(DAY, f"{side}{i}", side) for side, n in (("LEFT", 80), ("RIGHT", 20)) for i in range(n)]
    shares = [(f"{side}-user{u}", f"{side}{(u * 7 + k) % n}", DAY) for side, n in (("LEFT", 80), ("RIGHT", 20)) for u in range(200) for k in range(6)]
    shares += [(f"LEFT-user{u}", f"RIGHT{u % 20}", DAY) for u in range(100)]
    found = channel_leaning_inferred(
        spark.createDataFrame(shares, "user_id string, channel_id string, creation_date date"),
        spark.createDataFrame(labels, "creation_date date, channel_id string, political_leaning string"), DAY, DAY,
    ).where("role = 'held_out'").collect()
    right = [r for r in found if r.known_leaning == "RIGHT"]
    assert right and sum(r.predicted_leaning == r.known_leaning for r in found) / len(found) > 0.95
    assert all(r.predicted_leaning == "RIGHT" for r in right)
