"""Publishing: format round trips, atomic snapshots, resumable runs and incremental tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from recolens.operators.keys import DuplicateKeyError
from recolens.plans.audience import channel_co_audience
from recolens.plans.dataset import recommendation_dataset
from recolens.plans.export import (
    DATASET_SCHEMA,
    CO_AUDIENCE_SCHEMA,
    StagedExport,
    append_co_audience_days,
    export_dataset,
    export_snapshot,
    read_day_table,
    read_snapshot,
    refresh_dataset_days,
    refresh_dataset_table,
    replace_partitions,
    snapshot_name,
    stored_partitions,
)
from recolens.plans.shares import user_channel_shares
from recolens.session import work_root
from tests import golden as g

RUN = dt.datetime(2024, 2, 1, 6, 30, 5, tzinfo=dt.timezone.utc)


def _tricky_rows():
    """Made-up dataset rows with values text formats tend to lose."""
    base = [dt.date(2024, 1, 3), "v,1", "", None, 'say "hi"', "línea\nnueva ✓", None, "", "a,b", 7]
    counts = [3_000_000_000, None, 0, "RIGHT", None] + [2**40 + i if i % 3 else None for i in range(16)]
    second = [dt.date(2024, 1, 4), "v2", None, "", "", "", "x", None, "", None] + [None] * 5 + [1] * 16
    return [tuple(base + counts), tuple(second)]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_round_trip_keeps_null_empty_and_text(spark, scratch_dir, fmt):
    df = spark.createDataFrame(_tricky_rows(), DATASET_SCHEMA)
    path = export_snapshot(spark, df, scratch_dir, fmt, RUN)
    assert os.path.basename(path) == "20240201-063005"
    back = read_snapshot(spark, path, fmt)
    assert back.schema == DATASET_SCHEMA
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_never_overwrites(spark, scratch_dir):
    df = spark.createDataFrame(_tricky_rows(), DATASET_SCHEMA)
    export_snapshot(spark, df, scratch_dir, "parquet", RUN)
    with pytest.raises(FileExistsError):
        export_snapshot(spark, df.limit(1), scratch_dir, "parquet", RUN)
    assert read_snapshot(spark, os.path.join(scratch_dir, snapshot_name(RUN))).count() == 2


def test_failed_check_publishes_nothing(spark, scratch_dir):
    src = g.sources(spark, videos=g.VIDEOS + [("v1", "2023-12-01", "A", "10")])
    with pytest.raises(DuplicateKeyError):
        export_dataset(spark, src, g.PARAMS, scratch_dir, "parquet", RUN)
    assert os.listdir(scratch_dir) == []


def test_export_equals_dataset(spark, scratch_dir):
    src = g.sources(spark)
    path = export_dataset(spark, src, g.PARAMS, scratch_dir, "json", RUN)
    assert sorted(read_snapshot(spark, path, "json").collect(), key=str) == sorted(
        recommendation_dataset(src, g.PARAMS).collect(), key=str
    )


def staged(spark) -> set[str]:
    """What stands in the shared work folder."""
    root = work_root(spark).removeprefix("file:")
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_exports_leave_only_the_snapshot(spark, scratch_dir):
    before = staged(spark)
    export_dataset(spark, g.sources(spark), g.PARAMS, scratch_dir, "parquet", RUN)
    twice = g.sources(spark, videos=g.VIDEOS + [("v1", "2023-12-01", "A", "10")])
    later = RUN + dt.timedelta(days=1)
    with pytest.raises(DuplicateKeyError):
        export_dataset(spark, twice, g.PARAMS, scratch_dir, "parquet", later)
    with pytest.raises(DuplicateKeyError):
        StagedExport(spark, twice, g.PARAMS, scratch_dir, later).run()
    assert os.listdir(scratch_dir) == [snapshot_name(RUN)] and staged(spark) == before


def test_staged_export_resumes_after_a_stop(spark, scratch_dir):
    src, before = g.sources(spark), staged(spark)
    stopped = StagedExport(spark, src, g.PARAMS, scratch_dir, RUN)
    stopped.start()
    # a stop while the edges stage was being written: a partial file, no commit marker
    os.makedirs(os.path.join(stopped.work, "edges"))
    with open(os.path.join(stopped.work, "edges", "part-00000.parquet"), "wb") as fh:
        fh.write(b"partial")
    p = g.PARAMS
    stopped._stage("shares", lambda: user_channel_shares(
        src["user_urls"], src["resolved_urls"], src["videos"], p.share_first, p.share_last, p.host, p.param))
    with pytest.raises(FileExistsError, match="other arguments"):
        StagedExport(spark, src, p.with_(window_days=9), scratch_dir, RUN).run()
    complete = g.sources(spark) | {"user_urls": src["user_urls"].where("false")}  # the finished stage is read, not its source
    path = StagedExport(spark, complete, p, scratch_dir, RUN).run()
    want = sorted(recommendation_dataset(src, p).collect(), key=str)
    assert sorted(read_snapshot(spark, path).collect(), key=str) == want
    assert StagedExport(spark, src, p, scratch_dir, RUN).run() == path
    assert os.listdir(scratch_dir) == [snapshot_name(RUN)]
    assert not {name for name in staged(spark) - before if name.startswith("export")}


def test_staged_export_fails_the_same_way_on_every_restart(spark, scratch_dir):
    src = g.sources(spark, snapshots=g.SNAPSHOTS + [(g.D(2024, 1, 4), "C", 41, 4, 4, 4)])
    for _ in range(2):
        with pytest.raises(DuplicateKeyError, match="channel_daily_stats"):
            StagedExport(spark, src, g.PARAMS, scratch_dir, RUN).run()
    assert os.listdir(scratch_dir) == []


def test_incremental_days_replace_only_themselves(spark, scratch_dir):
    src = g.sources(spark)
    table = os.path.join(scratch_dir, "t")
    refresh_dataset_table(spark, src, g.PARAMS, table, days_per_run=1)
    refresh_dataset_days(spark, src, g.PARAMS, table, "2024-01-04", "2024-01-04")
    back = spark.read.parquet(table).select(*DATASET_SCHEMA.names)  # as any other reader does
    assert sorted(back.collect(), key=str) == sorted(recommendation_dataset(src, g.PARAMS).collect(), key=str)


def test_rerun_clears_a_day_that_became_empty(spark, scratch_dir):
    src, table = g.sources(spark), os.path.join(scratch_dir, "t")
    read = lambda: read_day_table(spark, table, g.PARAMS.start, g.PARAMS.end, DATASET_SCHEMA, "recommendation_date")
    assert read().count() == 0
    refresh_dataset_table(spark, src, g.PARAMS, table)
    before = read().collect()
    day = max(r.recommendation_date for r in before)
    less = src | {"related_videos": src["related_videos"].where(F.col("creation_date") != F.lit(day))}
    refresh_dataset_table(spark, less, g.PARAMS, table)  # finished days stay as they are
    assert read().count() == len(before)
    refresh_dataset_table(spark, less, g.PARAMS.with_(start=day, end=day), table, rerun=True)
    assert sorted(map(repr, read().collect())) == sorted(repr(r) for r in before if r.recommendation_date != day)


def test_co_audience_append_resumes(spark, scratch_dir):
    src = g.sources(spark)
    table = os.path.join(scratch_dir, "t")
    append_co_audience_days(spark, src, g.PARAMS.with_(end="2024-01-03"), table, days_per_step=1)
    append_co_audience_days(spark, src, g.PARAMS, table, days_per_step=1)
    append_co_audience_days(spark, src, g.PARAMS, table, days_per_step=2, rerun=True)
    back = read_day_table(spark, table, g.PARAMS.label_first, g.PARAMS.label_last, CO_AUDIENCE_SCHEMA, "creation_date")
    assert {tuple(r) for r in back.collect()} == g.EXPECTED_CO_AUDIENCE
    assert back.count() == spark.read.parquet(table).count() == len(g.EXPECTED_CO_AUDIENCE)
    assert channel_co_audience is not None


def test_replaced_partitions_are_computed_once_and_emptied(spark, scratch_dir):
    table, computed = os.path.join(scratch_dir, "table"), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2)], "name string, part int")
    replace_partitions(rows.mapInPandas(count, rows.schema), table, "part", [1, 2, 3])
    assert computed.value == 3 and stored_partitions(spark, table) == {"1", "2", "3"}
    assert not glob.glob(work_root(spark).removeprefix("file:") + "/partitions-*")
    replace_partitions(rows.where("name = 'b'"), table, "part", [1, 2])
    assert [tuple(r) for r in spark.read.parquet(table).collect()] == [("b", 2)]
