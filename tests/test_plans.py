"""Plan shape: no Cartesian products or Python UDFs, pushed filters, no growth with days."""

from __future__ import annotations

import os
import re

import pytest

from recolens.plans.audience import channel_co_audience_job
from recolens.plans.dataset import leaning_flow_job, recommendation_dataset_job, recommendation_leaning_job, recommendation_metrics_job
from recolens.plans.edges import recommendation_edges_job
from recolens.plans.shares import user_channel_shares_job
from recolens.plans.stats import channel_daily_stats_job


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [recommendation_edges_job, user_channel_shares_job, channel_co_audience_job, channel_daily_stats_job, recommendation_dataset_job]
)
def test_no_cartesian_or_python(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_date_filter_reaches_the_scan(spark, data_dir):
    df = recommendation_edges_job(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(creation_date,2019-10-20\)", plan)
    assert "ReadSchema: struct<creation_date:date,relatedToVideoId:string,id:struct<videoId:string>,rank:int>" in plan


def test_stats_history_is_not_cut_at_start(spark, data_dir):
    plan = _plan(channel_daily_stats_job(spark, os.path.join(data_dir, "sf0.001")))
    scan = plan[plan.index("channel_snapshots"):]
    assert "LessThanOrEqual(creation_date,2020-02-20)" in scan
    assert "GreaterThanOrEqual(creation_date" not in scan.split("PushedFilters:")[1].split("]")[0]


def test_plan_size_does_not_grow_with_days(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    short = recommendation_dataset_job(spark, root, start="2019-11-01", end="2019-11-05")
    long = recommendation_dataset_job(spark, root, start="2019-10-20", end="2020-02-20")
    count = lambda df: len(re.findall(r"\n", df._jdf.queryExecution().optimizedPlan().toString()))
    assert count(short) == count(long)


def test_video_catalog_is_shuffled_once_for_both_roles(spark, data_dir):
    """With broadcasts off (as for large tables) the second role join reuses the catalog exchange."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = recommendation_edges_job(spark, os.path.join(data_dir, "sf0.001"))
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "ReusedExchange" in final
        assert final.count("/videos.parquet") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_building_blocks_stay_in_the_jvm(spark, data_dir):
    from recolens.plans import operator_jobs

    root = os.path.join(data_dir, "sf0.001")
    for name in dir(operator_jobs):
        if name.endswith("_job"):
            plan = _plan(getattr(operator_jobs, name)(spark, root))
            for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
                assert bad not in plan, name


@pytest.mark.parametrize("job", [leaning_flow_job, recommendation_leaning_job, recommendation_metrics_job])
def test_channel_facts_join_edges_that_are_read_once(spark, data_dir, job):
    logical = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("relatedToVideoId#") and len(re.findall(r"Relation \[[^\]]*relatedToVideoId", logical)) == 1


def test_related_lists_stay_together_when_facts_are_attached(spark, data_dir):
    """Edges are dealt by day and seed channel only; by both channels, the entries of a list would be scattered and take far more bytes."""
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", _plan(recommendation_dataset_job(spark, os.path.join(data_dir, "sf0.001"))))
    dealt = {re.sub(r"#\d+", "", keys) for keys in dealt}
    assert "recommendation_date, seed_channel_id" in dealt
    assert not any(("seed_channel_id" in keys or "c1" in keys) and ("recommended_channel_id" in keys or "c2" in keys) for keys in dealt)
