"""Session settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: UTC days, adaptive execution with skew-join
# splitting and partition coalescing, and Parquet with zstd.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Sizing for runs over tens of terabytes on hundreds of executors. The
# largest shuffles are the crawl rows keyed by video (twice) and the shares
# keyed by link and by user; starting from many shuffle partitions and
# letting adaptive execution coalesce them to ~256 MB keeps every task's
# sort and hash buffers within executor memory, while small shuffles end up
# with few tasks. Scan splits of 256 MB keep Parquet reads in large,
# sequential row groups. A partition over 1 GB (and five times the median)
# is split by the skew-join rule, which covers the hot video, the bots and
# the popular links. Sides under 64 MB, measured at run time, are broadcast.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(
    master: str | None = None, app_name: str = "recolens", cluster: bool = False, **conf
) -> SparkSession:
    """Build or reuse a session with RECOMMENDED_CONF plus overrides.

    ``cluster=True`` adds CLUSTER_CONF, the sizing for large inputs; keyword
    overrides (``**{"spark.sql.shuffle.partitions": "4000"}``) win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}), **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged tables and lineage cuts.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only a local session without one (a local run
    or a test) gets a fresh local folder, created and registered here; a
    cluster session without one is refused, since a machine-local folder
    would not be seen by the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor can reach "
                "(HDFS or an object store) for staged tables and lineage cuts"
            )
        root = tempfile.mkdtemp(prefix="recolens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


_RUN_FOLDER: ContextVar[str | None] = ContextVar("run_folder", default=None)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path for one run of one job: in the folder of ``run_folder`` if there is one, else under the work root."""
    return os.path.join(_RUN_FOLDER.get() or work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def run_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Keep all that is staged within the block in one new folder, and delete it at the end, after a failure too.

    For jobs that store their result before they return: DataFrames that read
    staged tables are of no use afterwards.
    """
    path = fresh_dir(spark, purpose)
    token = _RUN_FOLDER.set(path)
    try:
        yield path
    finally:
        _RUN_FOLDER.reset(token)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and continue from it.

    Used where one intermediate result feeds several branches of a plan: the
    branches then read the stored copy instead of each carrying (and
    re-planning) the whole lineage, and a lost executor re-reads the copy
    instead of recomputing it. Unlike ``checkpoint()``, the rows are computed
    once (no second pass to write the checkpoint files), stored compressed
    and columnar, and the read-back carries file sizes that adaptive
    execution uses to pick join strategies. The table lives under
    ``work_root`` in a folder made for this call only.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
