"""Publishing the dataset: snapshots, resumable staged runs and incremental tables.

Publishing follows one rule: readers never see a partial result. A snapshot
is written to a private staging folder and renamed into place under
``root/<UTC run time %Y%m%d-%H%M%S>`` only after every step, key checks
included, has succeeded; an existing snapshot is never overwritten.
Renames go through the Hadoop FileSystem of the target path, so the same
code runs on a local disk, HDFS or any other Hadoop file system (on object
stores without atomic rename, put the root on a committer-backed store).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recolens.operators.keys import DuplicateKeyError, assert_unique_key
from recolens.params import DatasetParams, as_date
from recolens.plans.audience import edge_audience, ordered_co_audience_segments
from recolens.plans.dataset import DATASET_COLUMNS, assemble, dataset_parts, enrich_edges, load_inputs
from recolens.plans.edges import EDGE_KEY, unchecked_edges
from recolens.plans.leaning import channel_label_daily, channel_leaning
from recolens.plans.shares import user_channel_shares
from recolens.plans.stats import STATS_KEY, channel_daily_stats_unchecked
from recolens.session import cut_lineage, fresh_dir, run_folder

STAMP_FORMAT = "%Y%m%d-%H%M%S"

L = T.LongType()
S = T.StringType()
DATASET_SCHEMA = T.StructType(
    [T.StructField("recommendation_date", T.DateType())]
    + [T.StructField(c, S) for c in DATASET_COLUMNS[1:9]]
    + [T.StructField("rank", T.IntegerType())]
    + [T.StructField(c, L) for c in DATASET_COLUMNS[10:13]]
    + [T.StructField(c, S) for c in DATASET_COLUMNS[13:15]]
    + [T.StructField(c, L) for c in DATASET_COLUMNS[15:]]
)

# CSV marks NULL with this token, so NULL and '' stay apart. A value that reads
# like the token gets one more backslash when written and loses it when read.
NULL_MARKER = "\\N"
FORMATS = ("parquet", "csv", "json")


# ---------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; fails if ``dst`` exists or the move is refused."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging areas only)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table folder is complete when Spark's job commit left its _SUCCESS marker."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


# ---------------------------------------------------------------- snapshots


def snapshot_name(run_time: dt.datetime | None = None) -> str:
    """The snapshot's folder name: the run time in UTC as %Y%m%d-%H%M%S."""
    t = run_time or dt.datetime.now(dt.timezone.utc)
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc)
    return t.strftime(STAMP_FORMAT)


def _each_string(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to every text column."""
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType == S else F.col(f.name) for f in df.schema.fields])


def _writer(df: DataFrame, fmt: str):
    if fmt == "parquet":
        return df.write.option("compression", "zstd").format("parquet")
    if fmt == "csv":
        return (
            _each_string(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
            .write.format("csv")
            .option("header", "true")
            .option("compression", "bzip2")
            .option("nullValue", NULL_MARKER)
            .option("emptyValue", '""')
            .option("quoteAll", "false")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("dateFormat", "yyyy-MM-dd")
        )
    if fmt == "json":
        return (
            df.write.format("json")
            .option("compression", "bzip2")
            .option("ignoreNullFields", "false")
            .option("dateFormat", "yyyy-MM-dd")
        )
    raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType = DATASET_SCHEMA) -> DataFrame:
    """Read a published snapshot back with its declared schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        written = (
            spark.read.schema(schema)
            .option("header", "true")
            .option("nullValue", NULL_MARKER)
            .option("emptyValue", "")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST")
            .csv(path)
        )
        return _each_string(written, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substring(c, 2, 2**31 - 1)).otherwise(c))
    if fmt == "json":
        return spark.read.schema(schema).option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd").json(path)
    raise ValueError(f"unknown format {fmt!r}")


def export_snapshot(spark: SparkSession, df: DataFrame, root: str, fmt: str = "parquet", run_time=None) -> str:
    """Write ``df`` under root/<stamp> atomically; return the snapshot path.

    The rows go to a private staging folder first and are renamed into
    place after the write job committed. An existing snapshot is never
    replaced, and a failed write leaves nothing under the snapshot name.
    """
    target = os.path.join(root, snapshot_name(run_time))
    if path_exists(spark, target):
        raise FileExistsError(f"snapshot {target} already exists")
    staging = os.path.join(root, f"_staging-{uuid.uuid4().hex}")
    try:
        _writer(df, fmt).mode("errorifexists").save(staging)
        rename(spark, staging, target)
    finally:
        remove_own(spark, staging)
    return target


def _output_root(spark: SparkSession, output_root: str | None) -> str:
    return output_root or fresh_dir(spark, "exports")


def export_dataset(
    spark: SparkSession,
    src: dict[str, DataFrame],
    params: DatasetParams,
    output_root: str,
    fmt: str = "parquet",
    run_time=None,
) -> str:
    """Build the dataset, check both keys, then publish one snapshot.

    Edges and daily statistics are stored once in the shared work folder, so
    the key checks and the final write read the stored rows instead of
    recomputing them, and a lost executor re-reads them instead of redoing
    the joins and windows that made them. They are deleted at the end, whether
    the export succeeds or fails.
    """
    with run_folder(spark, "export"):
        return _export_dataset(spark, src, params, output_root, fmt, run_time)


def _export_dataset(spark: SparkSession, src: dict[str, DataFrame], params: DatasetParams, output_root: str, fmt: str, run_time) -> str:
    edges = cut_lineage(
        unchecked_edges(src["related_videos"], src["videos"], src["categories"], params.start, params.end),
        "export-edges",
    )
    stats = cut_lineage(channel_daily_stats_unchecked(src["channel_snapshots"], params.start, params.end), "export-stats")
    assert_unique_key(edges, EDGE_KEY, "recommendation_edges")
    assert_unique_key(stats, STATS_KEY, "channel_daily_stats")
    shares = user_channel_shares(
        src["user_urls"], src["resolved_urls"], src["videos"], params.share_first, params.share_last, params.host, params.param
    )
    labels = channel_label_daily(channel_leaning(src["channel_relations"], params.anchor, params.start, params.end))
    dataset = assemble(edges, shares, labels, stats, params)
    return export_snapshot(spark, dataset, output_root, fmt, run_time)


def _export_params(kw) -> tuple[DatasetParams, dict]:
    keys = {"start", "end", "window_days", "offset_days", "host", "param", "anchor"}
    p = DatasetParams(**{k: v for k, v in kw.items() if k in keys})
    return p, {k: v for k, v in kw.items() if k not in keys}


def recommendation_export_job(
    spark: SparkSession, root: str, output_root: str | None = None, run_time=None, fmt: str = "parquet", **kw
) -> DataFrame:
    """Run the whole job: build, check, publish; return the snapshot read back."""
    params, _ = _export_params(kw)
    out_root = _output_root(spark, output_root)
    path = export_dataset(spark, load_inputs(spark, root), params, out_root, fmt, run_time)
    return read_snapshot(spark, path, fmt)


def dataset_export_formats_job(spark: SparkSession, root: str, fmt: str = "parquet", **kw) -> DataFrame:
    """Publish in a chosen format (parquet, csv or json) and read it back."""
    return recommendation_export_job(spark, root, fmt=fmt, **kw)


# ---------------------------------------------------------------- resumable run


STAGES = ("edges", "shares", "co_audience", "audience_sizes", "leanings", "daily_stats")


class StagedExport:
    """An export that keeps its intermediate tables so a stopped run can finish.

    Intermediate tables live under ``root/_work-<stamp>/<stage>``, and a
    marker file in that folder names the run by its arguments. A restart with
    the same arguments is the same run: it reuses the stages that Spark's job
    commit marked complete, writes the others, and publishes the same single
    snapshot. Then the folder is deleted, and also if a key check fails, which
    no restart could mend. A work folder without this run's marker is refused.
    """

    def __init__(self, spark: SparkSession, src: dict[str, DataFrame], params: DatasetParams, root: str, run_time, fmt="parquet"):
        self.spark = spark
        self.src = src
        self.params = params
        self.root = root
        self.fmt = fmt
        self.stamp = snapshot_name(run_time)
        self.run_time = run_time
        self.work = os.path.join(root, f"_work-{self.stamp}")
        self.target = os.path.join(root, self.stamp)
        digest = hashlib.sha256(repr((params, fmt, self.stamp)).encode()).hexdigest()
        self.marker = os.path.join(self.work, f"_run-{digest[:16]}")

    def start(self) -> None:
        """Make the work folder this run's, or find that it already is."""
        if path_exists(self.spark, self.marker):
            return
        if path_exists(self.spark, self.work):
            raise FileExistsError(f"{self.work} belongs to an export with other arguments")
        fs, marker = _fs(self.spark, self.marker)
        fs.create(marker, False).close()

    def _stage(self, name: str, build) -> DataFrame:
        path = os.path.join(self.work, name)
        if not is_complete(self.spark, path):
            build().write.option("compression", "zstd").mode("overwrite").parquet(path)
        df = self.spark.read.parquet(path)
        df.createOrReplaceTempView(f"staged_{name}")
        return df

    def clean_up(self) -> None:
        """Delete the work folder if it is this run's, the marker last, so that a stop in between leaves it recognisable."""
        if path_exists(self.spark, self.marker):
            for name in STAGES:
                remove_own(self.spark, os.path.join(self.work, name))
            remove_own(self.spark, self.work)

    def run(self) -> str:
        if path_exists(self.spark, self.target):  # renamed into place as the last step, so it is whole
            self.clean_up()
            return self.target
        self.start()
        try:
            with run_folder(self.spark, "export"):
                path = self._publish()
        except DuplicateKeyError:
            self.clean_up()
            raise
        finally:
            for name in STAGES:
                self.spark.catalog.dropTempView(f"staged_{name}")
        self.clean_up()
        return path

    def _publish(self) -> str:
        p, src = self.params, self.src
        edges = self._stage(
            "edges", lambda: unchecked_edges(src["related_videos"], src["videos"], src["categories"], p.start, p.end)
        )
        assert_unique_key(edges, EDGE_KEY, "recommendation_edges")
        stats = self._stage("daily_stats", lambda: channel_daily_stats_unchecked(src["channel_snapshots"], p.start, p.end))
        assert_unique_key(stats, STATS_KEY, "channel_daily_stats")
        shares = self._stage(
            "shares",
            lambda: user_channel_shares(
                src["user_urls"], src["resolved_urls"], src["videos"], p.share_first, p.share_last, p.host, p.param
            ),
        )
        done = [is_complete(self.spark, os.path.join(self.work, name)) for name in ("co_audience", "audience_sizes")]
        pairs, sizes = (None, None) if all(done) else edge_audience(edges, shares, p)
        audience = self._stage("co_audience", lambda: pairs), self._stage("audience_sizes", lambda: sizes)
        labels = self._stage(
            "leanings", lambda: channel_label_daily(channel_leaning(src["channel_relations"], p.anchor, p.start, p.end))
        )
        dataset = enrich_edges(edges, p, labels=labels, stats=stats, audience=audience).select(*DATASET_COLUMNS)
        return export_snapshot(self.spark, dataset, self.root, self.fmt, self.run_time)


def recommendation_export_resume_job(
    spark: SparkSession, root: str, output_root: str | None = None, run_time=None, **kw
) -> DataFrame:
    """Run (or finish) the staged export and return the snapshot read back."""
    params, _ = _export_params(kw)
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    out_root = _output_root(spark, output_root)
    path = StagedExport(spark, load_inputs(spark, root), params, out_root, run_time).run()
    return read_snapshot(spark, path)


# ---------------------------------------------------------------- incremental tables


def _day_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def stored_partitions(spark: SparkSession, table: str) -> set[str]:
    """The partition values (ISO days, mostly) that a table has, those without rows included."""
    fs, p = _fs(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return {unquote(name.partition("=")[2]) for name in names if "=" in name and not name.startswith(".")}


def partition_files(spark: SparkSession, table: str, column: str, value) -> set[str]:
    """The names of the files in one partition of a table; none if there is no such partition."""
    fs, p = _fs(spark, os.path.join(table, f"{column}={value}"))
    return {s.getPath().getName() for s in fs.listStatus(p)} if fs.exists(p) else set()


def replace_partitions(df: DataFrame, table: str, column: str, values: list) -> None:
    """Make ``df`` the rows of exactly the given partitions of ``table``; one without rows becomes empty.

    Spark replaces each partition that has rows as a whole once all are
    written. Any Parquet reader sees each row once. The rows are written once;
    ``df`` must not read ``table``.
    """
    spark = df.sparkSession
    before = {value: partition_files(spark, table, column, value) for value in values}
    rows = df.where(F.col(column).isin(values))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy(column).parquet(table)
    for value in values:
        if partition_files(spark, table, column, value) == before[value]:  # new files have new names, so it got no rows
            spark.createDataFrame([], df.drop(column).schema).write.mode("overwrite").parquet(os.path.join(table, f"{column}={value}"))


def refresh_dataset_days(spark: SparkSession, src: dict[str, DataFrame], params: DatasetParams, table: str, first, last) -> None:
    """Write the dataset rows of days [first, last] into their partitions of ``table``.

    Every day is computed with the full parameters (the trailing window
    still reaches window_days-1 share days back, statistics still see the
    whole history), so a day's rows equal the full dataset's rows for that
    day. With an offset, the audience of a day comes from the window that the
    full range labels with that day; days outside those labels have none.
    """
    first, last = as_date(first), as_date(last)
    shift = dt.timedelta(days=params.offset_days)
    from_day, to_day = max(first - shift, params.start), min(last - shift, params.end)
    edges, _, labels, stats = dataset_parts(src, params.with_(start=first, end=last))
    window = params.with_(start=min(from_day, to_day), end=to_day)
    shares = user_channel_shares(
        src["user_urls"], src["resolved_urls"], src["videos"], window.share_first, window.share_last, params.host, params.param
    )
    if from_day > to_day:
        shares = shares.where(F.lit(False))
    ds = assemble(cut_lineage(edges, "recommendation-edges"), shares, labels, stats, window)
    replace_partitions(ds, table, "recommendation_date", _day_range(first, last))


def refresh_dataset_table(
    spark: SparkSession, src: dict[str, DataFrame], params: DatasetParams, table: str, days_per_run: int = 1, rerun: bool = False
) -> None:
    """Bring a stored dataset table up to date for [start, end], run by run.

    Finished days are reused, or computed again with ``rerun``; the others
    are computed in runs of up to ``days_per_run`` consecutive days. A daily
    schedule finds one new day and writes that; longer runs only serve to
    fill a new table. The rows are the same for any length.
    """
    done = set() if rerun else stored_partitions(spark, table)
    todo = [d for d in _day_range(params.start, params.end) if d.isoformat() not in done]
    for chunk in _runs(todo, days_per_run):
        with run_folder(spark, "dataset-days"):
            refresh_dataset_days(spark, src, params, table, chunk[0], chunk[-1])


def dataset_daily_incremental_job(
    spark: SparkSession, root: str, table: str | None = None, days_per_run: int = 31, **kw
) -> DataFrame:
    """Fill or refresh the stored dataset table over the range, a month at a time, then read it back."""
    params, _ = _export_params(kw)
    table = table or fresh_dir(spark, "dataset-table")
    refresh_dataset_table(spark, load_inputs(spark, root), params, table, days_per_run)
    return read_day_table(spark, table, params.start, params.end, DATASET_SCHEMA, "recommendation_date")


def _runs(days: list[dt.date], size: int) -> list[list[dt.date]]:
    """Split days into runs of consecutive days of at most ``size``."""
    out: list[list[dt.date]] = []
    for d in days:
        if out and len(out[-1]) < size and (d - out[-1][-1]).days == 1:
            out[-1].append(d)
        else:
            out.append([d])
    return out


def read_partitions(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A table written by ``replace_partitions``, with its columns in the declared order."""
    if not stored_partitions(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.names)


def read_day_table(spark: SparkSession, table: str, first, last, schema: T.StructType, day_col: str) -> DataFrame:
    """The days from first to last of a table with one partition per day."""
    return read_partitions(spark, table, schema).where(F.col(day_col).between(F.lit(as_date(first)), F.lit(as_date(last))))


CO_AUDIENCE_SCHEMA = T.StructType(
    [
        T.StructField("creation_date", T.DateType()),
        T.StructField("channel_1", S),
        T.StructField("channel_2", S),
        T.StructField("common_users_count", L),
    ]
)


def append_co_audience_days(
    spark: SparkSession, src: dict[str, DataFrame], params: DatasetParams, table: str, days_per_step: int = 1, rerun: bool = False
) -> None:
    """Append each day's trailing-window co-audience to a day-partitioned table.

    Days d run from start to end in order, in steps of up to
    ``days_per_step`` days; a step counts once for all its days, then writes
    their partitions creation_date = d+offset one after the other. A restart resumes at the first day without a
    partition; ``rerun`` replaces finished days too. The table is created on
    the first write, for which longer steps save time.
    """
    done = set() if rerun else stored_partitions(spark, table)
    shift = dt.timedelta(days=params.offset_days)
    todo = [d for d in _day_range(params.start, params.end) if (d + shift).isoformat() not in done]
    for chunk in _runs(todo, days_per_step):
        p = params.with_(start=chunk[0], end=chunk[-1])
        with run_folder(spark, "co-audience-days"):
            shares = user_channel_shares(
                src["user_urls"], src["resolved_urls"], src["videos"], p.share_first, p.share_last, p.host, p.param
            )
            # A day's rows are listed when it is written; sorted by channel, they take few bytes.
            segments = ordered_co_audience_segments(shares, p).repartition("item_1").sortWithinPartitions("item_1", "item_2")
            segments = cut_lineage(segments, "co-audience-segments")
            for day in (d + shift for d in chunk):
                rows = segments.where(F.lit(day).between(F.col("lo"), F.col("hi"))).select(
                    F.lit(day).alias("creation_date"),
                    F.col("item_1").alias("channel_1"),
                    F.col("item_2").alias("channel_2"),
                    F.col("common_users_count").cast("long"),
                )
                replace_partitions(rows, table, "creation_date", [day])


def co_audience_daily_append_job(
    spark: SparkSession, root: str, table: str | None = None, days_per_step: int = 16, **kw
) -> DataFrame:
    """Run the day-by-day co-audience append over the range and read the table back."""
    params, _ = _export_params(kw)
    table = table or fresh_dir(spark, "co-audience-table")
    append_co_audience_days(spark, load_inputs(spark, root), params, table, days_per_step)
    return read_day_table(spark, table, params.label_first, params.label_last, CO_AUDIENCE_SCHEMA, "creation_date")
