"""Repairing the source tables, so that a repeated key no longer stops a whole export.

Of rows that are equal in every column one is kept. Rows that then still
share a key contradict each other, and nothing says which is right, so all of
them go. What is removed is stored with its table and reason; the sources
themselves are only read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolens.session import cut_lineage, fresh_dir
from recolens.sources.tables import SOURCE_SCHEMAS, source_path

# The columns that tell the rows of a table apart. The other tables have no key.
SOURCE_KEYS = {
    "related_videos": ["creation_date", "relatedToVideoId", "rank"],
    "videos": ["id"],
    "categories": ["id"],
    "channel_snapshots": ["creation_date", "id"],
}
COPIES_PER_STEP = 10_000


def judge_rows(table: DataFrame, key: list[str]) -> DataFrame:
    """(row, copies, conflicting): each different row of a table once.

    Two rows conflict if all parts of the key are equal; a key with a NULL
    part never conflicts. Copies are counted before the shuffle, and a key
    that very many rows share is one row of the join's other side.
    """
    rows = table.select(F.struct("*").alias("row")).groupBy("row").agg(F.count("*").alias("copies"))
    if not key:
        return rows.withColumn("conflicting", F.lit(False))
    rows = cut_lineage(rows, "different-rows")
    parts = [F.col("row")[k].alias(f"key_{i}") for i, k in enumerate(key)]
    names = [f"key_{i}" for i in range(len(key))]
    shared = rows.select(*parts).dropna().groupBy(*names).count().where("count > 1").select(*names, F.lit(True).alias("conflicting"))
    judged = rows.select("*", *parts).join(shared, names, "left")
    return judged.select("row", "copies", F.coalesce("conflicting", F.lit(False)).alias("conflicting"))


def removed_rows(judged: DataFrame) -> DataFrame:
    """Every removed row as often as it was removed, with the reason: 'repeated' or 'conflicting'."""
    spare = F.col("copies") - 1
    # In two steps, so that no list of copies grows with their number.
    steps = judged.where("copies > 1").select("row", spare.alias("spare"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((spare - 1) / COPIES_PER_STEP))).alias("step"))
    here = F.least(F.lit(COPIES_PER_STEP).cast("bigint"), F.col("spare") - F.col("step") * COPIES_PER_STEP)
    repeated = steps.select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), here))).select("row", F.lit("repeated").alias("reason"))
    return repeated.union(judged.where("conflicting").select("row", F.lit("conflicting").alias("reason")))


def repair_table(table: DataFrame, key: list[str], kept_path: str, quarantine_path: str) -> DataFrame:
    """Write a table's kept rows, in its own schema, and its removed ones (row, reason); return the counts as one row."""
    judged = cut_lineage(judge_rows(table, key), "judged-rows")
    judged.where("not conflicting").select("row.*").write.parquet(kept_path)
    removed_rows(judged).write.parquet(quarantine_path)
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    conflicting = F.col("conflicting").cast("bigint")
    return judged.agg(
        total(F.col("copies")).alias("input_rows"), total(F.col("copies") - 1).alias("repeated_rows"),
        total(conflicting).alias("conflicting_rows"), total(1 - conflicting).alias("kept_rows"),
    )


def source_repair_job(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Repair all seven source tables; one row of counts per table.

    ``output_root``/kept is a source folder for the other jobs. The removed
    rows are in ``output_root``/quarantine, in one folder per table, named
    table_name=<table>.
    """
    out = output_root or fresh_dir(spark, "repaired-sources")
    report = None
    for name in SOURCE_SCHEMAS:
        table = spark.read.parquet(source_path(root, name))
        counts = repair_table(table, SOURCE_KEYS.get(name, []), source_path(os.path.join(out, "kept"), name), os.path.join(out, "quarantine", f"table_name={name}"))
        counts = counts.select(F.lit(name).alias("table_name"), "*")
        report = counts if report is None else report.union(counts)
    return report
