"""Data-quality profile of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recolens.sources.tables import SOURCE_SCHEMAS, read_source

# Spellings of "missing" that the jobs repair.
SENTINELS = ["NULL", "Null Value"]
# Unicode White_Space: tab to carriage return, next line, and the separators.
WHITE_SPACE = "[\\t-\\r\\x{85}\\p{Z}]"


def string_columns(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of string columns and string struct fields (arrays excluded)."""
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StringType):
            out.append(path)
        elif isinstance(f.dataType, T.StructType):
            out.extend(string_columns(f.dataType, f"{path}."))
    return out


def profile_table(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: rows, NULL, '', white-space-edged and sentinel values.

    All columns of a table are profiled in one pass (a global aggregate
    combined per partition), then turned into rows.
    """
    aggs = [F.count(F.lit(1)).alias("table_rows")]
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.count_if(v == F.lit("")).alias(f"e{i}"),
            F.count_if((v != F.lit("")) & v.rlike(f"^{WHITE_SPACE}|{WHITE_SPACE}$")).alias(f"w{i}"),
            F.count_if(v.isin(SENTINELS)).alias(f"s{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f"{table}.{c}").alias("column_name"),
                    F.col(f"n{i}").alias("null_values"),
                    F.col(f"e{i}").alias("empty_values"),
                    F.col(f"w{i}").alias("edged_values"),
                    F.col(f"s{i}").alias("sentinel_values"),
                )
                for i, c in enumerate(columns)
            ]
        )
    ).alias("r")
    return one.select("table_rows", rows).select(
        "r.column_name",
        F.col("table_rows").cast("long"),
        F.col("r.null_values").cast("long").alias("null_values"),
        F.col("r.empty_values").cast("long").alias("empty_values"),
        F.col("r.edged_values").cast("long").alias("edged_values"),
        F.col("r.sentinel_values").cast("long").alias("sentinel_values"),
    )


def missing_value_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value profile of every string column of the seven sources."""
    parts = [
        profile_table(read_source(spark, root, t), t, string_columns(schema)) for t, schema in SOURCE_SCHEMAS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
