"""The corpus tables that the jobs of this package read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` (a Parquet file or folder) of a source folder, whole."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
