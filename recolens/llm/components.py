"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recolens.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """For each end of the edges (a, b), the smallest vertex of its component, as (vertex, component).

    Every round gives a vertex the smallest label among its neighbours, then
    the label of that label, so chains shorten by more than half. Rounds go
    on until no label changes.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("vertex"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["vertex"]).groupBy("a").agg(F.min("component").alias("near"))
        nearest = labels.join(near, labels["vertex"] == near["a"]).select("vertex", "component", F.least("component", "near").alias("near"))
        top = labels.select(F.col("vertex").alias("near"), F.col("component").alias("top"))
        following = nearest.join(top, "near", "left").select("vertex", "component", F.least("near", "top").alias("next"))
        stored = cut_lineage(following, "labels")
        labels = stored.select("vertex", F.col("next").alias("component"))
        if stored.where("component <> next").isEmpty():
            return labels
