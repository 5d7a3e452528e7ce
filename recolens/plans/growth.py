"""Whether channels grow more after they are recommended more."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolens.params import as_date
from recolens.plans.edges import recommendation_edges_job
from recolens.plans.stats import COUNTERS, channel_daily_stats_job
from recolens.session import cut_lineage


def centred(batch: pa.RecordBatch, periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Which periods each unit was seen in, and its y and x there less their means (0 elsewhere)."""
    lists = batch.column("series")
    period, y, x = (np.asarray(c) for c in lists.flatten().flatten())
    row = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    seen, values = np.zeros((len(lists), periods)), np.zeros((2, len(lists), periods))
    seen[row, period] = 1
    values[:, row, period] = y, x
    return seen, less_means(seen, values)


def less_means(seen: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values less the mean of their unit, over the periods it was seen in."""
    return (values - (values * seen).sum(axis=2, keepdims=True) / seen.sum(axis=1)[:, None]) * seen


def slope_within(panel: DataFrame, periods: int) -> tuple[int, float | None, float | None]:
    """Number of rows, slope b and its standard error in the least-squares fit y = f(unit) + g(period) + b * x.

    ``panel`` has unit, period (0 to periods - 1), y and x, one row per unit
    and period at most. f is taken out by means. What is left are equations
    for g, one per period: tasks add up their shares of them, and only the
    sums reach the driver. Errors may go together within a unit. If f and g
    leave nothing of x, there is no slope.
    """
    series = cut_lineage(panel.groupBy("unit").agg(F.collect_list(F.struct("period", "y", "x")).alias("series")), "series").select("series")

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((periods, periods + 2))
        for batch in batches:
            if batch.num_rows:
                seen, values = centred(batch, periods)
                total[:, :periods] += np.diag(seen.sum(axis=0)) - seen.T @ (seen / seen.sum(axis=1, keepdims=True))
                total[:, periods:] += values.sum(axis=1).T
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["place", "value"])

    system = np.zeros(periods * (periods + 2))
    for place, value in series.mapInArrow(equations, "place bigint, value double").groupBy("place").agg(F.sum("value")).collect():
        system[place] = value
    system = system.reshape(periods, -1)
    effects = np.linalg.lstsq(system[:, :periods], system[:, periods:], rcond=1e-12)[0].T

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                seen, values = centred(batch, periods)
                y, x = values - less_means(seen, effects[:, None] * seen)
                sums = [seen.sum(axis=1).astype(int), (x * y).sum(axis=1), (x * x).sum(axis=1), (values[1] ** 2).sum(axis=1)]
                yield pa.RecordBatch.from_arrays([pa.array(s) for s in sums], ["n", "xy", "xx", "all"])

    sums = cut_lineage(series.mapInArrow(products, "n bigint, xy double, xx double, all double"), "unit-sums")
    n, xy, xx, before = sums.agg(*[F.sum(c) for c in sums.columns]).first()
    if not n or xx <= 1e-20 * max(before, n):
        return n or 0, None, None
    slope = xy / xx
    spread = sums.agg(F.sum((F.col("xy") - slope * F.col("xx")) ** 2)).first()[0]
    return n, slope, float(np.sqrt(spread)) / xx


def growth_panel(stats: DataFrame, recommended: DataFrame, daily: str, cumulative: str, start: dt.date) -> DataFrame:
    """A counter's gain of each channel and day beside the recommendations of the day before, both as ln(1 + n).

    Only days count on which the counter is known, and was the day before.
    ``recommended`` has channel_id, creation_date and n, the day's recommendations.
    """
    known = stats.where(F.col(cumulative).isNotNull()).select("channel_id", "creation_date", F.col(daily).alias("gain"))
    before = F.lag("creation_date").over(Window.partitionBy("channel_id").orderBy("creation_date"))
    known = known.withColumn("before", before).where(F.datediff("creation_date", "before") == 1)
    effect = recommended.select("channel_id", F.date_add("creation_date", 1).alias("creation_date"), "n")
    return known.join(effect, ["channel_id", "creation_date"], "left").select(
        F.col("channel_id").alias("unit"), F.datediff("creation_date", F.lit(start)).alias("period"),
        F.log1p("gain").alias("y"), F.log1p(F.coalesce("n", F.lit(0))).alias("x"),
    )


def recommendation_growth_effect_job(spark: SparkSession, root: str, start="2019-10-20", end="2020-02-20") -> DataFrame:
    """How much a channel's counters gain on the day after more recommendations, given its usual growth and the day's general level."""
    start, end = as_date(start), as_date(end)
    edges = recommendation_edges_job(spark, root, start, end)
    recommended = edges.groupBy(F.col("recommended_channel_id").alias("channel_id"), F.col("recommendation_date").alias("creation_date")).agg(F.count("*").alias("n"))
    recommended, stats = cut_lineage(recommended, "daily-recommendations"), cut_lineage(channel_daily_stats_job(spark, root, start, end), "daily-stats")
    found = []
    for daily, cumulative in COUNTERS.values():
        panel = growth_panel(stats, recommended, daily, cumulative, start)
        found.append((daily.removesuffix("_count"), *slope_within(panel, (end - start).days + 1)))
    return spark.createDataFrame(found, "counter string, observations bigint, coefficient double, standard_error double")
