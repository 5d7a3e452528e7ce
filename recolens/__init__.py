"""recolens: recommendation, audience and channel analytics on Spark.

The library turns raw crawls of "related videos" lists, links posted by
microblog users, a daily classification of channels and daily channel
counters into one analysis-ready dataset: a row per (day, seed video, rank)
recommendation with facts about both videos and both channels.

Layout
------
sources    declared schemas and readers of the seven source tables
functions  column expressions (URL parsing, cleaning rules, labels)
operators  reusable DataFrame operators (role joins, key checks, trailing
           windows of distinct users, counter deltas, top-k, sketches)
plans      the jobs: edges, shares, audience, leaning, statistics, the
           dataset, its export and the reports built on them
streaming  Structured Streaming versions of the incremental jobs
"""

from recolens.params import DatasetParams

__all__ = ["DatasetParams"]
