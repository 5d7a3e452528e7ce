"""A small hand-worked case: seven source tables with every rule exercised once.

All rows are made up for the tests. Parameters: start 2024-01-03, end
2024-01-04, a 3-day window, offset 0, anchor channel 'A'.
"""

from __future__ import annotations

import datetime as dt

from recolens.params import DatasetParams
from recolens.sources.tables import SOURCE_SCHEMAS

D = dt.date
PARAMS = DatasetParams(start="2024-01-03", end="2024-01-04", window_days=3, anchor="A")

CATEGORIES = [("10", "News"), ("20", "Music"), ("NULL", "Null Value")]
VIDEOS = [
    ("v1", "2023-12-01", "A", "10"),
    ("v2", "2023-12-02", "B", None),  # no category: kept through the sentinel row
    ("v3", "", "", "10"),  # both blank: both become NULL
    ("v4", "", "C", "20"),  # one blank: left alone
    ("v5", "2023-12-05", "B", "99"),  # unknown category: edges dropped, shares kept
]
RELATED = [
    (D(2024, 1, 2), "v1", "v2", 1),  # before the range
    (D(2024, 1, 3), "v1", "v2", 1),
    (D(2024, 1, 3), "v1", "v3", 2),
    (D(2024, 1, 3), "v1", "v5", 3),
    (D(2024, 1, 3), "v1", "v9", 4),  # v9 has no metadata
    (D(2024, 1, 4), "v1", "v2", 1),
    (D(2024, 1, 4), "v2", "v4", 1),
    (D(2024, 1, 4), "v2", "v2", 2),
]
RESOLVED = [
    ("s1", "https://www.video.example/watch?v=v1"),
    ("s2", "https://www.video.example/watch?t=5&v=v2#top"),
    ("s3", "https://m.video.example/watch?v=v2"),  # other host
    ("s4", "not a url"),
    ("s5", "https://www.video.example/watch?v=v5"),
    ("s6", "https://www.video.example/watch?v=v4"),
]
USER_URLS = [
    ("1", "s1", D(2024, 1, 1)),  # first day of the 01-03 window, expired on 01-04
    ("1", "s2", D(2024, 1, 3)),
    ("1", "s5", D(2024, 1, 3)),  # one channel, one day
    ("2", "s1", D(2024, 1, 2)),
    ("2", "s1", D(2024, 1, 4)),  # counted once
    ("2", "s3", D(2024, 1, 3)),
    ("3", "s2", D(2024, 1, 4)),
    ("3", "s4", D(2024, 1, 4)),
    ("3", "s7", D(2024, 1, 4)),  # never resolved
    ("4", "s1", D(2023, 12, 31)),  # one day too early
    ("4", "s6", D(2024, 1, 4)),
]
RELATIONS = [
    (D(2024, 1, 3), "A", "A", "IDENTITY"),
    (D(2024, 1, 3), "B", "A", "OPPOSITION"),
    (D(2024, 1, 4), "A", "A", "IDENTITY"),
    (D(2024, 1, 4), "B", "A", "KINSHIP"),
    (D(2024, 1, 4), "B", "A", "OPPOSITION"),  # conflict
    (D(2024, 1, 4), "C", "A", "NEUTRAL"),  # ignored
    (D(2024, 1, 4), "C", "B", "KINSHIP"),  # other anchor, ignored
]
SNAPSHOTS = [
    (D(2024, 1, 2), "A", 100, 10, 1, 0),  # outside the range, but the base for 01-03
    (D(2024, 1, 3), "A", 130, 9, 1, None),
    (D(2024, 1, 4), "A", 120, 12, 2, 5),
    (D(2024, 1, 1), "B", 3000000000, 5, 7, 1),
    (D(2024, 1, 4), "B", 3000000050, 5, 8, 3),  # gap
    (D(2024, 1, 4), "C", 40, 4, 4, 4),  # first snapshot
]


def sources(spark, videos=VIDEOS, categories=CATEGORIES, snapshots=SNAPSHOTS, related=RELATED):
    """The seven source DataFrames in their declared schemas."""
    s = SOURCE_SCHEMAS
    return {
        "categories": spark.createDataFrame(categories, s["categories"]),
        "videos": spark.createDataFrame([(i, (p, c, k, None, None)) for i, p, c, k in videos], s["videos"]),
        "related_videos": spark.createDataFrame([(d, a, (b,), r) for d, a, b, r in related], s["related_videos"]),
        "resolved_urls": spark.createDataFrame(RESOLVED, s["resolved_urls"]),
        "user_urls": spark.createDataFrame(
            [(i, u, url, dt.datetime(d.year, d.month, d.day, 12), d) for i, (u, url, d) in enumerate(USER_URLS)],
            s["user_urls"],
        ),
        "channel_relations": spark.createDataFrame(RELATIONS, s["channel_relations"]),
        "channel_snapshots": spark.createDataFrame(
            [(d, c, (a, b, e, f)) for d, c, a, b, e, f in snapshots], s["channel_snapshots"]
        ),
    }


EXPECTED_SHARES = {
    ("1", "A", D(2024, 1, 1)),
    ("1", "B", D(2024, 1, 3)),
    ("2", "A", D(2024, 1, 2)),
    ("2", "A", D(2024, 1, 4)),
    ("3", "B", D(2024, 1, 4)),
    ("4", "C", D(2024, 1, 4)),
}
EXPECTED_CO_AUDIENCE = {
    (D(2024, 1, 3), "A", "A", 2),
    (D(2024, 1, 3), "A", "B", 1),
    (D(2024, 1, 3), "B", "A", 1),
    (D(2024, 1, 3), "B", "B", 1),
    (D(2024, 1, 4), "A", "A", 1),
    (D(2024, 1, 4), "B", "B", 2),
    (D(2024, 1, 4), "C", "C", 1),
}
EXPECTED_LEANING = [
    (D(2024, 1, 3), "A", "RIGHT"),
    (D(2024, 1, 3), "B", "LEFT"),
    (D(2024, 1, 4), "A", "RIGHT"),
    (D(2024, 1, 4), "B", "RIGHT"),
    (D(2024, 1, 4), "B", "LEFT"),
]
# (day, channel, view, cum view, subscriber, cum subscriber, video, cum video, comment, cum comment)
EXPECTED_STATS = {
    (D(2024, 1, 3), "A", 30, 130, 0, 9, 0, 1, 0, None),
    (D(2024, 1, 4), "A", 0, 120, 3, 12, 1, 2, 0, 5),
    (D(2024, 1, 4), "B", 50, 3000000050, 0, 5, 1, 8, 2, 3),
    (D(2024, 1, 4), "C", 0, 40, 0, 4, 0, 4, 0, 4),
}
# date, seed, rank, rec, seed channel, rec channel, rec published, seed category, rec category,
# seed users, rec users, common users, seed leaning, rec leaning, seed views, rec views, rec cum views
EXPECTED_DATASET = {
    (D(2024, 1, 3), "v1", 1, "v2", "A", "B", "2023-12-02", "News", None, 2, 1, 1, "RIGHT", "LEFT", 30, None, None),
    (D(2024, 1, 3), "v1", 2, "v3", "A", None, None, "News", "News", 2, None, None, "RIGHT", None, 30, None, None),
    (D(2024, 1, 4), "v1", 1, "v2", "A", "B", "2023-12-02", "News", None, 1, 2, None, "RIGHT", "LEFT", 0, 50, 3000000050),
    (D(2024, 1, 4), "v2", 1, "v4", "B", "C", "", None, "Music", 2, 1, None, "LEFT", None, 50, 0, 40),
    (D(2024, 1, 4), "v2", 2, "v2", "B", "B", "2023-12-02", None, None, 2, 2, 2, "LEFT", "LEFT", 50, 50, 3000000050),
}
DATASET_CHECKED = [
    "recommendation_date",
    "seed_video_id",
    "rank",
    "recommended_video_id",
    "seed_channel_id",
    "recommended_channel_id",
    "recommended_published_at",
    "category_seed",
    "category_recommended",
    "seed_user_count",
    "recommended_user_count",
    "common_user_count",
    "seed_political_leaning",
    "recommended_political_leaning",
    "seed_view_count",
    "recommended_view_count",
    "recommended_cumulative_view_count",
]
