"""Parameters shared by the jobs, with the defaults of the published dataset."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


def as_date(value: str | dt.date) -> dt.date:
    """Accept an ISO day string or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class DatasetParams:
    """Everything that shapes the recommendation dataset.

    start, end      inclusive recommendation days
    window_days     length T of the trailing share window (days)
    offset_days     shift between a recommendation day and its window label
    host, param     the video page host and the query parameter naming the video
    anchor          channel the political classification is anchored on
    """

    start: dt.date = dt.date(2019, 10, 20)
    end: dt.date = dt.date(2020, 2, 20)
    window_days: int = 60
    offset_days: int = 0
    host: str = "www.video.example"
    param: str = "v"
    anchor: str = "UCo0Z_DPFbTZAbuMzMXgduhE"

    def __post_init__(self):
        object.__setattr__(self, "start", as_date(self.start))
        object.__setattr__(self, "end", as_date(self.end))
        if self.start > self.end:
            raise ValueError(f"start {self.start} is after end {self.end}")
        if int(self.window_days) < 1:
            raise ValueError(f"window_days must be at least 1, got {self.window_days}")

    def with_(self, **changes) -> "DatasetParams":
        return replace(self, **changes)

    @property
    def label_first(self) -> dt.date:
        """First window label, start + offset."""
        return self.start + dt.timedelta(days=self.offset_days)

    @property
    def label_last(self) -> dt.date:
        """Last window label, end + offset."""
        return self.end + dt.timedelta(days=self.offset_days)

    @property
    def share_first(self) -> dt.date:
        """First share day any window reads: start + offset - (T - 1)."""
        return self.label_first - dt.timedelta(days=self.window_days - 1)

    @property
    def share_last(self) -> dt.date:
        """Last share day any window reads: end + offset."""
        return self.label_last
