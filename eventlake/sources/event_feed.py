"""The event feed as a Spark data source.

``spark.read.format("event_feed")`` reads events straight from the feed, without landing
them. A filter on ``time`` narrows the range that is asked for; the range is cut into
calendar months, and each is one partition and one request. Pushing filters needs the
setting ``spark.sql.python.filterPushdown.enabled``; without it the whole range between
the options ``start`` and ``end`` is requested.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Iterable, Iterator

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from eventlake.sources.feed import FEED_URL, OK, RETRY_WAIT_SECONDS, Fetch, http_fetch

EVENT_SCHEMA = "id string, time timestamp_ntz, feature string"
_EPOCH = dt.datetime(1970, 1, 1)
_STEP = dt.timedelta(microseconds=1)


def month_cuts(start: dt.datetime, end: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    """[start, end) cut at the first of each month."""
    cuts = []
    while start < end:
        following = (start.replace(day=1) + dt.timedelta(days=32)).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        cuts.append((start, min(following, end)))
        start = following
    return cuts


class EventFeedReader(DataSourceReader):
    """Reads one window per partition, with retries."""

    def __init__(self, start: dt.datetime, end: dt.datetime, fetch: Fetch, max_attempts: int, base_wait: float):
        self.start, self.end = start, end
        self.fetch, self.max_attempts, self.base_wait = fetch, max_attempts, base_wait

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if getattr(f, "attribute", None) == ("time",):
                if isinstance(f, (GreaterThanOrEqual, GreaterThan)):
                    self.start = max(self.start, f.value)
                elif isinstance(f, (LessThan, LessThanOrEqual)):
                    self.end = min(self.end, f.value + (_STEP if isinstance(f, LessThanOrEqual) else dt.timedelta()))
            yield f  # Spark checks every row again, so the range may be wider than the filter

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(window) for window in month_cuts(self.start, self.end)] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        start, end = partition.value
        low, high = ((t - _EPOCH) // dt.timedelta(milliseconds=1) for t in (start, end))
        url = f"{FEED_URL}?format=geojson&starttime={low}&endtime={high}"
        window = {"window_start": start, "window_end": end, "request_url": url}
        for attempt in range(1, self.max_attempts + 1):
            status, body, error = self.fetch(window, attempt)
            if status == OK:
                break
            if attempt == self.max_attempts:
                raise RuntimeError(f"no answer for {start} to {end}: {status} {error}")
            time.sleep(self.base_wait * attempt)
        for feature in json.loads(body)["features"]:
            at = (feature.get("properties") or {}).get("time")
            at = None if at is None else _EPOCH + dt.timedelta(milliseconds=at)
            yield feature.get("id"), at, json.dumps(feature, ensure_ascii=False)


def event_feed(fetch: Fetch = http_fetch, max_attempts: int = 5, base_wait: float = RETRY_WAIT_SECONDS) -> type[DataSource]:
    """The data source to register with ``spark.dataSource.register``."""

    class EventFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "event_feed"

        def schema(self) -> str:
            return EVENT_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            start, end = (dt.datetime.fromisoformat(self.options[name]) for name in ("start", "end"))
            return EventFeedReader(start, end, fetch, max_attempts, base_wait)

    return EventFeed
