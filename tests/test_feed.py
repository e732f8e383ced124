"""The window fetcher: retries with linear back-off, one row per attempt."""

from __future__ import annotations

import datetime as dt

from eventlake.plans.fetching import plan_feed_requests
from eventlake.sources.feed import fetch_and_land, fetch_windows


def test_retries_until_success_with_growing_waits(spark):
    windows = spark.createDataFrame(
        [
            (1, dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1), "feed://1"),
            (2, dt.datetime(2020, 2, 1), dt.datetime(2020, 3, 1), "feed://2"),
            (3, dt.datetime(2020, 3, 1), dt.datetime(2020, 4, 1), "feed://3"),
        ],
        "doc_id long, window_start timestamp_ntz, window_end timestamp_ntz, request_url string",
    )

    # Made-up answers for the test: window 1 succeeds at once, window 2 after a
    # timeout and a 503, window 3 never.
    def fake(window, attempt):
        if window["doc_id"] == 1:
            return 200, '{"features":[]}', None
        if window["doc_id"] == 2:
            return {1: (None, None, "timeout"), 2: (503, None, "busy")}.get(
                attempt, (200, '{"features":[]}', None)
            )
        return 500, None, "error"

    rows = fetch_windows(windows, fake, max_attempts=3, base_wait_seconds=0.0).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    assert [r.status for r in sorted(by_doc[1], key=lambda r: r.attempt)] == [200]
    assert [r.status for r in sorted(by_doc[2], key=lambda r: r.attempt)] == [None, 503, 200]
    assert [r.status for r in sorted(by_doc[3], key=lambda r: r.attempt)] == [500, 500, 500]
    assert all(r.body is None for r in by_doc[3])


def test_back_off_is_linear():
    from eventlake.sources.feed import _fetcher
    import pandas as pd

    waits = []
    run = _fetcher(lambda w, a: (500, None, "x"), 4, 30.0, waits.append)
    frame = pd.DataFrame(
        [{"doc_id": 1, "window_start": None, "window_end": None, "request_url": "u"}]
    )
    out = list(run(iter([frame])))
    assert waits == [30.0, 60.0, 90.0]
    assert len(out[0]) == 4


def test_planned_requests_are_fetched_and_landed_once(spark, tmp_path):
    day = dt.datetime
    log = spark.createDataFrame(
        [
            (5, day(2020, 1, 1), day(2020, 2, 1), 1, day(2020, 5, 1), 200),
            (6, day(2020, 2, 1), day(2020, 3, 1), 2, day(2020, 5, 1), 503),
        ],
        "doc_id long, window_start timestamp_ntz, window_end timestamp_ntz, attempt int,"
        " requested_at timestamp_ntz, status int",
    )
    planned = plan_feed_requests(spark, log, dt.date(2020, 1, 1), dt.date(2020, 3, 15))
    rows = {r.doc_id: r for r in planned.collect()}
    assert sorted(rows) == [6, 7]
    assert rows[6].attempt == 3 and rows[6].not_before == day(2020, 5, 1, 0, 1)
    assert rows[7].window_end == day(2020, 3, 15) and rows[7].not_before is None
    assert rows[7].request_url.endswith("starttime=1583020800000&endtime=1584230400000")

    # Made-up answers for the test: the first run reaches only one window.
    def fails_for_7(window, attempt):
        return (200, "{}", None) if window["doc_id"] == 6 else (503, None, "busy")

    def answers(window, attempt):
        return 200, "{}", None

    options = {"max_attempts": 2, "base_wait_seconds": 0.01}
    first = fetch_and_land(planned, str(tmp_path), fails_for_7, **options)
    assert [r.doc_id for r in first.collect()] == [6]
    for _ in range(2):
        again = fetch_and_land(planned, str(tmp_path), answers, **options)
        assert sorted(r.doc_id for r in again.collect()) == [6, 7]
    attempts = spark.read.parquet(str(tmp_path / "attempts"))
    assert sorted((r.doc_id, r.attempt) for r in attempts.collect()) == [(6, 3), (7, 1), (7, 2), (7, 3)]


def test_broken_connections_are_failed_attempts():
    import http.client
    import urllib.request
    from unittest.mock import patch

    from eventlake.sources.feed import http_fetch

    broken = [http.client.RemoteDisconnected("closed"), ConnectionResetError("reset"), http.client.IncompleteRead(b"{")]
    for error in broken:
        with patch.object(urllib.request, "urlopen", side_effect=error):
            status, body, text = http_fetch({"request_url": "http://feed.invalid"}, 1)
        assert (status, body) == (None, None) and text


def test_first_try_waits_until_it_is_due():
    import pandas as pd

    from eventlake.sources.feed import _fetcher

    clock, waits = dt.datetime(2020, 5, 1), []
    run = _fetcher(lambda w, a: (200, "{}", None), 4, 30.0, waits.append, lambda: clock)
    due = [clock + dt.timedelta(seconds=90), clock - dt.timedelta(seconds=90), None]
    window = {"doc_id": 1, "window_start": None, "window_end": None, "request_url": "u"}
    for not_before in due:
        list(run(iter([pd.DataFrame([{**window, "not_before": not_before}])])))
    assert waits == [90.0]


def test_data_source_asks_for_the_filtered_months_only(spark, tmp_path):
    import json

    from eventlake.sources.event_feed import event_feed

    folder = str(tmp_path)

    def fetch(window, attempt):  # made-up answers for the test; February succeeds at the second try
        start = window["window_start"]
        with open(f"{folder}/{start:%Y-%m-%d}.{attempt}", "w"):
            pass
        if start.month == 2 and attempt == 1:
            return 503, None, "busy"
        ms = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        features = [{"id": f"e{start.month}-{i}", "properties": {"time": ms + i * 86_400_000}} for i in range(20)]
        return 200, json.dumps({"features": features}), None

    spark.dataSource.register(event_feed(fetch, base_wait=0.01))
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    events = spark.read.format("event_feed").option("start", "2019-01-01").option("end", "2021-01-01").load()
    rows = events.where("time >= timestamp_ntz'2020-01-15' and time < timestamp_ntz'2020-03-02'").collect()
    assert len(rows) == 20 + 20 + 1
    assert sorted(p.name for p in tmp_path.iterdir()) == ["2020-01-15.1", "2020-02-01.1", "2020-02-01.2", "2020-03-01.1"]
