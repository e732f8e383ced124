"""Requesting, landing and loading in one job, also across stops and second runs."""

from __future__ import annotations

import pytest

from eventlake.plans import sync
from eventlake.plans.warehouse import Warehouse, load_event_warehouse
from eventlake.sources.feed import replay_answers
from eventlake.sources.tables import feed_responses, fetch_log, known_sources, known_types, quake_features
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sync_matches_reference_sql(spark, scale):
    d = data_dir(scale)
    assert_same(sync.run_sync_event_feed(spark, d), d, sync.SYNC_EVENT_FEED_SQL)


def test_second_run_requests_failed_windows_only_and_a_stopped_one_is_finished(spark, tmp_path, monkeypatch):
    d = data_dir("sf0.001")
    log, responses = fetch_log(spark, d), feed_responses(spark, d)
    feed = quake_features(spark, d), log, known_sources(spark, d), known_types(spark, d)
    wh = load_event_warehouse(spark, *feed, str(tmp_path / "warehouse"))
    windows, requested = sync.unanswered_windows(responses, log), []

    def request(pending):
        requested.append({r.doc_id for r in pending.select("doc_id").collect()})
        return replay_answers(pending, responses)

    def run():
        return {r.doc_id: r for r in sync.sync_event_feed(wh, windows, request, str(tmp_path)).collect()}

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:  # the answers are stored, but not loaded
        patched.setattr(sync, "load_batches", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run()
    first = run()
    assert len(requested) == 1 and set(first) == requested[0]
    assert sum(r.events_added for r in first.values()) > 0
    events = wh.tables()["properties"].count()
    second = run()
    assert set(second) == requested[1] == {i for i, r in first.items() if r.outcome == "failed"}
    assert all(r.outcome == "failed" and r.requests == first[i].requests for i, r in second.items())
    pids = [r.pid for r in Warehouse(spark, wh.root).tables()["properties"].select("pid").collect()]
    assert sorted(pids) == list(range(1, events + 1))
