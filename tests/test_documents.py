"""Parsing landed documents: fixed schema, quarantine, first landings only."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from eventlake.plans.documents import merge_landed_documents, parse_feed_documents

from eventlake.schema import FEATURE_ROW_SCHEMA, RAW_DOCUMENT_SCHEMA


def test_parse_quarantine_and_relandings(spark):
    t0 = dt.datetime(2020, 1, 2, 3, 0)
    later = dt.datetime(2020, 1, 5, 3, 0)
    # Made-up landed bodies for the test, including broken ones.
    good = (
        '{"type":"FeatureCollection","metadata":{"count":2},"features":['
        '{"type":"Feature","id":"ab1","properties":{"mag":2.5,"time":1577934000000,'
        '"updated":1577935000000,"net":"ab","ids":",ab1,cd9,","sources":",ab,cd,",'
        '"types":",origin,","magError":0.1},"geometry":{"type":"Point","coordinates":[10.5,-3.25,7.0]}},'
        '{"type":"Feature","id":"ab2","properties":{"mag":null,"time":1577934500000,'
        '"place":"Z\\u00fcrich"},"geometry":{"type":"Point","coordinates":[1.0,2.0]}},'
        '{"type":"Feature","id":"ab3","properties":{"mag":1},"geometry":null}],"bbox":[0,0,0]}'
    )
    rows = [
        (1, t0, "landing/a/1.geojson", good),
        (1, later, "landing/a/1.geojson", '{"features":[]}'),
        (2, t0, "landing/a/2.geojson", "<html><body>Service unavailable</body></html>"),
        (3, t0, "landing/a/3.geojson", '{"type":"FeatureCollection","features":[{"id":"x"'),
        (4, t0, "landing/a/4.geojson", '{"type":"FeatureCollection","features":[]}'),
        (5, t0, "landing/a/5.geojson", '{"type":"FeatureCollection","metadata":{}}'),
        (6, t0, "landing/a/6.geojson", good + " trailing"),
        (7, t0, "landing/a/7.geojson", good + "}"),
        (8, t0, "landing/a/8.geojson", good + "," + good),
        (9, t0, "landing/a/9.geojson", None),
    ]
    raw = spark.createDataFrame(
        rows, "doc_id long, landed_at timestamp_ntz, path string, body string"
    )
    qpath = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "q")
    out = {r.pos: r for r in parse_feed_documents(raw, qpath).collect()}
    assert sorted(out) == [0, 1, 2]
    assert out[0].id == "ab1" and out[0].mag == 2.5 and out[0].depth == 7.0
    assert out[0].sources == ",ab,cd," and out[0].longitude == 10.5
    assert out[1].mag is None and out[1].depth is None and out[1].latitude == 2.0
    assert out[2].longitude is None and out[2].mag == 1.0
    quarantined = sorted(r.doc_id for r in spark.read.parquet(qpath).collect())
    assert quarantined == [2, 3, 5, 6, 7, 8, 9]


def test_merge_inserts_updates_and_keeps(spark, tmp_path):
    def feature(event_id, updated, mag):
        return {"type": "Feature", "id": event_id, "properties": {"updated": updated, "mag": mag}, "geometry": None}

    def stored_row(event_id, doc_id, updated, mag):
        return json.dumps({"doc_id": doc_id, **feature(event_id, updated, mag)})

    # Made-up events for the test: ties, missing times, repeats and a missing id.
    lines = [
        stored_row("a", 1, 10, 1.0), stored_row("a", 2, 20, 2.0), stored_row("b", 1, 10, 1.0),
        stored_row("c", 1, None, 1.0), stored_row("d", 1, None, 1.0), stored_row("untouched", 1, 5, 1.0),
    ]
    path = tmp_path / "stored.json"
    path.write_text("\n".join(lines))
    stored = spark.read.schema(FEATURE_ROW_SCHEMA).json(str(path))
    t = dt.datetime(2020, 1, 1)
    first = [feature("a", 20, 9.0), feature("b", 11, 3.0), feature("b", 11, 4.0), feature("c", 0, 5.0), feature(None, 1, 1.0)]
    second = [feature("d", None, 6.0), feature("new", None, 7.0), feature("b", 11, 8.0)]
    body = lambda features: json.dumps({"type": "FeatureCollection", "features": features})
    raw = spark.createDataFrame(
        [(7, t, "p", body(first)), (7, t, "q", body(second)), (6, t, "p", body(second)), (8, t, "p", "<html>")],
        RAW_DOCUMENT_SCHEMA,
    )
    report = merge_landed_documents(stored, raw, str(tmp_path / "one"))
    got = {r.id: (r.action, r.doc_id, r.mag) for r in report.collect()}
    assert got == {
        "a": ("keep", 2, 2.0), "b": ("update", 7, 4.0), "c": ("update", 7, 5.0),
        "d": ("keep", 1, 1.0), "new": ("insert", 6, 7.0),
    }
    current = spark.read.parquet(str(tmp_path / "one" / "current_events"))
    assert current.count() == 6
    assert spark.read.parquet(str(tmp_path / "one" / "features_without_id")).count() == 1
    assert [r.doc_id for r in spark.read.parquet(str(tmp_path / "one" / "unreadable_documents")).collect()] == [8]
    again = merge_landed_documents(current, raw, str(tmp_path / "two"))
    assert {r.action for r in again.collect()} == {"keep"}
    after = spark.read.parquet(str(tmp_path / "two" / "current_events"))
    assert after.drop("action").exceptAll(current.drop("action")).count() == 0
