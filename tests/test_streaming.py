"""Streaming jobs: final results equal the batch answers, across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlake.operators.commits import CommittedTables
from eventlake.plans import magnitude, quality, versions
from eventlake.schema import FEATURE_ROW_SCHEMA, RAW_DOCUMENT_SCHEMA
from eventlake.sources.tables import known_sources, known_types, quake_features, raw_documents
from eventlake.streaming import jobs
from eventlake.streaming.sources import stream_parquet
from tests.compare import assert_same, duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streams_equal_batch_answers(spark, scale):
    d = data_dir(scale)
    assert_same(jobs.run_stream_latest_versions_merge(spark, d), d, versions.LATEST_EVENT_VERSIONS_SQL)
    assert_same(jobs.run_stream_hourly_bin_counts(spark, d), d, magnitude.HOURLY_COUNTS_BY_BIN_SQL)
    assert_same(jobs.run_stream_late_row_report(spark, d), d, quality.LATE_ARRIVING_ROWS_SQL)


def _split(spark, d, parts: int, folder: str) -> list[str]:
    """Write the feature table as ``parts`` files, newest documents last."""
    f = quake_features(spark, d).withColumn("_part", F.col("doc_id") % parts)
    paths = []
    for p in range(parts):
        out = os.path.join(folder, f"part{p}")
        f.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def _stage(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(landing, os.path.basename(p) + name))


def test_restart_in_pieces_matches_whole(spark):
    d = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-restart-")
    paths = _split(spark, d, 3, os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    root = os.path.join(work, "job")
    _stage(paths[:2], landing)
    stream = stream_parquet(spark, landing, FEATURE_ROW_SCHEMA)
    jobs.stream_hourly_bin_counts(spark, stream, root)
    _stage(paths[2:], landing)
    stream = stream_parquet(spark, landing, FEATURE_ROW_SCHEMA)
    counts = jobs.stream_hourly_bin_counts(spark, stream, root)
    assert_same(counts, d, magnitude.HOURLY_COUNTS_BY_BIN_SQL)
    # A third run with nothing new changes nothing.
    again = jobs.stream_hourly_bin_counts(spark, stream_parquet(spark, landing, FEATURE_ROW_SCHEMA), root)
    assert_same(again, d, magnitude.HOURLY_COUNTS_BY_BIN_SQL)


def test_small_batches_write_their_own_rows_and_merge_now_and_then(spark, tmp_path, monkeypatch):
    """Four files in four batches; the stream stops while it merges the first three."""
    d = data_dir("sf0.001")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    _stage(_split(spark, d, 4, str(tmp_path / "parts")), landing)
    append, stops = CommittedTables.append, []

    def stopping(self, tables, load_id, *about, merged=False):
        if merged and not stops:
            stops.append(load_id)
            raise RuntimeError("stopped")
        append(self, tables, load_id, *about, merged=merged)

    def run(job):
        return job(spark, stream_parquet(spark, landing, FEATURE_ROW_SCHEMA, 1), f"{root}/{job.__name__}", merge_every=3)

    monkeypatch.setattr(CommittedTables, "append", stopping)
    for job, sql in (
        (jobs.stream_latest_versions_merge, versions.LATEST_EVENT_VERSIONS_SQL),
        (jobs.stream_hourly_bin_counts, magnitude.HOURLY_COUNTS_BY_BIN_SQL),
    ):
        stops.clear()
        with pytest.raises(Exception, match="stopped"):
            run(job)
        assert_same(run(job), d, sql)
        commits = spark.read.parquet(f"{root}/{job.__name__}/state/_commits").collect()
        assert sorted((c.load_id, c.merged) for c in commits) == [(0, False), (1, False), (2, False), (2, True), (3, False)]
    rows = spark.read.parquet(f"{root}/stream_latest_versions_merge/state/versions").groupBy("commit").count()
    ids = quake_features(spark, d).groupBy((F.col("doc_id") % 4).alias("file")).agg(F.countDistinct("id").alias("n"))
    assert rows.where("commit like 'load-3-%'").first()["count"] in {r.n for r in ids.collect()}


def test_dimension_upsert_keeps_stored_keys(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="stream-dims-")
    out = jobs.stream_dimension_upsert(
        spark,
        stream_parquet(spark, os.path.join(d, "quake_features.parquet"), FEATURE_ROW_SCHEMA),
        known_sources(spark, d),
        known_types(spark, d),
        root,
    )
    got = {(r.dimension, r.member): r.member_key for r in out.collect()}
    _, stored_s = duckdb_rows(d, "SELECT sid, sources FROM known_sources")
    _, stored_t = duckdb_rows(d, "SELECT tid, types FROM known_types")
    for k, v in stored_s:
        assert got[("sources", v)] == k
    for k, v in stored_t:
        assert got[("types", v)] == k
    _, used = duckdb_rows(
        d,
        """SELECT DISTINCT 'sources', unnest(list_filter(string_split(properties.sources, ','),
                                               lambda x: x <> '')) FROM quake_features
           UNION SELECT DISTINCT 'types', unnest(list_filter(string_split(properties.types, ','),
                                               lambda x: x <> '')) FROM quake_features""",
    )
    assert {tuple(u) for u in used} <= set(got)
    for dim, stored in (("sources", stored_s), ("types", stored_t)):
        new_keys = [k for (dd, m), k in got.items() if dd == dim and m not in {v for _, v in stored}]
        assert len(new_keys) == len(set(new_keys))
        assert all(k > max(s for s, _ in stored) for k in new_keys)


def test_landed_documents_load_once(spark):
    d = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="stream-docs-")
    docs = stream_parquet(spark, os.path.join(d, "raw_documents.parquet"), RAW_DOCUMENT_SCHEMA)
    out = jobs.stream_landed_documents(spark, docs, known_sources(spark, d), known_types(spark, d), root)
    rows = out.collect()
    pids = sorted(r.pid for r in rows)
    assert pids == list(range(1, len(rows) + 1))
    assert len({r.id for r in rows}) == len(rows)
    # Restarting from the same checkpoint loads nothing twice.
    docs = stream_parquet(spark, os.path.join(d, "raw_documents.parquet"), RAW_DOCUMENT_SCHEMA)
    again = jobs.stream_landed_documents(spark, docs, known_sources(spark, d), known_types(spark, d), root)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)
    assert raw_documents(spark, d).count() > 0


def _landed_brute_force(d: str) -> dict:
    import json

    _, docs = duckdb_rows(d, "SELECT doc_id, landed_at, path, body FROM raw_documents")
    first = {}
    for doc_id, landed, path, body in sorted(docs, key=lambda r: (r[1], r[2])):
        first.setdefault(doc_id, (landed, body))
    loaded: dict[str, tuple] = {}
    for doc_id, (landed, body) in sorted(first.items(), key=lambda kv: (kv[1][0], kv[0])):
        try:
            parsed = json.loads(body)
        except ValueError:
            continue
        if not isinstance(parsed, dict) or not isinstance(parsed.get("features"), list):
            continue
        best: dict[str, dict] = {}
        for f in parsed["features"]:
            if not isinstance(f, dict) or f.get("id") is None:
                continue
            p = f.get("properties") or {}
            u = p.get("updated")
            cur = best.get(f["id"])
            if cur is None or (u is not None and (cur["u"] is None or u > cur["u"])):
                best[f["id"]] = {"u": u, "mag": p.get("mag")}
        for i, v in best.items():
            if i not in loaded:
                loaded[i] = (doc_id, None if v["mag"] is None else float(v["mag"]))
    return loaded


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_documents_match_brute_force(spark, scale):
    d = data_dir(scale)
    root = tempfile.mkdtemp(prefix="stream-docs-bf-")
    docs = stream_parquet(spark, os.path.join(d, "raw_documents.parquet"), RAW_DOCUMENT_SCHEMA)
    out = jobs.stream_landed_documents(spark, docs, known_sources(spark, d), known_types(spark, d), root)
    got = {r.id: (r.doc_id, r.mag) for r in out.collect()}
    assert got == _landed_brute_force(d)


def test_landed_documents_recover_from_an_unreadable_start(spark):
    """An error page first, then a document with one event and one feature without an id,
    then a broken copy of that document. All bodies are made up for this test."""
    import datetime as dt
    import json

    root = tempfile.mkdtemp(prefix="stream-start-")
    feature = {"type": "Feature", "id": "zz1", "properties": {"mag": 2.5, "time": 1, "updated": 2}, "geometry": None}
    bodies = [
        (1, "<html>error</html>"),
        (2, json.dumps({"type": "FeatureCollection", "features": [feature, {**feature, "id": None}]})),
        (2, '{"features": [tru'),
    ]
    d = data_dir("sf0.001")
    landing = os.path.join(root, "landing")
    for n, (doc_id, body) in enumerate(bodies):
        row = (doc_id, dt.datetime(2020, 1, 1 + n), f"{n}.json", body)
        spark.createDataFrame([row], RAW_DOCUMENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        docs = stream_parquet(spark, landing, RAW_DOCUMENT_SCHEMA)
        out = jobs.stream_landed_documents(
            spark, docs, known_sources(spark, d), known_types(spark, d), os.path.join(root, "run")
        )
        assert [r.id for r in out.collect()] == (["zz1"] if n else [])
    bad = spark.read.parquet(os.path.join(root, "run", "quarantine", "batch=*"))
    assert bad.count() == 1
