"""Revising stored events: the report, the tables afterwards, a stop in between and later loads."""

from __future__ import annotations

from collections import Counter

import pytest

from eventlake.plans.revisions import REVISE_EVENT_WAREHOUSE_SQL, revise_events
from eventlake.plans.warehouse import Warehouse, load_event_warehouse, load_month_by_month
from eventlake.schema import TABLE_NAMES
from eventlake.sources.tables import fetch_log, known_sources, known_types, quake_features
from tests.compare import assert_same
from tests.conftest import data_dir


def feed(spark, d):
    return [read(spark, d) for read in (quake_features, fetch_log, known_sources, known_types)]


def contents(wh: Warehouse) -> dict[str, Counter]:
    return {name: Counter(map(str, table.collect())) for name, table in wh.tables().items()}


def tokens(text: str | None) -> list[str]:
    return [t for t in (text or "").split(",") if t]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revised_tables_hold_the_latest_versions(spark, scale, tmp_path, monkeypatch):
    d = data_dir(scale)
    features, *others = feed(spark, d)
    wh = load_event_warehouse(spark, features, *others, str(tmp_path))
    before, keys = contents(wh), {r.id: r.pid for r in wh.tables()["properties"].select("id", "pid").collect()}

    # The first try stops after it has written one of its tables.
    append = Warehouse.append

    def stopping(self, tables, load_id, **about):
        tables["properties"].write.parquet(f"{self.path('properties')}/commit=revision-{load_id}-stopped")
        raise RuntimeError("stopped")

    monkeypatch.setattr(Warehouse, "append", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        revise_events(wh, features)
    assert contents(wh) == before
    monkeypatch.setattr(Warehouse, "append", append)

    report = revise_events(wh, features)
    assert_same(report, d, REVISE_EVENT_WAREHOUSE_SQL)
    revised = {r.id: r.new_doc_id for r in report.collect()}
    assert revised and all("updated" in r.changed_fields.split(",") for r in report.collect())

    tables = {name: table.collect() for name, table in wh.tables().items()}
    assert {r.id: r.pid for r in tables["properties"]} == keys and len(tables["properties"]) == len(keys)
    stored = {r.id: r.doc_id for r in wh.read("_events").collect()}
    assert {i: stored[i] for i in revised} == revised
    versions = {r.id: r for r in features.collect() if stored.get(r.id) == r.doc_id}
    types = {r.types: r.tid for r in reversed(sorted(tables["types"]))}
    sources = {r.sources: r.sid for r in reversed(sorted(tables["sources"]))}
    assert {r.id: str((r.mag, r.place, r.status)) for r in tables["properties"]} == {
        i: str((v.properties.mag, v.properties.place, v.properties.status)) for i, v in versions.items()
    }
    assert Counter((r.tid, r.pid) for r in tables["types_properties"]) == Counter(
        (types[t], keys[i]) for i, v in versions.items() for t in tokens(v.properties.types)
    )
    assert Counter(map(tuple, tables["related_events"])) == Counter(
        (keys[i], t) for i, v in versions.items() for t in tokens(v.properties.ids)
    )
    links = set()
    for v in versions.values():
        ids = tokens(v.properties.ids)
        links |= {(sources[s], ids[n] if n < len(ids) else None) for n, s in enumerate(tokens(v.properties.sources))}
    assert {(r.sid, r.reported_id) for r in wh.read("sources_properties").collect()} == links

    # Rows of events that were not replaced are where they were; stored members kept their keys.
    untouched = {i for i in keys if i not in revised}
    assert {str(r) for r in tables["properties"] if r.id in untouched} <= set(before["properties"])
    for name in ("sources", "types"):
        assert set(before[name]) <= set(map(str, tables[name]))
    after = contents(wh)
    assert revise_events(wh, features).count() == 0 and contents(wh) == after


def test_links_go_when_no_event_lists_them(spark, tmp_path):
    """Made-up events: b moves from network x to y, while a still lists x for the id b1."""
    schema = quake_features(spark, data_dir("sf0.001")).select("id", "doc_id", "properties", "geometry").schema
    names = schema["properties"].dataType.names

    def row(id_, doc_id, updated, ids, sources):
        known = {"updated": updated, "time": 0, "ids": ids, "sources": sources, "types": ",origin,"}
        return id_, doc_id, tuple(known.get(n) for n in names), None

    first = [row("a", 1, 1, ",a,b1,", ",x,x,"), row("b", 1, 1, ",b,b1,b2,", ",x,x,x,"), row("c", 1, None, None, None)]
    later = [row("b", 2, 5, ",b,", ",y,"), row("c", 2, None, ",c,", ",z,"), row("d", 2, 9, ",d,", ",x,")]
    log = spark.createDataFrame([], "doc_id long, window_start timestamp_ntz")
    sources, types = spark.createDataFrame([(4, "x")], "sid long, sources string"), spark.createDataFrame([], "tid long, types string")
    stored, everything = spark.createDataFrame(first, schema), spark.createDataFrame(first + later, schema)
    wh = load_event_warehouse(spark, stored, log, sources, types, str(tmp_path))
    assert [tuple(r) for r in revise_events(wh, everything).collect()] == [("b", 1, 2, "ids,sources,updated")]
    links = lambda: {(r.sid, r.reported_id) for r in wh.read("sources_properties").collect()}
    assert links() == {(4, "a"), (4, "b1"), (5, "b")}

    # A later load goes on from the revised tables and brings the event that was missing.
    report = load_month_by_month(spark, everything, log, sources, types, str(tmp_path)).collect()
    assert {r.load_no: r.rows_added for r in report if r.table_name == "properties"} == {1: 3, 3: 1}
    assert links() == {(4, "a"), (4, "b1"), (5, "b"), (4, "d")}
    assert sorted(r.pid for r in wh.tables()["properties"].collect()) == [1, 2, 3, 4]
    assert wh.row_counts().count() == len(TABLE_NAMES)
