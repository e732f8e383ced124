"""Stored event tables: pruned by month, joined without a shuffle, checked load by load."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from eventlake.operators.normalize import join_event_geometry
from eventlake.plans.integrity import load_violations
from eventlake.plans.reports import tables_by_pid
from eventlake.plans.warehouse import Warehouse, load_event_warehouse
from eventlake.schema import TABLE_NAMES
from eventlake.sources.tables import fetch_log, known_sources, known_types, quake_features
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> Warehouse:
    d = data_dir("sf0.001")
    feed = [read(spark, d) for read in (quake_features, fetch_log, known_sources, known_types)]
    return load_event_warehouse(spark, *feed, str(tmp_path_factory.mktemp("stored")))


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


def test_a_time_range_reads_its_months_only(stored):
    start, end = dt.datetime(2020, 3, 10), dt.datetime(2020, 4, 2)
    events = stored.events_between(start, end)
    everything = stored.tables()["properties"].where(f"time >= timestamp_ntz'{start}' and time < timestamp_ntz'{end}'")
    assert events.count() == everything.count() > 0
    partition_filters = plan_of(events).split("PartitionFilters: [")[1].split("]")[0]
    assert "event_month" in partition_filters
    months = stored.read("geometry").join(events.select("pid"), "pid").select("event_month").distinct().count()
    assert months == 2 and stored.events_between(start, end, "geometry").count() >= events.count()


def test_events_join_their_places_without_a_shuffle(spark, stored):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_event_geometry(*tables_by_pid(stored))
        assert "Exchange" not in plan_of(joined) and "SortMergeJoin" in plan_of(joined)
        assert joined.count() == stored.tables()["properties"].count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_the_rows_of_one_load_are_checked(spark, stored):
    nothing = {name: stored.read(name).limit(0) for name in stored.schemas}
    orphans = lambda tid, pid: {**nothing, "types_properties": spark.createDataFrame([(tid, pid)], "tid long, pid long")}
    stored.append(orphans(1, -5), 2)  # planted: no event has this key
    stored.append(orphans(-7, 1), 3)
    found = {n: [(r.table_name, r.key_column, r.key_value) for r in load_violations(stored, n).collect()] for n in (1, 2, 3)}
    assert found == {1: [], 2: [("types_properties", "pid", "-5")], 3: [("types_properties", "tid", "-7")]}
    assert set(TABLE_NAMES) < set(stored.schemas) and stored.last_key("pid") == stored.tables()["properties"].count()


def listed_fields(value: dict, prefix: str = ""):
    for name, v in value.items():
        if isinstance(v, dict):
            yield from listed_fields(v, f"{prefix}{name}.")
        else:
            kind = {list: "array", bool: "boolean", str: "string", type(None): None}.get(type(v), "number")
            yield prefix + name, kind
