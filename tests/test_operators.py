"""Operators on hand-made inputs: keys, flattening, joins and key checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlake.operators.current import flatten_structs
from eventlake.operators.keys import assign_dense_keys
from eventlake.operators.normalize import join_event_geometry
from eventlake.plans import integrity
from eventlake.plans.integrity import warehouse_violations


def test_dense_keys_ignore_partitioning(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("t"), F.format_string("e%05d", "id").alias("id")
    )
    want = sorted((r.id, r.pid) for r in assign_dense_keys(df.coalesce(1), [F.asc("t"), F.asc("id")], "pid", 10, 1).collect())
    for parts in (3, 8, 13):
        got = sorted(
            (r.id, r.pid)
            for r in assign_dense_keys(df.repartition(parts), [F.asc("t"), F.asc("id")], "pid", 10, parts).collect()
        )
        assert got == want
    assert sorted(p for _, p in want) == list(range(11, 5011))
    small = assign_dense_keys(df, [F.asc("t"), F.asc("id")], "pid", 10)
    assert sorted((r.id, r.pid) for r in small.collect()) == want


def test_flatten_structs_names_paths(spark):
    df = spark.createDataFrame(
        [(1, (2.0, ("x", [1.0, 2.0])))], "a int, s struct<m double, g struct<t string, c array<double>>>"
    )
    flat = flatten_structs(df)
    assert flat.columns == ["a", "s.m", "s.g.t", "s.g.c"]
    assert flat.first()["s.g.c"] == [1.0, 2.0]


def test_join_event_geometry_one_to_one(spark):
    props = spark.createDataFrame([("a", 1), ("b", 2)], "id string, pid long")
    geo = spark.createDataFrame([(1.0, 2.0, 3.0, "a", 1), (4.0, 5.0, 6.0, "b", 2)],
                                "longitude double, latitude double, depth double, id string, pid long")
    rows = join_event_geometry(props, geo).orderBy("pid").collect()
    assert [(r.id, r.depth) for r in rows] == [("a", 3.0), ("b", 6.0)]


def test_warehouse_violations_report_injected_breaks(spark):
    t = {
        "properties": spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "id string, pid long"),
        "geometry": spark.createDataFrame([(1.0, 1.0, 1.0, "a", 1), (1.0, 1.0, 1.0, "z", 9)],
                                          "longitude double, latitude double, depth double, id string, pid long"),
        "sources": spark.createDataFrame([(1, "kx"), (1, "qa")], "sid long, sources string"),
        "types": spark.createDataFrame([(1, "origin")], "tid long, types string"),
        "sources_properties": spark.createDataFrame([(1, None), (7, 1)], "sid long, pid long"),
        "types_properties": spark.createDataFrame([(1, 1), (2, 2)], "tid long, pid long"),
        "related_events": spark.createDataFrame([(3, "x")], "original_event_pid long, related_event_id_str string"),
    }
    got = {(r.check, r.table_name, r.key_column, r.key_value) for r in warehouse_violations(t).collect()}
    assert got == {
        ("unique", "properties", "pid", "2"),
        ("unique", "properties", "id", "b"),
        ("unique", "sources", "sid", "1"),
        ("reference", "geometry", "pid", "9"),
        ("reference", "sources_properties", "sid", "7"),
        ("reference", "types_properties", "tid", "2"),
        ("reference", "related_events", "original_event_pid", "3"),
    }


def test_keys_of_events_are_shared_by_tasks(spark, monkeypatch):
    monkeypatch.setattr(integrity, "EVENTS_PER_TASK", 500)
    events = spark.range(4000).select(F.col("id").alias("pid"))
    unknown = events.select((F.col("pid") + 4000).alias("pid"))
    found = integrity.check_foreign_key(unknown, "pid", events, "pid", "geometry", integrity.event_tasks(events))
    in_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_task) == 4000 and max(in_task) < 1000
