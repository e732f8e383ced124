"""Plan shape: no Python in the hot path, no single-task window over events,
filters and projections reach the scan, and results ignore the session zone."""

from __future__ import annotations

from eventlake.plans import calendar, magnitude, quality
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_peak_hour_plan_is_jvm_only_and_partitioned(spark):
    d = data_dir("sf0.001")
    plan = _plan(magnitude.run_peak_hour_by_magnitude(spark, d))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_ties_and_hot_aliases_stay_spread(spark):
    d = data_dir("sf0.001")
    ties = _plan(magnitude.run_biggest_events_with_ties(spark, d))
    assert "Window" not in ties and "BroadcastExchange" in ties
    # The join comes last, above the counts of the aliases.
    plan = _plan(quality.run_unmatched_related_ids(spark, d))
    assert plan.index("LeftOuter") < plan.index("count(1)") < plan.index("Generate")


def test_scan_reads_only_needed_leaves(spark):
    d = data_dir("sf0.001")
    df = calendar.run_events_in_window(spark, d)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in text
    read = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "title" not in read and "place" not in read and "mag" in read


def test_hours_ignore_session_time_zone(spark):
    d = data_dir("sf0.001")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(repr, magnitude.run_hourly_counts_by_bin(spark, d).collect()))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = sorted(map(repr, magnitude.run_hourly_counts_by_bin(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == other


def test_primary_events_include_those_that_do_not_list_their_network(spark):
    """Two made-up events of network ``aa``; the second one lists only ``bb``."""
    from eventlake.plans.networks import network_contribution_share
    from eventlake.sources.tables import quake_features

    schema = quake_features(spark, data_dir("sf0.001")).schema
    properties = schema["properties"].dataType.fieldNames()
    rows = []
    for event, sources in (("aa1", ",aa,bb,"), ("aa2", ",bb,")):
        given = {"net": "aa", "sources": sources, "updated": 1}
        rows.append((event, 1, "Feature", tuple(given.get(n) for n in properties), None))
    order = [schema.fieldNames().index(n) for n in ("id", "doc_id", "type", "properties", "geometry")]
    assert order == sorted(order)
    shares = network_contribution_share(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r) for r in shares) == [("aa", 1, 2, 0.5), ("bb", 2, 0, 1.0)]
