"""Approximate answers within their stated error bounds."""

from __future__ import annotations

import pytest

from eventlake.plans import magnitude, networks
from tests.compare import duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_events_estimate(spark, scale):
    d = data_dir(scale)
    _, exact = duckdb_rows(d, networks.EXACT_DISTINCT_EVENTS_PER_NETWORK_SQL)
    want = {(m, n): (rows, ev) for m, n, rows, ev in exact}
    got = {(r.month, r.net): (r.rows, r.approx_events)
           for r in networks.run_approx_distinct_events_per_network(spark, d).collect()}
    assert set(got) == set(want)
    for k, (rows, ev) in want.items():
        g_rows, g_ev = got[k]
        assert g_rows == rows
        if ev < 100:
            assert g_ev == ev, (k, g_ev, ev)
        else:
            assert abs(g_ev - ev) <= 0.05 * ev, (k, g_ev, ev)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_networks_within_bounds(spark, scale):
    d = data_dir(scale)
    _, counts = duckdb_rows(
        d,
        "SELECT properties.net, count(*) FROM quake_features "
        "WHERE properties.net IS NOT NULL GROUP BY 1",
    )
    total = sum(c for _, c in counts)
    got = {r.net: r for r in networks.run_approx_top_networks(spark, d).collect()}
    for net, c in counts:
        share = c / total
        if share >= 0.06:
            assert net in got
        if share < 0.04:
            assert net not in got
        if net in got:
            assert abs(got[net].approx_rows - c) <= 0.01 * total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_depth_quantiles_within_rank_error(spark, scale):
    d = data_dir(scale)
    _, rows = duckdb_rows(
        d,
        magnitude.MAGNITUDE_BIN_LABELS_SQL.replace(
            "SELECT id, mag, mag_bin, event_hour FROM binned",
            "SELECT mag_bin, depth FROM binned WHERE mag_bin IS NOT NULL AND depth IS NOT NULL",
        ),
    )
    depths: dict[str, list[float]] = {}
    for b, dep in rows:
        depths.setdefault(b, []).append(dep)
    got = {r.mag_bin: r for r in magnitude.run_approx_depth_quantiles_by_bin(spark, d).collect()}
    assert set(got) == set(depths)
    for b, values in depths.items():
        values.sort()
        n = len(values)
        assert got[b].depth_count == n
        for q, v in ((0.5, got[b].depth_p50), (0.9, got[b].depth_p90)):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= v <= hi, (b, q, lo, v, hi)
