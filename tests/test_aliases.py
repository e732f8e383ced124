"""Alias groups against a brute-force union-find over the same rows."""

from __future__ import annotations

import pytest

from eventlake.plans import aliases
from tests.compare import duckdb_rows
from tests.conftest import data_dir


def _expected(d: str):
    _, rows = duckdb_rows(
        d,
        "SELECT id, properties.ids, properties.time, properties.updated, doc_id FROM quake_features",
    )
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    ids = set()
    current: dict[str, tuple] = {}
    for id_, lst, t, u, doc in rows:
        ids.add(id_)
        find(id_)
        for tok in (lst or "").split(","):
            if tok:
                union(id_, tok)
        key = (u is not None, u or 0, doc)
        if id_ not in current or key > current[id_][0]:
            current[id_] = (key, t)
    comp = {n: find(n) for n in list(parent)}
    members: dict[str, list[str]] = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    groups = {
        n: (min(members[c]), len(members[c]), n in ids) for n, c in comp.items()
    }
    canonical = {}
    for c, ms in members.items():
        ev = [m for m in ms if m in ids]
        best = min(ev, key=lambda m: (current[m][1] is None, current[m][1] or 0, m))
        for m in ms:
            canonical[m] = best
    return groups, canonical


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alias_components_match_union_find(spark, scale):
    d = data_dir(scale)
    groups, canonical = _expected(d)
    got = {
        r.node_id: (r.component_id, r.component_size, r.is_event)
        for r in aliases.run_alias_group_components(spark, d).collect()
    }
    assert got == groups
    resolved = {r.alias_id: r.canonical_id for r in aliases.run_alias_resolution_map(spark, d).collect()}
    assert resolved == canonical


def test_chain_converges(spark):
    # A long chain needs many label-propagation rounds; star contraction must
    # still put every node in one component.
    rows = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    edges = spark.createDataFrame(rows, "src string, dst string")
    nodes = edges.selectExpr("src AS node").union(edges.selectExpr("dst AS node"))
    from eventlake.operators.components import connected_components

    out = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert set(out.values()) == {"n000"}
    assert len(out) == 61
