"""Loading in several steps: equal to one load, resumed after a stop, harmless when repeated."""

from __future__ import annotations

import pytest

from eventlake.plans import warehouse
from eventlake.plans.warehouse import Warehouse, load_event_warehouse, load_month_by_month
from eventlake.schema import TABLE_NAMES
from eventlake.sources.tables import fetch_log, known_sources, known_types, quake_features
from tests.conftest import data_dir


def test_monthly_loads_resume_and_equal_one_load(spark, tmp_path, monkeypatch):
    d = data_dir("odd")
    log = fetch_log(spark, d)
    months = log.where("window_start < '2019-04-01'").select("doc_id").distinct()
    features = quake_features(spark, d).join(months, "doc_id", "left_semi")
    feed = (features, log, known_sources(spark, d), known_types(spark, d))
    root = str(tmp_path / "monthly")

    # The second load stops between two table writes.
    write_all, calls = Warehouse.append, []

    def stopping(self, tables, load_id, *about):
        calls.append(load_id)
        if load_id == 2:
            tables["geometry"].write.parquet(f"{self.path('geometry')}/commit=load-2-stopped")
            raise RuntimeError("stopped")
        write_all(self, tables, load_id, *about)

    monkeypatch.setattr(warehouse.Warehouse, "append", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        load_month_by_month(spark, *feed, root)
    monkeypatch.setattr(warehouse.Warehouse, "append", write_all)
    report = sorted(tuple(r) for r in load_month_by_month(spark, *feed, root).collect())
    loads = {r[0] for r in report}
    assert calls == [0, 1, 2] and len(loads) >= 3 and loads == set(range(1, len(loads) + 1))
    assert len(report) == len(loads) * len(TABLE_NAMES)
    again = load_month_by_month(spark, *feed, root).collect()
    assert sorted(tuple(r) for r in again) == report

    single = load_event_warehouse(spark, *feed, str(tmp_path / "single")).tables()
    for name, table in Warehouse(spark, root).tables().items():
        assert sorted(map(str, table.collect())) == sorted(map(str, single[name].collect())), name
    next_key = 1
    for row in [r for r in report if r[2] == "properties" and r[3]]:
        assert row[4] == next_key and row[5] == next_key + row[3] - 1
        next_key = row[5] + 1
