"""Window planning and coverage on hand-made logs."""

from __future__ import annotations

import datetime as dt

from eventlake.plans.fetching import plan_month_windows, window_coverage_gaps

LOG_SCHEMA = (
    "attempt_id long, doc_id long, window_start timestamp_ntz, window_end timestamp_ntz, "
    "attempt int, requested_at timestamp_ntz, status int"
)


def test_month_windows_do_not_drift(spark):
    log = spark.createDataFrame(
        [(1, 10, dt.datetime(2019, 1, 31), dt.datetime(2019, 2, 28), 1, dt.datetime(2019, 3, 1), 200)],
        LOG_SCHEMA,
    )
    rows = plan_month_windows(spark, log, dt.date(2019, 1, 31), dt.date(2019, 4, 15)).orderBy(
        "window_no"
    ).collect()
    bounds = [(r.window_start, r.window_end, r.fetched) for r in rows]
    assert bounds == [
        (dt.date(2019, 1, 31), dt.date(2019, 2, 28), True),
        (dt.date(2019, 2, 28), dt.date(2019, 3, 31), False),
        (dt.date(2019, 3, 31), dt.date(2019, 4, 15), False),
    ]
    assert plan_month_windows(spark, log, dt.date(2019, 2, 1), dt.date(2019, 2, 1)).count() == 0


def test_coverage_needs_union_of_windows(spark):
    d = dt.datetime
    log = spark.createDataFrame(
        [
            (1, 1, d(2020, 1, 1), d(2020, 1, 16), 1, d(2020, 2, 1), 200),
            (2, 2, d(2020, 1, 16), d(2020, 2, 1), 1, d(2020, 2, 1), 200),
            (3, 3, d(2020, 2, 1), d(2020, 2, 10), 1, d(2020, 3, 1), 200),
            (4, 4, d(2020, 2, 10), d(2020, 3, 1), 1, d(2020, 3, 1), 500),
            (5, 5, d(2020, 2, 25), d(2020, 3, 5), 1, d(2020, 3, 1), 200),
        ],
        LOG_SCHEMA,
    )
    rows = {
        r.month: (r.successful_windows, r.covered)
        for r in window_coverage_gaps(spark, log, dt.date(2020, 1, 1), dt.date(2020, 3, 1)).collect()
    }
    assert rows == {
        dt.date(2020, 1, 1): (2, True),
        dt.date(2020, 2, 1): (2, False),
        dt.date(2020, 3, 1): (1, False),
    }
