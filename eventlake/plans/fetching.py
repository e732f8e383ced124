"""The fetch log: retries, windows still pending, window planning and coverage.

A window document (``doc_id``) is fetched when one of its attempts has HTTP
status 200. All of these are aggregations of the log per ``doc_id`` or per
month; the log has one row per request attempt, so it grows with the number
of windows, not with the number of events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.joins import broadcast_if_small
from eventlake.operators.keys import max_key
from eventlake.sources.feed import OK, RETRY_WAIT_SECONDS, request_url
from eventlake.sources.tables import fetch_log


def fetch_retry_summary(log: DataFrame) -> DataFrame:
    """Per window document: attempts, failures, timeouts and time to success."""
    ok = F.col("status") == OK
    per_doc = log.groupBy("doc_id").agg(
        F.min("window_start").alias("window_start"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status").isNull() | ~ok, 1)).alias("failures"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("timeouts"),
        F.coalesce(F.bool_or(ok), F.lit(False)).alias("succeeded"),
        F.min("requested_at").alias("_first"),
        F.min(F.when(ok, F.col("requested_at"))).alias("_first_ok"),
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_first_ok")) / F.lit(1e6)
    return per_doc.select(
        "doc_id",
        "window_start",
        "attempts",
        "failures",
        "timeouts",
        "succeeded",
        seconds.cast("double").alias("seconds_to_success"),
    )


def pending_windows(log: DataFrame) -> DataFrame:
    """Windows with no successful attempt, for a restarted load to request again."""
    per_doc = log.groupBy("doc_id").agg(
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("attempt", "requested_at")).alias("last_status"),
        F.max("requested_at").alias("last_requested_at"),
        F.coalesce(F.bool_or(F.col("status") == OK), F.lit(False)).alias("_ok"),
    )
    return per_doc.where(~F.col("_ok")).drop("_ok")


def successful_windows(log: DataFrame) -> DataFrame:
    """Span [smallest window_start, greatest window_end) of each fetched document."""
    return (
        log.groupBy("doc_id")
        .agg(
            F.min("window_start").alias("window_start"),
            F.max("window_end").alias("window_end"),
            F.bool_or(F.col("status") == OK).alias("_ok"),
        )
        .where(F.col("_ok"))
        .drop("_ok")
    )


def _months_between(start: dt.date, end: dt.date) -> int:
    return (end.year - start.year) * 12 + (end.month - start.month)


def _month_windows(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """``window_no, window_start, window_end``: calendar months over [start, end), the last clipped.

    Every bound is ``start`` plus n months, counted from the original start, so
    month ends do not drift.
    """
    n = _months_between(start, end) + 1 if start < end else 0
    s, e = F.lit(start), F.lit(end)
    return (
        spark.range(n)
        .select(F.col("id").cast("int").alias("window_no"))
        .withColumn("window_start", F.add_months(s, F.col("window_no")))
        .withColumn("window_end", F.least(F.add_months(s, F.col("window_no") + 1), e))
        .where(F.col("window_start") < e)
    )


def _midnight(date: str) -> Column:
    return F.to_timestamp_ntz(F.col(date).cast("string"))


def _logged_bounds(log: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The distinct bounds that a log holds, and how month windows join them."""
    bounds = log.select(F.col("window_start").alias("_ws"), F.col("window_end").alias("_we")).distinct()
    same = [F.col("_ws") == _midnight("window_start"), F.col("_we") == _midnight("window_end")]
    return broadcast_if_small(bounds), same


def plan_month_windows(
    spark: SparkSession,
    log: DataFrame,
    start: dt.date = dt.date(2019, 1, 1),
    end: dt.date = dt.date(2021, 1, 1),
) -> DataFrame:
    """Consecutive calendar-month windows over [start, end), the last clipped.

    ``fetched`` marks windows with a successful attempt for exactly these bounds.
    """
    done, same = _logged_bounds(log.where(F.col("status") == OK))
    matched = _month_windows(spark, start, end).join(done, same, "left")
    return matched.select("window_no", "window_start", "window_end", F.col("_ws").isNotNull().alias("fetched"))


def plan_feed_requests(
    spark: SparkSession,
    log: DataFrame,
    start: dt.date = dt.date(2019, 1, 1),
    end: dt.date = dt.date(2021, 4, 1),
) -> DataFrame:
    """The requests to send next, ready for the window fetcher.

    Failed windows are tried again, whatever their dates, after a wait that grows
    with their attempts. Months of [start, end) that were never requested get
    their first try under new document ids, in order.
    """
    failed = log.groupBy("doc_id").agg(
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.max("attempt").cast("int").alias("tries"),
        F.max("requested_at").alias("last_requested_at"),
        F.coalesce(F.bool_or(F.col("status") == OK), F.lit(False)).alias("ok"),
    ).where(~F.col("ok"))
    retries = failed.select(
        "doc_id",
        "window_start",
        "window_end",
        (F.col("tries") + 1).alias("attempt"),
        F.timestamp_add("SECOND", F.col("tries") * RETRY_WAIT_SECONDS, F.col("last_requested_at")).alias("not_before"),
    )
    requested, same = _logged_bounds(log)
    new = _month_windows(spark, start, end).join(requested, same, "left_anti")
    # One row per month of the requested range, so one task can number them.
    place = F.row_number().over(Window.orderBy("window_no"))
    first_tries = new.select(
        (place + F.lit(max_key(log, "doc_id"))).cast("long").alias("doc_id"),
        _midnight("window_start").alias("window_start"),
        _midnight("window_end").alias("window_end"),
        F.lit(1).alias("attempt"),
        F.lit(None).cast("timestamp_ntz").alias("not_before"),
    )
    return retries.unionByName(first_tries).withColumn("request_url", request_url())


def window_coverage_gaps(
    spark: SparkSession,
    log: DataFrame,
    start_month: dt.date = dt.date(2019, 1, 1),
    end_month: dt.date = dt.date(2020, 12, 1),
) -> DataFrame:
    """Per month of the range: fetched windows overlapping it and whether they cover it.

    Each successful window is expanded into the (one or two) months it
    overlaps and clipped to them; a month is covered when its clipped windows,
    in start order, leave no gap between the month start and the next month's.
    """
    n = _months_between(start_month, end_month) + 1
    first = F.lit(start_month)
    months = spark.range(max(n, 0)).select(
        F.add_months(first, F.col("id").cast("int")).alias("month")
    )
    ms = F.to_timestamp_ntz(F.col("month").cast("string"))
    me = F.to_timestamp_ntz(F.add_months("month", 1).cast("string"))
    wins = successful_windows(log).where(F.col("window_end") > F.col("window_start"))
    per_month = wins.select(
        "window_start",
        "window_end",
        F.explode(
            F.sequence(
                F.trunc(F.to_date("window_start"), "month"),
                F.trunc(F.to_date(F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month"),
    )
    clipped = per_month.select(
        "month",
        F.greatest("window_start", ms).alias("s"),
        F.least("window_end", me).alias("e"),
    )
    w = Window.partitionBy("month").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    gaps = clipped.withColumn("_reach", F.max("e").over(w)).withColumn(
        "_gap", F.col("s") > F.coalesce(F.col("_reach"), ms)
    )
    stats = gaps.groupBy("month").agg(
        F.count(F.lit(1)).alias("successful_windows"),
        F.bool_or("_gap").alias("_any_gap"),
        F.max("e").alias("_end"),
    )
    return months.join(stats, "month", "left").select(
        "month",
        F.coalesce("successful_windows", F.lit(0)).alias("successful_windows"),
        (
            F.col("_any_gap").isNotNull() & ~F.col("_any_gap") & (F.col("_end") >= me)
        ).alias("covered"),
    )


# --- runners -----------------------------------------------------------------


def run_fetch_retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_retry_summary(fetch_log(spark, tables_dir))


def run_resume_pending_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_windows(fetch_log(spark, tables_dir))


def run_plan_month_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_month_windows(spark, fetch_log(spark, tables_dir))


def run_plan_feed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_feed_requests(spark, fetch_log(spark, tables_dir))


def run_window_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_coverage_gaps(spark, fetch_log(spark, tables_dir))


# --- reference SQL (DuckDB dialect), compared with the jobs in tests ----------

FETCH_RETRY_SUMMARY_SQL = """
SELECT doc_id, min(window_start) AS window_start, count(*) AS attempts,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       coalesce(bool_or(status = 200), false) AS succeeded,
       CAST((epoch_us(min(requested_at) FILTER (WHERE status = 200))
             - epoch_us(min(requested_at))) / 1e6 AS DOUBLE) AS seconds_to_success
FROM fetch_log GROUP BY doc_id
"""

RESUME_PENDING_WINDOWS_SQL = """
SELECT doc_id, min(window_start) AS window_start, max(window_end) AS window_end,
       count(*) AS attempts, arg_max(status, (attempt, requested_at)) AS last_status,
       max(requested_at) AS last_requested_at
FROM fetch_log GROUP BY doc_id HAVING NOT coalesce(bool_or(status = 200), false)
"""

PLAN_MONTH_WINDOWS_SQL = """
WITH w AS (
  SELECT CAST(n AS INTEGER) AS window_no,
         CAST(DATE '2019-01-01' + to_months(n) AS DATE) AS window_start,
         CAST(least(DATE '2019-01-01' + to_months(n + 1), DATE '2021-01-01') AS DATE) AS window_end
  FROM range(0, 24) t(n))
SELECT window_no, window_start, window_end,
       EXISTS (SELECT 1 FROM fetch_log f WHERE f.status = 200
               AND f.window_start = CAST(w.window_start AS TIMESTAMP)
               AND f.window_end = CAST(w.window_end AS TIMESTAMP)) AS fetched
FROM w
"""

PLAN_FEED_REQUESTS_SQL = """
WITH w AS (
  SELECT DATE '2019-01-01' + to_months(CAST(n AS INTEGER)) AS ws, DATE '2019-01-01' + to_months(CAST(n AS INTEGER) + 1) AS we
  FROM range(0, 27) t(n)),
requests AS (
  SELECT doc_id, min(window_start) AS window_start, max(window_end) AS window_end,
         CAST(max(attempt) + 1 AS INTEGER) AS attempt,
         max(requested_at) + to_seconds(30 * max(attempt)) AS not_before
  FROM fetch_log GROUP BY doc_id HAVING NOT coalesce(bool_or(status = 200), false)
  UNION ALL
  SELECT (SELECT coalesce(max(doc_id), 0) FROM fetch_log) + row_number() OVER (ORDER BY ws), ws, we, 1, NULL
  FROM w WHERE NOT EXISTS (SELECT 1 FROM fetch_log f WHERE f.window_start = ws AND f.window_end = we))
SELECT *, concat('https://feed.example.invalid/query?format=geojson&starttime=', epoch_ms(window_start),
                 '&endtime=', epoch_ms(window_end)) AS request_url
FROM requests
"""
