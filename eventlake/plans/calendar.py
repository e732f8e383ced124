"""Questions about when events happen: windows, months, years and hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.columns import (
    hour_of_day,
    month_start,
    normalize_text,
    valid_magnitude,
)
from eventlake.operators.current import CURRENT_EVENTS_SQL, current_events
from eventlake.sources.tables import quake_features


def _ms(ts: dt.datetime) -> int:
    """Epoch milliseconds of a naive UTC datetime."""
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def filter_time_window(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= time < end``; bounds are naive UTC datetimes.

    The test runs on the raw epoch-ms column, so it is a plain range predicate
    that Parquet can use for row-group skipping when applied to a scan.
    """
    ms = F.col("time_ms")
    return events.where((ms >= F.lit(_ms(start))) & (ms < F.lit(_ms(end))))


def events_in_window(
    features: DataFrame,
    start: dt.datetime = dt.datetime(2020, 5, 1),
    end: dt.datetime = dt.datetime(2020, 6, 1),
) -> DataFrame:
    """Current events that occurred in the half-open window [start, end)."""
    ev = current_events(features, ["time", "time_ms", "mag", "net"])
    return filter_time_window(ev, start, end).select("id", "time", "mag", "net")


def event_locations_by_year(features: DataFrame, year: int = 2020) -> DataFrame:
    """Where each current event of a calendar year (UTC) occurred, for mapping."""
    ev = current_events(features, ["time", "time_ms", "longitude", "latitude", "mag"])
    ev = filter_time_window(ev, dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))
    return ev.select("id", "time", "longitude", "latitude", "mag")


def _monthly(features: DataFrame, fields: list[str]) -> DataFrame:
    ev = current_events(features, ["time", *fields]).where(F.col("time").isNotNull())
    return ev.withColumn("month", month_start("time"))


def monthly_count_by_mag_type(features: DataFrame) -> DataFrame:
    """Current events per calendar month and magnitude type (as sent)."""
    ev = _monthly(features, ["magType"])
    return ev.groupBy("month", "magType").agg(F.count(F.lit(1)).alias("event_count"))


def most_common_mag_type_per_month(features: DataFrame) -> DataFrame:
    """Per month, the magnitude types with the most events, ties all returned.

    The month total and the ranking are windows over the small per-month
    count table, so the events are aggregated once.
    """
    counts = monthly_count_by_mag_type(features)
    month = Window.partitionBy("month")
    ranked = counts.withColumn("month_total", F.sum("event_count").over(month)).withColumn(
        "_rk",
        F.rank().over(
            month.orderBy(F.col("magType").isNull(), F.desc("event_count"))
        ),
    )
    return ranked.where(F.col("magType").isNotNull() & (F.col("_rk") == 1)).select(
        "month", "magType", "event_count", "month_total"
    )


def busiest_month(features: DataFrame) -> DataFrame:
    """The calendar months with the most current events, ties all returned."""
    counts = _monthly(features, []).groupBy("month").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    # One row per month: the global rank runs over a table of months.
    top = F.rank().over(Window.orderBy(F.desc("event_count")))
    return counts.withColumn("_rk", top).where(F.col("_rk") == 1).select("month", "event_count")


def events_per_network_month(features: DataFrame) -> DataFrame:
    """Event count and largest magnitude per reporting network and month."""
    ev = _monthly(features, ["net", "mag"])
    return ev.groupBy("month", "net").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max(valid_magnitude("mag")).alias("max_mag"),
    )


def top_significance_per_month(features: DataFrame, per_month: int = 3) -> DataFrame:
    """The most significant events of each month (sig, then time, then id).

    The ``row_number() <= n`` filter is planned as a partial window-group limit
    ahead of the shuffle, so a busy month sends only n rows per task.
    """
    ev = _monthly(features, ["time_ms", "sig", "mag"]).where(F.col("sig").isNotNull())
    w = Window.partitionBy("month").orderBy(F.desc("sig"), F.asc("time_ms"), F.asc("id"))
    return (
        ev.withColumn("rank_no", F.row_number().over(w))
        .where(F.col("rank_no") <= per_month)
        .select("month", F.col("rank_no").cast("int"), "id", "sig", "mag")
    )


def event_type_by_hour(features: DataFrame) -> DataFrame:
    """Current events per cleaned event type and UTC hour of day."""
    ev = current_events(features, ["type", "time"])
    return (
        ev.select(
            normalize_text("type").alias("event_type"),
            hour_of_day("time").alias("event_hour"),
        )
        .groupBy("event_type", "event_hour")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


# --- runners -----------------------------------------------------------------


def run_events_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_in_window(quake_features(spark, tables_dir))


def run_event_locations_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_locations_by_year(quake_features(spark, tables_dir))


def run_monthly_count_by_mag_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_count_by_mag_type(quake_features(spark, tables_dir))


def run_most_common_mag_type_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_common_mag_type_per_month(quake_features(spark, tables_dir))


def run_busiest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_month(quake_features(spark, tables_dir))


def run_events_per_network_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_per_network_month(quake_features(spark, tables_dir))


def run_top_significance_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_significance_per_month(quake_features(spark, tables_dir))


def run_event_type_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_type_by_hour(quake_features(spark, tables_dir))


# --- reference SQL (DuckDB dialect), compared with the jobs in tests ----------

EVENTS_IN_WINDOW_SQL = CURRENT_EVENTS_SQL + """
SELECT id, time, mag, net FROM cur
WHERE time >= TIMESTAMP '2020-05-01 00:00:00' AND time < TIMESTAMP '2020-06-01 00:00:00'
"""

EVENT_LOCATIONS_BY_YEAR_SQL = CURRENT_EVENTS_SQL + """
SELECT id, time, longitude, latitude, mag FROM cur WHERE year(time) = 2020
"""

MONTHLY_COUNT_BY_MAG_TYPE_SQL = CURRENT_EVENTS_SQL + """
SELECT month, magType, count(*) AS event_count FROM binned
WHERE time IS NOT NULL GROUP BY month, magType
"""

MOST_COMMON_MAG_TYPE_PER_MONTH_SQL = CURRENT_EVENTS_SQL + """
, counts AS (SELECT month, magType, count(*) AS event_count FROM binned
             WHERE time IS NOT NULL GROUP BY month, magType),
  totals AS (SELECT month, sum(event_count)::BIGINT AS month_total FROM counts GROUP BY month)
SELECT c.month, c.magType, c.event_count, t.month_total
FROM counts c JOIN totals t USING (month)
WHERE c.magType IS NOT NULL
QUALIFY rank() OVER (PARTITION BY c.month ORDER BY c.event_count DESC) = 1
"""

BUSIEST_MONTH_SQL = CURRENT_EVENTS_SQL + """
, counts AS (SELECT month, count(*) AS event_count FROM binned
             WHERE time IS NOT NULL GROUP BY month)
SELECT month, event_count FROM counts WHERE event_count = (SELECT max(event_count) FROM counts)
"""

EVENTS_PER_NETWORK_MONTH_SQL = CURRENT_EVENTS_SQL + """
SELECT month, net, count(*) AS event_count, max(valid_mag) AS max_mag
FROM binned WHERE time IS NOT NULL GROUP BY month, net
"""

TOP_SIGNIFICANCE_PER_MONTH_SQL = CURRENT_EVENTS_SQL + """
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY sig DESC, time_ms, id)
                   AS INTEGER) AS rank_no, id, sig, mag
FROM binned WHERE time IS NOT NULL AND sig IS NOT NULL
QUALIFY rank_no <= 3
"""

EVENT_TYPE_BY_HOUR_SQL = CURRENT_EVENTS_SQL + """
SELECT lower(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) AS event_type, event_hour,
       count(*) AS event_count
FROM binned GROUP BY 1, 2
"""
