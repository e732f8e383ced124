"""Event attributes: the dashboard extract, review status, alerts, felt
reports, regions and map cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.columns import is_bad_number, region_of_place, valid_magnitude
from eventlake.operators.current import CURRENT_EVENTS_SQL, current_events
from eventlake.sources.tables import quake_features

DETAIL_COLUMNS = [
    "mag", "place", "time", "updated", "magType", "type", "status", "net", "sig",
    "tsunami", "longitude", "latitude", "depth",
]


def event_detail_extract(features: DataFrame) -> DataFrame:
    """The denormalised extract dashboards read: attributes plus location."""
    return current_events(features, DETAIL_COLUMNS).select("id", *DETAIL_COLUMNS)


def review_status_by_network(features: DataFrame) -> DataFrame:
    """Per reporting network: events, automatic, reviewed, other and share."""
    ev = current_events(features, ["net", "status"])
    st = F.col("status")
    return (
        ev.groupBy("net")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(st == "automatic", 1)).alias("automatic"),
            F.count(F.when(st == "reviewed", 1)).alias("reviewed"),
        )
        .withColumn("other_status", F.col("events") - F.col("automatic") - F.col("reviewed"))
        .withColumn("reviewed_share", F.col("reviewed") / F.col("events"))
        .select("net", "events", "automatic", "reviewed", "other_status", "reviewed_share")
    )


def alert_tsunami_summary(features: DataFrame) -> DataFrame:
    """Per alert level: events, tsunami-flagged events and the largest magnitude."""
    ev = current_events(features, ["alert", "tsunami", "mag"])
    return ev.groupBy("alert").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("tsunami") == 1, 1)).alias("tsunami_flagged"),
        F.max(valid_magnitude("mag")).alias("max_mag"),
    )


def felt_report_leaders(features: DataFrame, k: int = 10) -> DataFrame:
    """The k current events with the most felt reports."""
    ev = current_events(features, ["felt", "time_ms", "mag", "place"]).where(
        F.col("felt").isNotNull() & ~F.isnan("felt")
    )
    order = [F.desc("felt"), F.asc_nulls_last("time_ms"), F.asc("id")]
    top = ev.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "id",
        "felt",
        "mag",
        "place",
    )


def region_event_counts(features: DataFrame) -> DataFrame:
    """Events per region named in the place text, variants merged."""
    ev = current_events(features, ["place", "mag", "time"])
    return (
        ev.withColumn("region", region_of_place("place"))
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.max(valid_magnitude("mag")).alias("max_mag"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def depth_by_region(features: DataFrame) -> DataFrame:
    """Event count and min / mean / max depth per region; no region is a group too."""
    depth = F.when(~is_bad_number("depth"), F.col("depth"))
    ev = current_events(features, ["place", "depth"])
    return (
        ev.select(region_of_place("place").alias("region"), depth.alias("depth"))
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count("depth").alias("depth_count"),
            F.min("depth").alias("min_depth"),
            F.avg("depth").alias("avg_depth"),
            F.max("depth").alias("max_depth"),
        )
    )


def regional_burst_days(
    features: DataFrame, span_days: int = 731, factor: float = 10.0, min_events: int = 5
) -> DataFrame:
    """Days on which a region had far more events than its average day.

    A region's daily mean is its events over ``span_days``; a burst day has at
    least ``factor`` times that and at least ``min_events`` events. The daily
    counts aggregate partially before their shuffle; the region mean is a
    window over those counts, so the events are read once.
    """
    ev = current_events(features, ["place", "time"]).where(F.col("time").isNotNull())
    daily = (
        ev.select(region_of_place("place").alias("region"), F.to_date("time").alias("day"))
        .groupBy("region", "day")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    # A region has at most one row per day here, so the per-region window is
    # bounded by the number of days, however busy the region is.
    mean = F.sum("event_count").over(Window.partitionBy("region")) / F.lit(float(span_days))
    return (
        daily.withColumn("daily_mean", mean)
        .where(
            (F.col("event_count") >= F.lit(factor) * F.col("daily_mean"))
            & (F.col("event_count") >= min_events)
        )
        .select("region", "day", "event_count", "daily_mean")
    )


def grid_cell_event_counts(features: DataFrame) -> DataFrame:
    """Events per one-degree longitude-latitude cell for a density map."""
    ev = current_events(features, ["longitude", "latitude", "depth", "mag"]).where(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    )
    return (
        ev.select(
            F.floor("longitude").cast("int").alias("cell_lon"),
            F.floor("latitude").cast("int").alias("cell_lat"),
            "mag",
            "depth",
        )
        .groupBy("cell_lon", "cell_lat")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.max(valid_magnitude("mag")).alias("max_mag"),
            F.avg("depth").alias("avg_depth"),
        )
    )


# --- runners -----------------------------------------------------------------


def run_event_detail_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_detail_extract(quake_features(spark, tables_dir))


def run_review_status_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_status_by_network(quake_features(spark, tables_dir))


def run_alert_tsunami_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_tsunami_summary(quake_features(spark, tables_dir))


def run_felt_report_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return felt_report_leaders(quake_features(spark, tables_dir))


def run_region_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_event_counts(quake_features(spark, tables_dir))


def run_depth_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return depth_by_region(quake_features(spark, tables_dir))


def run_regional_burst_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional_burst_days(quake_features(spark, tables_dir))


def run_grid_cell_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid_cell_event_counts(quake_features(spark, tables_dir))


# --- reference SQL (DuckDB dialect), compared with the jobs in tests ----------

EVENT_DETAIL_EXTRACT_SQL = CURRENT_EVENTS_SQL + """
SELECT id, mag, place, time, updated, magType, type, status, net, sig, tsunami,
       longitude, latitude, depth FROM cur
"""

REVIEW_STATUS_BY_NETWORK_SQL = CURRENT_EVENTS_SQL + """
SELECT net, count(*) AS events,
       count(*) FILTER (WHERE status = 'automatic') AS automatic,
       count(*) FILTER (WHERE status = 'reviewed') AS reviewed,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('automatic', 'reviewed'))
         AS other_status,
       count(*) FILTER (WHERE status = 'reviewed') / count(*) AS reviewed_share
FROM cur GROUP BY net
"""

ALERT_TSUNAMI_SUMMARY_SQL = CURRENT_EVENTS_SQL + """
SELECT alert, count(*) AS events, count(*) FILTER (WHERE tsunami = 1) AS tsunami_flagged,
       max(valid_mag) AS max_mag
FROM binned GROUP BY alert
"""

FELT_REPORT_LEADERS_SQL = CURRENT_EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY felt DESC, time_ms ASC NULLS LAST, id) AS INTEGER)
         AS rank_no, id, felt, mag, place
FROM cur WHERE felt IS NOT NULL AND NOT isnan(felt)
QUALIFY rank_no <= 10
"""

_REGION_SQL = """
  nullif(lower(regexp_replace(
    CASE WHEN strpos(place, ', ') > 0
         THEN regexp_extract(place, '.*, (.*)$', 1) ELSE place END,
    '^\\s+|\\s+$', '', 'g')), '')
"""

REGION_EVENT_COUNTS_SQL = CURRENT_EVENTS_SQL + """
SELECT """ + _REGION_SQL + """ AS region, count(*) AS event_count, max(valid_mag) AS max_mag,
       min(time) AS first_time, max(time) AS last_time
FROM binned GROUP BY 1
"""

DEPTH_BY_REGION_SQL = CURRENT_EVENTS_SQL + """
, deep AS (SELECT place, CASE WHEN isfinite(depth) THEN depth END AS depth FROM cur)
SELECT """ + _REGION_SQL + """ AS region, count(*) AS event_count, count(depth) AS depth_count,
       min(depth) AS min_depth, avg(depth) AS avg_depth, max(depth) AS max_depth
FROM deep GROUP BY 1
"""

REGIONAL_BURST_DAYS_SQL = CURRENT_EVENTS_SQL + """
, daily AS (
  SELECT """ + _REGION_SQL + """ AS region, CAST(time AS DATE) AS day, count(*) AS event_count
  FROM cur WHERE time IS NOT NULL GROUP BY 1, 2),
  means AS (SELECT region, sum(event_count) / 731.0 AS daily_mean FROM daily GROUP BY region)
SELECT d.region, d.day, d.event_count, CAST(m.daily_mean AS DOUBLE) AS daily_mean
FROM daily d JOIN means m ON d.region IS NOT DISTINCT FROM m.region
WHERE d.event_count >= 10 * m.daily_mean AND d.event_count >= 5
"""

GRID_CELL_EVENT_COUNTS_SQL = CURRENT_EVENTS_SQL + """
SELECT CAST(floor(longitude) AS INTEGER) AS cell_lon, CAST(floor(latitude) AS INTEGER) AS cell_lat,
       count(*) AS event_count, max(valid_mag) AS max_mag, avg(depth) AS avg_depth
FROM binned WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1, 2
"""
