"""The four reports on stored events: where, how often by type and by hour, and how deep."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.columns import hour_of_day, is_bad_number, magnitude_bin, month_start
from eventlake.operators.normalize import join_event_geometry
from eventlake.plans.warehouse import Warehouse, load_event_warehouse
from eventlake.session import run_folder
from eventlake.sources.tables import fetch_log, known_sources, known_types, quake_features

COLUMNS = [
    "report", "id", "mag", "longitude", "latitude", "month", "magType", "mag_bin", "event_hour",
    "event_count", "min_depth", "avg_depth", "max_depth",
]


def tables_by_pid(wh: Warehouse, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``properties`` and ``geometry``, written once more in buckets of ``pid``.

    Equal keys lie in equal buckets, so joining the two shuffles nothing, however often
    that is done. Worth its writing when several reports need both tables.
    """
    spark = wh.spark
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    root, names = run_folder(spark, "events_by_pid"), []
    for name in ("properties", "geometry"):
        table = f"{name}_by_pid_{uuid.uuid4().hex}"
        rows = wh.tables()[name].repartition(n, "pid")
        rows.write.bucketBy(n, "pid").sortBy("pid").option("path", os.path.join(root, name)).saveAsTable(table)
        names.append(table)
    return spark.table(names[0]), spark.table(names[1])


def report_events(properties: DataFrame, geometry: DataFrame) -> DataFrame:
    """All four reports in one table; columns that a report has no use for are null.

    ``locations``: each event's magnitude and place. ``monthly``: events per month and
    magnitude type. ``depth``: events and their depths per magnitude bin. ``hourly``:
    events per magnitude bin and hour of day.
    """
    located = join_event_geometry(properties, geometry)
    count = F.count(F.lit(1)).alias("event_count")
    depth = F.when(~is_bad_number("depth"), F.col("depth"))
    in_bins = F.col("mag_bin").isNotNull()
    bins = magnitude_bin("mag").alias("mag_bin")
    parts = {
        "locations": located.select("id", "mag", "longitude", "latitude"),
        "monthly": properties.where("time is not null").groupBy(month_start("time").alias("month"), "magType").agg(count),
        "depth": located.select(bins, "depth").where(in_bins).groupBy("mag_bin").agg(
            count, F.min(depth).alias("min_depth"), F.avg(depth).alias("avg_depth"), F.max(depth).alias("max_depth")
        ),
        "hourly": properties.select(bins, hour_of_day("time").alias("event_hour")).where(in_bins)
        .groupBy("mag_bin", "event_hour").agg(count),
    }
    out = None
    for name, rows in parts.items():
        rows = rows.withColumn("report", F.lit(name))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select(*COLUMNS)


def run_report_event_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the event tables, then report from them."""
    feed = [read(spark, tables_dir) for read in (quake_features, fetch_log, known_sources, known_types)]
    return report_events(*tables_by_pid(load_event_warehouse(spark, *feed, run_folder(spark, "reported_warehouse"))))


# --- reference SQL (DuckDB dialect), compared with the job in tests -----------

REPORT_EVENT_WAREHOUSE_SQL = """
WITH starts AS (SELECT doc_id, min(window_start) AS ws FROM fetch_log GROUP BY doc_id),
ev AS (SELECT q.id, q.properties.mag AS mag, q.properties.magType AS magType, epoch_ms(q.properties.time) AS time,
              q.geometry.coordinates AS c
       FROM quake_features q LEFT JOIN starts USING (doc_id)
       QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY ws NULLS LAST, doc_id) = 1),
binned AS (SELECT *, CASE WHEN mag >= 6 THEN '>6'
                          ELSE concat(CAST(floor(mag) AS INTEGER), '-', CAST(floor(mag) AS INTEGER) + 1) END AS mag_bin,
                  CASE WHEN isfinite(c[3]) THEN c[3] END AS depth
           FROM ev WHERE mag >= 0 AND NOT isnan(mag))
SELECT 'locations' AS report, id, mag, c[1] AS longitude, c[2] AS latitude, NULL::DATE AS month, NULL AS magType,
       NULL AS mag_bin, NULL::INTEGER AS event_hour, NULL::BIGINT AS event_count,
       NULL::DOUBLE AS min_depth, NULL::DOUBLE AS avg_depth, NULL::DOUBLE AS max_depth FROM ev
UNION ALL
SELECT 'monthly', NULL, NULL, NULL, NULL, CAST(date_trunc('month', time) AS DATE) AS m, magType, NULL, NULL, count(*),
       NULL, NULL, NULL FROM ev WHERE time IS NOT NULL GROUP BY m, magType
UNION ALL
SELECT 'depth', NULL, NULL, NULL, NULL, NULL, NULL, mag_bin, NULL, count(*), min(depth), avg(depth), max(depth)
FROM binned GROUP BY mag_bin
UNION ALL
SELECT 'hourly', NULL, NULL, NULL, NULL, NULL, NULL, mag_bin, hour(time) AS h, count(*), NULL, NULL, NULL
FROM binned GROUP BY mag_bin, h
"""
