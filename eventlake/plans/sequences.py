"""Aftershock sequences: the weaker events that follow a strong one nearby.

Closeness in time and space is an interval join, which Spark can't hash. Events
are therefore put into cells: equal spans of time, and cubes in the space around
the globe's centre. Two points at most ``km`` apart on the ground are no further
apart in a straight line, so a follower lies in the strong event's cell or next
to it, also at the poles and across longitude 180. Only the strong events, which
are few, are copied to the neighbouring cells; every other event is shuffled
once at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.columns import epoch_ms_to_timestamp, is_bad_number
from eventlake.operators.current import CURRENT_EVENTS_SQL, current_events
from eventlake.sources.tables import quake_features

EARTH_RADIUS_KM = 6371.0
_DAY_MS = 86_400_000


def _cells(span_ms: int, km: float) -> dict[str, Column]:
    """Time span and cube of an event; cubes are a little wider than ``km``."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    size = F.lit(max(km, 1.0) * 1.001 / EARTH_RADIUS_KM)
    return {
        "cell_t": F.floor(F.col("time_ms") / span_ms),
        "cell_x": F.floor(F.cos(lat) * F.cos(lon) / size),
        "cell_y": F.floor(F.cos(lat) * F.sin(lon) / size),
        "cell_z": F.floor(F.sin(lat) / size),
    }


def distance_km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Great-circle distance of two points given in degrees."""
    a_lat, b_lat = F.radians(lat_a), F.radians(lat_b)
    d_lat, d_lon = b_lat - a_lat, F.radians(lon_b) - F.radians(lon_a)
    h = F.pow(F.sin(d_lat / 2), 2) + F.cos(a_lat) * F.cos(b_lat) * F.pow(F.sin(d_lon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def aftershock_sequences(
    features: DataFrame, min_mag: float = 6.0, days: int = 30, km: float = 100.0
) -> DataFrame:
    """Per event of at least ``min_mag``: its followers' number, greatest magnitude and latest time.

    A follower is weaker, later by at most ``days`` and at most ``km`` away. It
    counts for every strong event that it follows. Events without a time, a
    magnitude or a place on the map are left out.
    """
    span_ms = days * _DAY_MS
    usable = F.col("time_ms").isNotNull()
    for name in ("longitude", "latitude"):
        usable = usable & F.col(name).isNotNull() & ~is_bad_number(name)
    events = (
        current_events(features, ["mag", "time_ms", "longitude", "latitude"])
        .where(usable & F.col("mag").isNotNull() & ~F.isnan("mag"))
        .withColumns(_cells(span_ms, km))
    )
    strong = events.where(F.col("mag") >= min_mag)
    near = strong.withColumn("cell_t", F.explode(F.sequence("cell_t", F.col("cell_t") + 1)))
    for cell in ("cell_x", "cell_y", "cell_z"):
        near = near.withColumn(cell, F.explode(F.sequence(F.col(cell) - 1, F.col(cell) + 1)))
    s, f = near.alias("s"), events.alias("f")
    same_cell = [F.col(f"s.{c}") == F.col(f"f.{c}") for c in ("cell_t", "cell_x", "cell_y", "cell_z")]
    follows = [
        F.col("f.mag") < F.col("s.mag"),
        F.col("f.time_ms") > F.col("s.time_ms"),
        F.col("f.time_ms") - F.col("s.time_ms") <= span_ms,
        distance_km("s.longitude", "s.latitude", "f.longitude", "f.latitude") <= km,
    ]
    followers = s.join(f, same_cell + follows).select(
        "s.id", "s.mag", "s.time_ms", F.col("f.mag").alias("follower_mag"), F.col("f.time_ms").alias("follower_ms")
    )
    # A strong event without followers still has its row.
    rows = followers.unionByName(strong.select("id", "mag", "time_ms"), allowMissingColumns=True)
    return rows.groupBy("id", "mag", "time_ms").agg(
        F.count("follower_ms").alias("followers"),
        F.max("follower_mag").alias("max_follower_mag"),
        F.max("follower_ms").alias("last_ms"),
    ).select(
        "id",
        "mag",
        epoch_ms_to_timestamp("time_ms").alias("time"),
        "followers",
        "max_follower_mag",
        epoch_ms_to_timestamp("last_ms").alias("last_follower_time"),
    )


def run_aftershock_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aftershock_sequences(quake_features(spark, tables_dir))


# --- reference SQL (DuckDB dialect), compared with the job in tests -----------

AFTERSHOCK_SEQUENCES_SQL = CURRENT_EVENTS_SQL + """
, usable AS (SELECT * FROM cur WHERE time_ms IS NOT NULL AND NOT isnan(mag)
             AND isfinite(longitude) AND isfinite(latitude))
SELECT s.id, s.mag, s.time, count(f.time) AS followers, max(f.mag) AS max_follower_mag,
       max(f.time) AS last_follower_time
FROM usable s LEFT JOIN usable f ON f.mag < s.mag AND f.time_ms > s.time_ms
  AND f.time_ms <= s.time_ms + CAST(30 AS BIGINT) * 86400000
  AND 2 * 6371 * asin(sqrt(least(1, sin(radians(f.latitude - s.latitude) / 2) ** 2
      + cos(radians(s.latitude)) * cos(radians(f.latitude))
        * sin(radians(f.longitude - s.longitude) / 2) ** 2))) <= 100
WHERE s.mag >= 6 GROUP BY s.id, s.mag, s.time
"""
