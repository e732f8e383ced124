"""Giving events a country, state and city: those of the nearest city.

The gazetteer is of fixed size and travels to every task as points on the unit sphere.
The nearest city is the one with the greatest dot product, found for blocks of events at
once; that also holds across longitude 180 and at the poles. Events are never shuffled for
it, and the summary adds up cities, not events.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.columns import is_bad_number, valid_magnitude
from eventlake.operators.current import current_events
from eventlake.session import run_folder
from eventlake.sources.tables import cities, quake_features

BLOCK = 1024  # events that are compared with all cities at once
_SAME = 1e-15  # dot products this close are ties


def _on_earth(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    return F.col(longitude).between(-180, 180) & F.col(latitude).between(-90, 90)


def _points(longitude: np.ndarray, latitude: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(longitude), np.radians(latitude)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def with_nearest_city(events: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``events`` on the globe, each with the ``city_id`` nearest to it (ties: the smallest).

    ``gazetteer`` has ``city_id, longitude, latitude`` and must fit into a task.
    """
    known = gazetteer.where(_on_earth()).select("city_id", "longitude", "latitude").toPandas().sort_values("city_id")
    ids = known["city_id"].to_numpy(dtype="int64")
    points = _points(known["longitude"].to_numpy(), known["latitude"].to_numpy()).T.copy()
    shared = events.sparkSession.sparkContext.broadcast((ids, points))

    @F.pandas_udf("long")
    def nearest(longitude: pd.Series, latitude: pd.Series) -> pd.Series:
        ids, cities = shared.value
        out = np.empty(len(longitude), dtype=np.int64)
        places = _points(longitude.to_numpy(), latitude.to_numpy())
        for i in range(0, len(places), BLOCK):
            closeness = places[i : i + BLOCK] @ cities
            closest = closeness.max(axis=1, keepdims=True)
            out[i : i + BLOCK] = ids[(closeness >= closest - _SAME).argmax(axis=1)]
        return pd.Series(out)

    if not len(ids):
        return events.limit(0).withColumn("city_id", F.lit(None).cast("long"))
    return events.where(_on_earth()).withColumn("city_id", nearest("longitude", "latitude"))


def locate_events_by_city(events: DataFrame, gazetteer: DataFrame, path: str) -> DataFrame:
    """Events per country, state and city: how many, the strongest and their mean depth.

    ``path`` gets each event's ``id`` with its city, state and country.
    """
    spark = events.sparkSession
    names = F.broadcast(gazetteer.select("city_id", "city", "state", "country"))
    located = with_nearest_city(events, gazetteer).join(names, "city_id")
    columns = ["id", "city_id", "city", "state", "country", "mag", "depth"]
    located.select(*columns).write.parquet(path)
    depth = F.when(~is_bad_number("depth"), F.col("depth"))
    per_city = spark.read.schema(located.select(*columns).schema).parquet(path).groupBy(
        "country", "state", "city", "city_id"
    ).agg(
        F.count(F.lit(1)).alias("n"), F.max(valid_magnitude("mag")).alias("top"),
        F.sum(depth).alias("depths"), F.count(depth).alias("n_depths"),
    )
    out = None
    for level, keys in {
        "country": ["country"], "state": ["country", "state"], "city": ["country", "state", "city", "city_id"]
    }.items():
        rows = per_city.groupBy(*keys).agg(
            F.sum("n").alias("event_count"), F.max("top").alias("max_mag"),
            F.try_divide(F.sum("depths"), F.sum("n_depths")).alias("avg_depth"),
        ).withColumn("level", F.lit(level))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("level", "country", "state", "city", "city_id", "event_count", "max_mag", "avg_depth")


def run_locate_events_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = current_events(quake_features(spark, tables_dir), ["mag", "longitude", "latitude", "depth"])
    path = os.path.join(run_folder(spark, "locate_events_by_city"), "event_cities")
    return locate_events_by_city(events, cities(spark, tables_dir), path)


# --- reference SQL (DuckDB dialect), compared with the job in tests -----------

LOCATE_EVENTS_BY_CITY_SQL = """
WITH ev AS (
  SELECT id, properties.mag AS mag, geometry.coordinates AS c FROM quake_features
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY properties.updated DESC NULLS LAST, doc_id DESC) = 1),
places AS (SELECT DISTINCT c[1] AS lon, c[2] AS lat FROM ev WHERE c[1] BETWEEN -180 AND 180 AND c[2] BETWEEN -90 AND 90),
nearest AS (
  SELECT lon, lat, arg_min(city_id, (round(
           pow(sin(radians(latitude - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2), 15), city_id)) AS city_id
  FROM places, cities WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 GROUP BY lon, lat),
located AS (
  SELECT country, state, city, city_id, CASE WHEN NOT isnan(mag) THEN mag END AS mag,
         CASE WHEN isfinite(c[3]) THEN c[3] END AS depth
  FROM ev JOIN nearest ON c[1] = lon AND c[2] = lat JOIN cities USING (city_id))
SELECT CASE WHEN grouping(city_id) = 0 THEN 'city' WHEN grouping(state) = 0 THEN 'state' ELSE 'country' END AS level,
       country, state, city, city_id, count(*) AS event_count, max(mag) AS max_mag, avg(depth) AS avg_depth
FROM located GROUP BY GROUPING SETS ((country), (country, state), (country, state, city, city_id))
"""
