"""Flattening feature rows and picking each event's current version.

The feed repeats events: revisions arrive in later windows and replayed
documents repeat rows exactly. Most analyses look at *current events*: per
``id``, the row with the greatest ``properties.updated`` (null lowest), then
the greatest ``doc_id``.

The pick is one ``groupBy('id')`` with ``max_by``. Aggregation is partial
before the shuffle, so an id with very many rows collapses to one row per map
task, and the rows carry only the fields a query asks for: nested-schema
pruning then reads just those leaves from Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import epoch_ms_to_timestamp

# Flat name -> path of the field in a nested feature row. Times stay epoch ms
# here (``time_ms``, ``updated_ms``); ``time`` and ``updated`` are the
# converted UTC timestamps.
_PROPERTY_FIELDS = {
    "mag": "mag", "place": "place", "time_ms": "time", "updated_ms": "updated",
    "tz": "tz", "url": "url", "detail": "detail", "felt": "felt", "cdi": "cdi",
    "mmi": "mmi", "alert": "alert", "status": "status", "tsunami": "tsunami",
    "sig": "sig", "net": "net", "code": "code", "ids": "ids", "sources": "sources",
    "types": "types", "nst": "nst", "dmin": "dmin", "rms": "rms", "gap": "gap",
    "magType": "magType", "type": "type", "title": "title",
}
_COORDINATE_FIELDS = {"longitude": 0, "latitude": 1, "depth": 2}
_DERIVED = ("time", "updated")
FIELD_NAMES = ("id", "doc_id", *_PROPERTY_FIELDS, *_COORDINATE_FIELDS, "n_coordinates")


def field(name: str) -> Column:
    """Expression for flat field ``name`` over a nested feature row."""
    if name in ("id", "doc_id"):
        return F.col(name)
    if name in _PROPERTY_FIELDS:
        return F.col(f"properties.{_PROPERTY_FIELDS[name]}")
    coords = F.col("geometry.coordinates")
    if name in _COORDINATE_FIELDS:
        # Coordinates are longitude, latitude, depth; ``get`` gives null for a
        # short array or a null geometry instead of raising.
        return F.get(coords, _COORDINATE_FIELDS[name])
    if name == "n_coordinates":
        return F.size(coords)
    raise KeyError(name)


def flatten_features(features: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Flat projection of nested feature rows onto the named fields.

    ``time`` / ``updated`` may be requested; they are converted from epoch ms.
    """
    fields = list(dict.fromkeys(fields))
    raw = [f for f in fields if f not in _DERIVED]
    needs = {f"{d}_ms" for d in fields if d in _DERIVED}
    base = list(dict.fromkeys(raw + sorted(needs - set(raw))))
    flat = features.select(*[field(f).alias(f) for f in base])
    out = [
        (epoch_ms_to_timestamp(f"{f}_ms").alias(f) if f in _DERIVED else F.col(f))
        for f in fields
    ]
    return flat.select(*out)


def current_events(features: DataFrame, fields: Iterable[str]) -> DataFrame:
    """One row per event id: its current version, projected onto ``fields``.

    ``features`` are nested feature rows (``id``, ``doc_id``, ``properties``,
    ``geometry``). The output holds ``id`` plus the requested fields.
    """
    fields = [f for f in dict.fromkeys(fields) if f != "id"]
    raw_needed = set()
    for f in fields:
        raw_needed.add(f"{f}_ms" if f in _DERIVED else f)
    payload_cols = sorted(raw_needed)
    flat = features.select(
        F.col("id"),
        F.col("doc_id").alias("_doc_id"),
        F.col("properties.updated").alias("_updated_ms"),
        *[field(f).alias(f) for f in payload_cols],
    )
    order = F.struct(
        F.col("_updated_ms").isNotNull(), F.col("_updated_ms"), F.col("_doc_id")
    )
    payload = F.struct(*[F.col(f) for f in payload_cols]) if payload_cols else F.lit(0)
    picked = flat.groupBy("id").agg(F.max_by(payload, order).alias("_v"))
    out = [F.col("id")]
    for f in fields:
        if f in _DERIVED:
            out.append(epoch_ms_to_timestamp(F.col(f"_v.{f}_ms")).alias(f))
        else:
            out.append(F.col(f"_v.{f}").alias(f))
    return picked.select(*out)


# Reference SQL (DuckDB dialect) for the current events of ``quake_features``,
# flattened; the tests compare the Spark operators with queries built on it.
CURRENT_EVENTS_SQL = """
WITH cur AS (
  SELECT id, doc_id,
         properties.mag AS mag, properties.place AS place,
         properties.time AS time_ms, epoch_ms(properties.time) AS time,
         properties.updated AS updated_ms, epoch_ms(properties.updated) AS updated,
         properties.tz AS tz, properties.felt AS felt, properties.cdi AS cdi,
         properties.mmi AS mmi, properties.alert AS alert, properties.status AS status,
         properties.tsunami AS tsunami, properties.sig AS sig, properties.net AS net,
         properties.code AS code, properties.ids AS ids, properties.sources AS sources,
         properties.types AS types, properties.nst AS nst, properties.dmin AS dmin,
         properties.rms AS rms, properties.gap AS gap, properties.magType AS magType,
         properties.type AS type, properties.title AS title,
         geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude,
         geometry.coordinates[3] AS depth
  FROM quake_features
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY properties.updated DESC NULLS LAST, doc_id DESC) = 1
),
binned AS (
  SELECT *,
         CASE WHEN mag IS NULL OR isnan(mag) THEN NULL
              WHEN mag >= 0 AND mag < 1 THEN '0-1'
              WHEN mag >= 1 AND mag < 2 THEN '1-2'
              WHEN mag >= 2 AND mag < 3 THEN '2-3'
              WHEN mag >= 3 AND mag < 4 THEN '3-4'
              WHEN mag >= 4 AND mag < 5 THEN '4-5'
              WHEN mag >= 5 AND mag < 6 THEN '5-6'
              WHEN mag >= 6 THEN '>6' END AS mag_bin,
         CAST(hour(time) AS INTEGER) AS event_hour,
         CASE WHEN NOT isnan(mag) THEN mag END AS valid_mag,
         CAST(date_trunc('month', time) AS DATE) AS month
  FROM cur
)
"""


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Every nested struct leaf as a top-level column named by its path.

    Arrays stay whole. Names contain ``sep``, so refer to them with backticks.
    """
    from pyspark.sql.types import StructType

    def leaves(schema: StructType, prefix: list[str]):
        for f in schema.fields:
            path = [*prefix, f.name]
            if isinstance(f.dataType, StructType):
                yield from leaves(f.dataType, path)
            else:
                yield path

    cols = []
    for path in leaves(df.schema, []):
        c = F.col(f"`{path[0]}`")
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias(sep.join(path)))
    return df.select(*cols)
