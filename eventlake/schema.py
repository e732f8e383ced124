"""Fixed schemas of the feed and of the normalised tables.

Schemas are declared, never inferred, so that an empty batch or an all-null
column cannot change a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 fields of a feature's ``properties`` object, as the feed sends them.
PROPERTIES_SCHEMA = T.StructType(
    [
        T.StructField("mag", T.DoubleType()),
        T.StructField("place", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("tz", T.DoubleType()),
        T.StructField("url", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("felt", T.DoubleType()),
        T.StructField("cdi", T.DoubleType()),
        T.StructField("mmi", T.DoubleType()),
        T.StructField("alert", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("tsunami", T.LongType()),
        T.StructField("sig", T.LongType()),
        T.StructField("net", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("ids", T.StringType()),
        T.StructField("sources", T.StringType()),
        T.StructField("types", T.StringType()),
        T.StructField("nst", T.DoubleType()),
        T.StructField("dmin", T.DoubleType()),
        T.StructField("rms", T.DoubleType()),
        T.StructField("gap", T.DoubleType()),
        T.StructField("magType", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

GEOMETRY_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("properties", PROPERTIES_SCHEMA),
        T.StructField("geometry", GEOMETRY_SCHEMA),
    ]
)

# A GeoJSON FeatureCollection; ``metadata`` and ``bbox`` are ignored.
COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(FEATURE_SCHEMA)),
    ]
)

# A feature row of the landed feed table: the feature plus its document.
FEATURE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("properties", PROPERTIES_SCHEMA),
        T.StructField("geometry", GEOMETRY_SCHEMA),
    ]
)

RAW_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Attributes of the events table, in stored order (lists, url and detail are
# not stored).
PROPERTIES_TABLE_COLUMNS = (
    "id", "mag", "place", "time", "updated", "tz", "felt", "cdi", "mmi", "alert",
    "status", "tsunami", "sig", "net", "code", "nst", "dmin", "rms", "gap",
    "magType", "type", "title", "pid",
)

GEOMETRY_TABLE_COLUMNS = ("longitude", "latitude", "depth", "id", "pid")

# The seven normalised tables, in the order a load writes them.
TABLE_SCHEMAS = {
    "properties": (
        "id string, mag double, place string, time timestamp_ntz, updated timestamp_ntz, tz double,"
        " felt double, cdi double, mmi double, alert string, status string, tsunami bigint, sig bigint,"
        " net string, code string, nst double, dmin double, rms double, gap double, magType string,"
        " type string, title string, pid bigint"
    ),
    "geometry": "longitude double, latitude double, depth double, id string, pid bigint",
    "sources": "sid bigint, sources string",
    "sources_properties": "sid bigint, pid bigint",
    "types": "tid bigint, types string",
    "types_properties": "tid bigint, pid bigint",
    "related_events": "original_event_pid bigint, related_event_id_str string",
}
TABLE_NAMES = tuple(TABLE_SCHEMAS)
