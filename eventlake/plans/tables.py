"""Building the normalised tables from the current events of a feed.

``keyed_current_events`` picks the latest version of every event and numbers
the events 1..N by time (null last), then id; the numbering is the same
however the input is partitioned. Each builder then derives one table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.columns import split_wrapped_list
from eventlake.operators.current import CURRENT_EVENTS_SQL, current_events
from eventlake.operators.normalize import (
    EVENT_FIELDS,
    geometry_table,
    key_events,
    properties_table,
    related_events_table,
    source_bridge,
    source_owner_bridge,
    source_tokens,
    type_bridge,
    type_tokens,
    upsert_dimension,
)
from eventlake.session import run_folder
from eventlake.sources.tables import known_sources, known_types, quake_features


def keyed_current_events(features: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Current events with a dense ``pid``; the frame is checkpointed."""
    fields = fields or EVENT_FIELDS
    need = list(dict.fromkeys(["time_ms", *fields]))
    return key_events(current_events(features, need))


def build_properties_table(features: DataFrame) -> DataFrame:
    return properties_table(keyed_current_events(features))


def build_geometry_table(features: DataFrame) -> DataFrame:
    keyed = keyed_current_events(features, ["longitude", "latitude", "depth"])
    return geometry_table(keyed)


def build_related_events(features: DataFrame) -> DataFrame:
    return related_events_table(keyed_current_events(features, ["ids"]))


def build_sources_dimension(features: DataFrame, stored: DataFrame) -> DataFrame:
    keyed = keyed_current_events(features, ["sources"])
    tokens = keyed.select("pid", F.explode(split_wrapped_list("sources")).alias("sources"))
    return upsert_dimension(stored, tokens, "sources", "sid")


def build_types_dimension(features: DataFrame, stored: DataFrame) -> DataFrame:
    keyed = keyed_current_events(features, ["types"])
    return upsert_dimension(stored, type_tokens(keyed), "types", "tid")


def build_type_bridge(features: DataFrame, stored: DataFrame) -> DataFrame:
    keyed = keyed_current_events(features, ["types"])
    dim = upsert_dimension(stored, type_tokens(keyed), "types", "tid")
    return type_bridge(keyed, dim)


def _sources_dim(keyed: DataFrame, stored: DataFrame) -> DataFrame:
    return upsert_dimension(stored, source_tokens(keyed).select("pid", "sources"), "sources", "sid")


def build_source_bridge(features: DataFrame, stored: DataFrame) -> DataFrame:
    keyed = keyed_current_events(features, ["ids", "sources"])
    return source_bridge(keyed, _sources_dim(keyed, stored))


def build_source_owner_bridge(features: DataFrame, stored: DataFrame) -> DataFrame:
    keyed = keyed_current_events(features, ["ids", "sources"])
    return source_owner_bridge(keyed, _sources_dim(keyed, stored))


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- runners -----------------------------------------------------------------


def run_build_properties_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the events table (no list columns), then read it back."""
    out = os.path.join(run_folder(spark, "properties_table"), "properties")
    return write_and_read(build_properties_table(quake_features(spark, tables_dir)), out)


def run_build_geometry_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_geometry_table(quake_features(spark, tables_dir))


def run_build_related_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_related_events(quake_features(spark, tables_dir))


def run_build_sources_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_sources_dimension(
        quake_features(spark, tables_dir), known_sources(spark, tables_dir)
    )


def run_build_types_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_types_dimension(
        quake_features(spark, tables_dir), known_types(spark, tables_dir)
    )


def run_build_type_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_type_bridge(quake_features(spark, tables_dir), known_types(spark, tables_dir))


def run_build_source_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_source_bridge(
        quake_features(spark, tables_dir), known_sources(spark, tables_dir)
    )


def run_build_source_owner_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_source_owner_bridge(
        quake_features(spark, tables_dir), known_sources(spark, tables_dir)
    )


# --- reference SQL (DuckDB dialect), compared with the jobs in tests ----------

_KEYED = CURRENT_EVENTS_SQL + """
, keyed AS (SELECT *, row_number() OVER (ORDER BY time_ms NULLS LAST, id) AS pid FROM cur)
"""
_TOK = "list_filter(string_split({c}, ','), lambda x: x <> '')"

BUILD_PROPERTIES_TABLE_SQL = _KEYED + """
SELECT id, mag, place, time, updated, tz, felt, cdi, mmi, alert, status, tsunami, sig, net,
       code, nst, dmin, rms, gap, magType, type, title, pid FROM keyed
"""

BUILD_GEOMETRY_TABLE_SQL = _KEYED + """
SELECT longitude, latitude, depth, id, pid FROM keyed
"""

BUILD_RELATED_EVENTS_SQL = _KEYED + f"""
SELECT pid AS original_event_pid, unnest({_TOK.format(c='ids')}) AS related_event_id_str
FROM keyed
"""


def _dimension_sql(col: str, key: str, table: str) -> str:
    return _KEYED + f"""
, toks AS (SELECT pid, unnest({_TOK.format(c=col)}) AS v FROM keyed),
  first AS (SELECT v, min(pid) AS fp FROM toks WHERE v NOT IN (SELECT {col} FROM {table})
            GROUP BY v)
SELECT {key}, {col} FROM {table}
UNION ALL
SELECT (SELECT coalesce(max({key}), 0) FROM {table})
       + row_number() OVER (ORDER BY fp, v) AS {key}, v AS {col} FROM first
"""


BUILD_SOURCES_DIMENSION_SQL = _dimension_sql("sources", "sid", "known_sources")
BUILD_TYPES_DIMENSION_SQL = _dimension_sql("types", "tid", "known_types")

BUILD_TYPE_BRIDGE_SQL = _dimension_sql("types", "tid", "known_types").replace(
    "SELECT tid, types FROM known_types\nUNION ALL", ", dim AS (SELECT tid, types FROM known_types\nUNION ALL", 1
) + f""")
SELECT d.tid, t.pid FROM (SELECT pid, unnest({_TOK.format(c='types')}) AS v FROM keyed) t
LEFT JOIN (SELECT types, min(tid) AS tid FROM dim GROUP BY types) d ON d.types = t.v
"""

_SOURCES_DIM_SQL = _dimension_sql("sources", "sid", "known_sources").replace(
    "SELECT sid, sources FROM known_sources\nUNION ALL",
    ", dim AS (SELECT sid, sources FROM known_sources\nUNION ALL",
    1,
) + f"""),
  lookup AS (SELECT sources, min(sid) AS sid FROM dim GROUP BY sources),
  lists AS (SELECT pid, {_TOK.format(c='sources')} AS ts, {_TOK.format(c='ids')} AS ti FROM keyed)
"""

BUILD_SOURCE_BRIDGE_SQL = _SOURCES_DIM_SQL + """
, pairs AS (SELECT DISTINCT ts[i] AS s, ti[i] AS idstr
            FROM lists, LATERAL (SELECT unnest(range(1, len(ts) + 1)) AS i))
SELECT l.sid, k.pid FROM pairs p
LEFT JOIN lookup l ON l.sources = p.s
LEFT JOIN keyed k ON k.id = p.idstr
"""

BUILD_SOURCE_OWNER_BRIDGE_SQL = _SOURCES_DIM_SQL + """
SELECT DISTINCT l.sid, t.pid FROM (SELECT pid, unnest(ts) AS s FROM lists) t
JOIN lookup l ON l.sources = t.s
"""
