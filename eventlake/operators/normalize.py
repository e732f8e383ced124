"""Normalising events into the seven relational tables.

Input is a keyed event frame: one row per event with ``pid`` and the flat
fields, including the three comma-wrapped lists. The lists become child rows
with built-in generators (``explode`` / ``posexplode``), never a Python loop.

Dimension lookups (network codes, product types) are small and broadcast
behind a size check; the token columns are very skewed (every event lists
``origin``), so a shuffled join on them would put one value in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import split_wrapped_list
from eventlake.operators.joins import broadcast_if_small
from eventlake.operators.keys import assign_dense_keys, max_key
from eventlake.schema import GEOMETRY_TABLE_COLUMNS, PROPERTIES_TABLE_COLUMNS

# Flat fields an event frame needs to build all seven tables.
EVENT_FIELDS = [
    "mag", "place", "time", "time_ms", "updated", "tz", "felt", "cdi", "mmi",
    "alert", "status", "tsunami", "sig", "net", "code", "nst", "dmin", "rms",
    "gap", "magType", "type", "title", "ids", "sources", "types", "longitude",
    "latitude", "depth",
]


def pid_order() -> list:
    """Order of event keys: time (null last), then id."""
    return [F.asc_nulls_last("time_ms"), F.asc("id")]


def key_events(events: DataFrame, start: int = 0) -> DataFrame:
    """Number events densely from ``start`` + 1 by time (null last), then id."""
    return assign_dense_keys(events, pid_order(), "pid", start)


def properties_table(keyed: DataFrame) -> DataFrame:
    """The events table: attributes without the list columns, url or detail."""
    return keyed.select(*PROPERTIES_TABLE_COLUMNS)


def geometry_table(keyed: DataFrame) -> DataFrame:
    """The location table: longitude, latitude, depth, id, pid."""
    return keyed.select(*GEOMETRY_TABLE_COLUMNS)


def type_tokens(keyed: DataFrame) -> DataFrame:
    """One row per token of each event's ``types`` list, repeats kept."""
    return keyed.select("pid", F.explode(split_wrapped_list("types")).alias("types"))


def source_tokens(keyed: DataFrame, *carried: str) -> DataFrame:
    """One row per ``sources`` token with the ``ids`` token at the same position.

    The source list sets the row count: surplus ids are ignored and a missing
    id gives a null ``id_str``. Columns named in ``carried`` are kept.
    """
    return keyed.select(
        "pid",
        *carried,
        split_wrapped_list("ids").alias("_ids"),
        F.posexplode(split_wrapped_list("sources")).alias("_pos", "sources"),
    ).select("pid", *carried, "sources", F.get(F.col("_ids"), F.col("_pos")).alias("id_str"))


def related_events_table(keyed: DataFrame) -> DataFrame:
    """One edge per ``ids`` token: event key to the id text, repeats kept."""
    return keyed.select(
        F.col("pid").alias("original_event_pid"),
        F.explode(split_wrapped_list("ids")).alias("related_event_id_str"),
    )


def upsert_dimension(
    stored: DataFrame, tokens: DataFrame, value: str, key: str
) -> DataFrame:
    """Stored members unchanged, plus new values with the next keys.

    ``tokens`` has ``pid`` and ``value``. New values are those absent from the
    stored values; they are numbered after the stored maximum in order of the
    smallest ``pid`` listing them, then their text. Stored keys never change.
    """
    first_seen = tokens.groupBy(value).agg(F.min("pid").alias("_first_pid"))
    known = broadcast_if_small(stored.select(value).distinct())
    new = first_seen.join(known, value, "left_anti")
    numbered = assign_dense_keys(
        new,
        [F.asc("_first_pid"), F.asc(value)],
        key,
        start=max_key(stored, key)
    )
    return stored.select(key, value).unionByName(numbered.select(key, value))


def dimension_lookup(dim: DataFrame, value: str, key: str) -> DataFrame:
    """Value -> key, the smallest key when a stored value repeats."""
    return dim.groupBy(value).agg(F.min(key).alias(key))


def type_bridge(keyed: DataFrame, types_dim: DataFrame) -> DataFrame:
    """(tid, pid) per types token of each event, repeats kept."""
    lookup = broadcast_if_small(dimension_lookup(types_dim, "types", "tid"))
    return type_tokens(keyed).join(lookup, "types", "left").select("tid", "pid")


def source_bridge(keyed: DataFrame, sources_dim: DataFrame) -> DataFrame:
    """Alias-resolved source bridge, one row per distinct (source, paired id).

    ``pid`` is that of the event whose id equals the paired id, else null; a
    network that reported the event under another event's id links there.
    """
    pairs = source_tokens(keyed).select("sources", "id_str").distinct()
    lookup = broadcast_if_small(dimension_lookup(sources_dim, "sources", "sid"))
    with_sid = pairs.join(lookup, "sources", "left")
    ids = keyed.select(F.col("id").alias("id_str"), "pid")
    return with_sid.join(ids, "id_str", "left").select("sid", "pid")


def source_owner_bridge(keyed: DataFrame, sources_dim: DataFrame) -> DataFrame:
    """Distinct (sid, pid) for every event that lists a source: no nulls."""
    lookup = broadcast_if_small(dimension_lookup(sources_dim, "sources", "sid"))
    return (
        source_tokens(keyed)
        .select("pid", "sources")
        .join(lookup, "sources")
        .select("sid", "pid")
        .distinct()
    )


def join_event_geometry(properties: DataFrame, geometry: DataFrame) -> DataFrame:
    """Events with their location: a one-to-one equi-join on ``pid``.

    Both tables are keyed by ``pid`` and of the same size, so the join
    shuffles both sides on ``pid`` (or reads co-partitioned files) and never
    broadcasts a side that grows with the data.
    """
    return properties.join(geometry.drop("id"), "pid")
