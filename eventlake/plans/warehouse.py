"""Loading window documents into the seven keyed event tables.

Loading is insert-only and proceeds window by window: documents are batches,
taken in a given order, and the first batch holding an event id fixes its
version. Rather than running one Spark job per window, a load takes any
number of batches at once and reproduces the window-by-window result with
set operations keyed on the batch number:

* each id keeps its row from its earliest batch (``min_by``; a partial
  aggregation, so a hot id is reduced before the shuffle);
* ids already stored by earlier loads are skipped (anti join on the narrow
  ``_events`` index of ``id, pid``);
* ``pid`` continues from the stored maximum in order of batch, then time
  (null last), then id, through the range-partitioned dense numbering;
* new dimension members get keys after the stored maximum in order of the
  first ``pid`` listing them; stored keys never change;
* the source bridge pairs each source with the id at its position and finds
  that id's ``pid`` among the events loaded by the same or an earlier batch.

A load is one commit (see ``operators.commits``): it is seen as a whole or not at all, a
committed load is skipped on replay, and one that stopped is simply run again. Its marker
keeps the greatest keys, so the next load need not look for them. The files of
``properties`` and ``geometry`` are laid out by event month, and a time range reads its
months only. ``plans.revisions`` corrects events that are stored already.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.columns import epoch_ms_to_timestamp, hour_of_day, magnitude_bin, month_start, valid_magnitude
from eventlake.operators.commits import LOAD, CommittedTables
from eventlake.operators.joins import broadcast_if_small
from eventlake.operators.keys import assign_dense_keys
from eventlake.operators.normalize import (
    dimension_lookup,
    join_event_geometry,
    related_events_table,
    source_tokens,
    type_tokens,
)
from eventlake.plans.magnitude import count_by_bin_hour, rank_within_bin
from eventlake.schema import GEOMETRY_TABLE_COLUMNS, PROPERTIES_TABLE_COLUMNS, TABLE_NAMES, TABLE_SCHEMAS
from eventlake.session import run_folder
from eventlake.sources.tables import fetch_log, known_sources, known_types, quake_features

EVENTS_INDEX = "_events"
DOCUMENTS_INDEX = "_documents"
REVISED_EVENTS = "_revised_events"
DROPPED_LINKS = "_dropped_links"
EVENT_MONTH = "event_month"
REPORTED_ID = "reported_id"
_BY_MONTH = {"properties": EVENT_MONTH, "geometry": EVENT_MONTH}
_SCHEMAS = {
    name: f"{schema}, {EVENT_MONTH} date" if name in _BY_MONTH else schema for name, schema in TABLE_SCHEMAS.items()
} | {
    "sources_properties": f"{TABLE_SCHEMAS['sources_properties']}, {REPORTED_ID} string",
    EVENTS_INDEX: "id string, pid bigint, doc_id bigint",
    DOCUMENTS_INDEX: "doc_id bigint, batch_no bigint",
    REVISED_EVENTS: "pid bigint, id string, old_doc_id bigint, new_doc_id bigint, changed_fields string",
    DROPPED_LINKS: f"sid bigint, {REPORTED_ID} string",
}
# Rows of an event go by its key; a link belongs to all events that list it.
_REPLACED = {name: (REVISED_EVENTS, {"pid": "pid"}) for name in ("properties", "geometry", "types_properties", EVENTS_INDEX)} | {
    "related_events": (REVISED_EVENTS, {"original_event_pid": "pid"}),
    "sources_properties": (DROPPED_LINKS, {"sid": "sid", REPORTED_ID: REPORTED_ID}),
}
_TABLE_KEYS = {"properties": "pid", "geometry": "pid", "sources": "sid", "types": "tid"}
# Tables whose greatest key a load keeps in its marker; geometry has the keys of properties.
_OWN_KEYS = {"properties": "pid", "sources": "sid", "types": "tid"}

_LOAD_FIELDS = {
    "mag": "properties.mag", "place": "properties.place", "time_ms": "properties.time",
    "updated_ms": "properties.updated", "tz": "properties.tz", "felt": "properties.felt",
    "cdi": "properties.cdi", "mmi": "properties.mmi", "alert": "properties.alert",
    "status": "properties.status", "tsunami": "properties.tsunami", "sig": "properties.sig",
    "net": "properties.net", "code": "properties.code", "ids": "properties.ids",
    "sources": "properties.sources", "types": "properties.types", "nst": "properties.nst",
    "dmin": "properties.dmin", "rms": "properties.rms", "gap": "properties.gap",
    "magType": "properties.magType", "type": "properties.type", "title": "properties.title",
}


class Warehouse(CommittedTables):
    """The seven event tables plus load bookkeeping under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _SCHEMAS, _OWN_KEYS, _BY_MONTH, _REPLACED)

    def create(self, sources: DataFrame, types: DataFrame) -> None:
        """Create all tables, typed and empty but for the known dimension members.

        This is load 0. Tables that exist already stay as they are.
        """
        if self.committed_loads():
            return
        tables = {name: self.spark.createDataFrame([], schema) for name, schema in _SCHEMAS.items() if name not in self.lists}
        tables["sources"] = sources.select("sid", "sources")
        tables["types"] = types.select("tid", "types")
        self.append(tables, 0)

    def events_between(self, start: dt.datetime, end: dt.datetime, table: str = "properties") -> DataFrame:
        """Stored events of ``start`` <= time < ``end``; other months' files are not read.

        For ``geometry``, which holds no times, all events of the months in question.
        """
        bounds = [F.lit(t).cast("timestamp_ntz") for t in (start, end)]
        rows = self.read(table).where(F.col(EVENT_MONTH).between(*map(month_start, bounds)))
        if table == "properties":
            rows = rows.where((F.col("time") >= bounds[0]) & (F.col("time") < bounds[1]))
        return rows.drop(EVENT_MONTH)

    def tables(self) -> dict[str, DataFrame]:
        """The seven event tables as of the committed loads."""
        loads = self.committed_loads()
        return {name: self.read(name, loads).drop(EVENT_MONTH, REPORTED_ID) for name in TABLE_NAMES}

    def register_views(self, prefix: str = "") -> None:
        """A temporary view per event table over the committed loads, for SQL."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(f"{prefix}{name}")

    def row_counts(self) -> DataFrame:
        """Rows per event table over committed loads."""
        out = None
        for name, df in self.tables().items():
            n = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            out = n if out is None else out.unionByName(n)
        return out

    def additions(self) -> DataFrame:
        """Rows and keys that each load after the first state added to each table."""
        commits = self.markers().where((F.col("load_id") > 0) & F.startswith("commit", F.lit(LOAD)))
        loads, out = self.committed_loads(), None
        for name in TABLE_NAMES:
            key = F.col(_TABLE_KEYS[name]) if name in _TABLE_KEYS else F.lit(None).cast("long")
            added = self.read_commits(name, loads).groupBy("commit").agg(
                F.count(F.lit(1)).alias("n"), F.min(key).alias("first_key"), F.max(key).alias("last_key")
            )
            rows = commits.join(added, "commit", "left").select(
                F.col("load_id").alias("load_no"),
                "load_month",
                F.lit(name).alias("table_name"),
                F.coalesce("n", F.lit(0)).alias("rows_added"),
                "first_key",
                "last_key",
            )
            out = rows if out is None else out.unionByName(rows)
        return out


def load_rows(features: DataFrame, *carried: str) -> DataFrame:
    """The flat fields that a load stores, of all feature rows that have an id, and columns in ``carried``."""
    return features.where(F.col("id").isNotNull()).select(
        "id",
        *carried,
        "doc_id",
        *[F.col(path).alias(name) for name, path in _LOAD_FIELDS.items()],
        F.get(F.col("geometry.coordinates"), 0).alias("longitude"),
        F.get(F.col("geometry.coordinates"), 1).alias("latitude"),
        F.get(F.col("geometry.coordinates"), 2).alias("depth"),
    )


def _first_versions(rows: DataFrame, order: DataFrame) -> DataFrame:
    """Per id, its row from the earliest batch (greatest ``updated`` within it)."""
    rows = rows.join(broadcast_if_small(order.select("doc_id", "batch_no")), "doc_id")
    payload_cols = [c for c in rows.columns if c != "id"]
    key = F.struct(
        F.col("batch_no"),
        F.col("updated_ms").isNull(),
        F.negative(F.coalesce(F.col("updated_ms"), F.lit(0))),
        F.col("doc_id"),
    )
    picked = rows.groupBy("id").agg(F.min_by(F.struct(*payload_cols), key).alias("_v"))
    return picked.select("id", *[F.col(f"_v.{c}").alias(c) for c in payload_cols])


def _new_members(stored: DataFrame, tokens: DataFrame, value: str, key: str, start: int) -> DataFrame:
    """New dimension members with keys after ``start``."""
    first = tokens.groupBy(value).agg(F.min("pid").alias("_first_pid"))
    new = first.join(stored.select(value), value, "left_anti")
    order = [F.asc("_first_pid"), F.asc(value)]
    return assign_dense_keys(new, order, key, start).select(key, value)


def new_members(
    wh: Warehouse, loads: dict[int, str], s_tokens: DataFrame, t_tokens: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Members that the tables lack, as ``sources`` and ``types``, and the key of every member by its text."""
    stored_sources, stored_types = wh.read("sources", loads), wh.read("types", loads)
    new_sources = _new_members(stored_sources, s_tokens, "sources", "sid", wh.last_key("sid"))
    new_types = _new_members(stored_types, t_tokens, "types", "tid", wh.last_key("tid"))
    s_lookup = dimension_lookup(stored_sources.unionByName(new_sources), "sources", "sid")
    t_lookup = dimension_lookup(stored_types.unionByName(new_types), "types", "tid")
    return new_sources, new_types, broadcast_if_small(s_lookup), broadcast_if_small(t_lookup)


def with_times(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"time": epoch_ms_to_timestamp("time_ms"), "updated": epoch_ms_to_timestamp("updated_ms")})


def event_rows(keyed: DataFrame, t_tokens: DataFrame, t_lookup: DataFrame) -> dict[str, DataFrame]:
    """The rows of all tables that hold rows of single events."""
    event_month = month_start("time").alias(EVENT_MONTH)
    return {
        "properties": keyed.select(*PROPERTIES_TABLE_COLUMNS, event_month),
        "geometry": keyed.select(*GEOMETRY_TABLE_COLUMNS, event_month),
        "types_properties": t_tokens.join(t_lookup, "types", "left").select("tid", "pid"),
        "related_events": related_events_table(keyed),
        EVENTS_INDEX: keyed.select("id", "pid", "doc_id"),
    }


def load_batches(
    wh: Warehouse,
    rows: DataFrame,
    order: DataFrame,
    load_id: int,
    month: dt.date | None = None,
    label: str | None = None,
) -> bool:
    """Load the documents of ``rows`` in the batch order ``order`` (doc_id, batch_no).

    ``rows`` are those of ``load_rows``; the tables of ``wh`` must exist. Ids and
    members are read back from them, the last keys from the marker of the last load.
    Returns False when ``load_id`` is already committed (a replay), True after
    loading. ``label`` says what was loaded.
    """
    loads = wh.committed_loads()
    if load_id in loads:
        return False
    stored_events = wh.read(EVENTS_INDEX, loads)

    events = _first_versions(rows, order).join(stored_events.select("id"), "id", "left_anti")
    pid_order = [F.asc("batch_no"), F.asc_nulls_last("time_ms"), F.asc("id")]
    keyed = with_times(assign_dense_keys(events, pid_order, "pid", start=wh.last_key("pid")))

    s_tokens, t_tokens = source_tokens(keyed, "batch_no"), type_tokens(keyed)
    new_sources, new_types, s_lookup, t_lookup = new_members(wh, loads, s_tokens, t_tokens)

    pairs = s_tokens.select("batch_no", "sources", "id_str").distinct()
    ids = stored_events.select("id", "pid", F.lit(-1).cast("long").alias("batch_no")).unionByName(
        keyed.select("id", "pid", "batch_no")
    )
    ids = ids.select(F.col("id").alias("id_str"), "pid", F.col("batch_no").alias("loaded_in"))
    known_by_then = (pairs["id_str"] == ids["id_str"]) & (ids["loaded_in"] <= pairs["batch_no"])
    resolved = pairs.join(ids, known_by_then, "left").select("sources", "pid", pairs["id_str"].alias(REPORTED_ID))
    wh.append(
        event_rows(keyed, t_tokens, t_lookup)
        | {
            "sources": new_sources,
            "types": new_types,
            "sources_properties": resolved.join(s_lookup, "sources", "left").select("sid", "pid", REPORTED_ID),
            DOCUMENTS_INDEX: order.select("doc_id", "batch_no"),
        },
        load_id,
        month,
        label,
    )
    return True


def window_order(features: DataFrame, log: DataFrame) -> DataFrame:
    """``doc_id, batch_no, load_month``: documents by window start (null last), then doc_id."""
    starts = log.groupBy("doc_id").agg(F.min("window_start").alias("window_start"))
    docs = features.select("doc_id").distinct().join(starts, "doc_id", "left")
    numbered = assign_dense_keys(
        docs, [F.asc_nulls_last("window_start"), F.asc("doc_id")], "batch_no"
    )
    return numbered.select("doc_id", "batch_no", month_start("window_start").alias("load_month"))


def load_event_warehouse(
    spark: SparkSession,
    features: DataFrame,
    log: DataFrame,
    sources: DataFrame,
    types: DataFrame,
    root: str,
    load_id: int = 1,
) -> Warehouse:
    """Load every fetched document at once into the warehouse at ``root``."""
    wh = Warehouse(spark, root)
    wh.create(sources, types)
    load_batches(wh, load_rows(features), window_order(features, log), load_id)
    return wh


def load_month_by_month(
    spark: SparkSession,
    features: DataFrame,
    log: DataFrame,
    sources: DataFrame,
    types: DataFrame,
    root: str,
) -> DataFrame:
    """Load all documents not loaded yet, one load per calendar month; what each load added.

    A month is that of a document's window start; documents without one come
    last. Every load knows only what the tables hold. The rows are dealt out by
    month once, so that a load reads its own month and nothing else. A repeated
    call finds nothing to load, and one after a stop goes on with the month
    that was not committed.
    """
    wh = Warehouse(spark, root)
    wh.create(sources, types)
    done = wh.read(DOCUMENTS_INDEX).select("doc_id")
    order = window_order(features, log).join(done, "doc_id", "left_anti")
    months = [r["load_month"] for r in order.select("load_month").distinct().collect()]
    if months:
        by_month = run_folder(spark, "features_by_month")
        rows = load_rows(features).join(broadcast_if_small(order.drop("batch_no")), "doc_id")
        rows.write.partitionBy("load_month").parquet(by_month)
        rows = spark.read.schema(rows.schema).parquet(by_month)
        next_load = max(wh.committed_loads()) + 1
        for n, month in enumerate(sorted(months, key=lambda m: (m is None, m)), next_load):
            this_month = F.col("load_month").eqNullSafe(F.lit(month).cast("date"))
            load_batches(wh, rows.where(this_month).drop("load_month"), order.where(this_month), n, month)
    return wh.additions()


def assess_events(wh: Warehouse) -> DataFrame:
    """The biggest events with their location, and each magnitude bin's peak hours.

    Both answers come from the stored tables. The greatest magnitude is found
    first and then joined, so that ties never gather in one task.
    """
    tables = wh.tables()
    events = tables["properties"]
    top = events.agg(F.max(valid_magnitude("mag")).alias("mag"))
    biggest = join_event_geometry(events.join(F.broadcast(top), "mag"), tables["geometry"])
    binned = events.select(magnitude_bin("mag").alias("mag_bin"), hour_of_day("time").alias("event_hour"))
    hours = rank_within_bin(count_by_bin_hour(binned.where(F.col("mag_bin").isNotNull()))).where("rk = 1")
    answers = biggest.select(
        F.lit("biggest_event").alias("question"), "id", "mag", "place", "time", "longitude", "latitude", "depth"
    ).unionByName(
        hours.select(F.lit("peak_hour").alias("question"), "mag_bin", "event_hour", "event_times"),
        allowMissingColumns=True,
    )
    return answers.select(
        "question", "mag_bin", "event_hour", "event_times",
        "id", "mag", "place", "time", "longitude", "latitude", "depth",
    )


def _feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    readers = (quake_features, fetch_log, known_sources, known_types)
    return tuple(read(spark, tables_dir) for read in readers)


def run_load_event_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "event_warehouse")
    return load_event_warehouse(spark, *_feed(spark, tables_dir), root).row_counts()


def run_load_month_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "monthly_warehouse")
    return load_month_by_month(spark, *_feed(spark, tables_dir), root)


def run_assess_event_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse, then answer the two questions from its tables."""
    root = run_folder(spark, "assessed_warehouse")
    return assess_events(load_event_warehouse(spark, *_feed(spark, tables_dir), root))


# --- reference SQL (DuckDB dialect), compared with the job in tests -----------

_TOK = "list_filter(string_split({c}, ','), lambda x: x <> '')"

LOAD_EVENT_WAREHOUSE_SQL = f"""
WITH starts AS (SELECT doc_id, min(window_start) AS ws FROM fetch_log GROUP BY doc_id),
docs AS (SELECT doc_id, row_number() OVER (ORDER BY ws NULLS LAST, doc_id) AS batch_no
         FROM (SELECT DISTINCT doc_id FROM quake_features) d LEFT JOIN starts USING (doc_id)),
ev AS (SELECT q.id, d.batch_no, {_TOK.format(c='q.properties.sources')} AS ts,
              {_TOK.format(c='q.properties.ids')} AS ti, {_TOK.format(c='q.properties.types')} AS tt
       FROM quake_features q JOIN docs d USING (doc_id)
       QUALIFY row_number() OVER (PARTITION BY q.id
         ORDER BY d.batch_no, q.properties.updated DESC NULLS LAST, q.doc_id) = 1),
pairs AS (SELECT DISTINCT batch_no, ts[i] AS s, ti[i] AS idstr
          FROM ev, LATERAL (SELECT unnest(range(1, len(ts) + 1)) AS i)),
stoks AS (SELECT DISTINCT unnest(ts) AS v FROM ev),
ttoks AS (SELECT DISTINCT unnest(tt) AS v FROM ev)
SELECT 'properties' AS table_name, count(*) AS row_count FROM ev
UNION ALL SELECT 'geometry', count(*) FROM ev
UNION ALL SELECT 'sources', (SELECT count(*) FROM known_sources)
  + (SELECT count(*) FROM stoks WHERE v NOT IN (SELECT sources FROM known_sources))
UNION ALL SELECT 'sources_properties', (SELECT count(*) FROM pairs)
UNION ALL SELECT 'types', (SELECT count(*) FROM known_types)
  + (SELECT count(*) FROM ttoks WHERE v NOT IN (SELECT types FROM known_types))
UNION ALL SELECT 'types_properties', (SELECT CAST(coalesce(sum(len(tt)), 0) AS BIGINT) FROM ev)
UNION ALL SELECT 'related_events', (SELECT CAST(coalesce(sum(len(ti)), 0) AS BIGINT) FROM ev)
"""

ASSESS_EVENT_WAREHOUSE_SQL = """
WITH starts AS (SELECT doc_id, min(window_start) AS ws FROM fetch_log GROUP BY doc_id),
ev AS (SELECT q.id, q.properties.mag AS mag, q.properties.place AS place,
              epoch_ms(q.properties.time) AS time, q.geometry.coordinates AS c
       FROM quake_features q LEFT JOIN starts USING (doc_id) WHERE q.id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY ws NULLS LAST, doc_id) = 1),
hours AS (SELECT CASE WHEN mag >= 6 THEN '>6'
                      ELSE concat(CAST(floor(mag) AS INTEGER), '-', CAST(floor(mag) AS INTEGER) + 1) END AS mag_bin,
                 CAST(hour(time) AS INTEGER) AS event_hour, count(*) AS event_times
          FROM ev WHERE mag >= 0 AND NOT isnan(mag) GROUP BY ALL)
SELECT 'biggest_event' AS question, NULL AS mag_bin, NULL AS event_hour, NULL AS event_times,
       id, mag, place, time, c[1] AS longitude, c[2] AS latitude, c[3] AS depth
FROM ev WHERE mag = (SELECT max(mag) FROM ev WHERE NOT isnan(mag))
UNION ALL
SELECT 'peak_hour', mag_bin, event_hour, event_times, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM hours QUALIFY rank() OVER (PARTITION BY mag_bin ORDER BY event_times DESC) = 1
"""
