"""Correcting stored events with later revisions of them.

A load stores each event as it first saw it. The feed revises events for weeks: magnitudes
settle, reviewers confirm, other networks report. ``revise_events`` brings the stored tables
up to the latest version of every event, in one commit (see ``operators.commits``):

* an event keeps its ``pid`` and members keep their keys; members that only the new version
  lists get the next keys;
* only rows of replaced events are written, whatever the size of the tables;
* a stop before the commit leaves the old rows in force, and the next call starts anew;
* versions are compared by three narrow columns, and whole rows are read for replaced
  events only.

A link between a network and a reported id belongs to every event that lists it. It goes
when no stored event lists it any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.commits import REVISION
from eventlake.operators.joins import broadcast_if_small
from eventlake.operators.normalize import source_tokens, type_tokens
from eventlake.plans.warehouse import (
    DOCUMENTS_INDEX,
    DROPPED_LINKS,
    EVENTS_INDEX,
    REPORTED_ID,
    REVISED_EVENTS,
    Warehouse,
    event_rows,
    load_event_warehouse,
    load_rows,
    new_members,
    with_times,
)
from eventlake.schema import PROPERTIES_SCHEMA
from eventlake.session import run_folder
from eventlake.sources.tables import fetch_log, known_sources, known_types, quake_features

NOT_COMPARED = ("url", "detail")  # addresses of the feed, not facts about an event
COMPARED = sorted({*PROPERTIES_SCHEMA.names, "geometry"} - {*NOT_COMPARED})
REPORT = ["id", "old_doc_id", "new_doc_id", "changed_fields"]


def _written(df: DataFrame, job: str) -> DataFrame:
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def outdated_events(index: DataFrame, features: DataFrame) -> DataFrame:
    """``id, pid, old_doc_id, new_doc_id`` of stored events with a later version in ``features``.

    The latest version has the greatest ``updated`` (null lowest), then ``doc_id``. It counts
    as later only if its ``updated`` is greater than that of the stored version.
    """
    updated = F.struct(F.col("properties.updated").isNotNull().alias("known"), F.col("properties.updated").alias("ms"))
    rows = features.where("id is not null").select("id", "doc_id", updated.alias("updated"))
    latest = rows.groupBy("id").agg(F.max(F.struct("updated", "doc_id")).alias("latest"))
    held = rows.join(index, ["id", "doc_id"]).groupBy("id", "pid", "doc_id").agg(F.max("updated").alias("updated"))
    return latest.join(held, "id").where("latest.updated > updated").select(
        "id", "pid", F.col("doc_id").alias("old_doc_id"), F.col("latest.doc_id").alias("new_doc_id")
    )


def both_versions(outdated: DataFrame, features: DataFrame) -> DataFrame:
    """``id, pid, old, new``: the stored and the latest version of each outdated event, as sent."""
    docs = F.posexplode(F.array("old_doc_id", "new_doc_id")).alias("age", "doc_id")
    rows = features.join(broadcast_if_small(outdated.select("id", "pid", docs)), ["id", "doc_id"])
    version = F.struct("doc_id", "properties", "geometry")
    return rows.groupBy("id", "pid").agg(F.min_by(version, "age").alias("old"), F.max_by(version, "age").alias("new"))


def changes(versions: DataFrame) -> DataFrame:
    """Per event, the documents of both versions and the names of all fields that differ."""

    def value(version: str, name: str):
        return F.col(f"{version}.{name}" if name == "geometry" else f"{version}.properties.{name}")

    differing = [F.when(~value("old", name).eqNullSafe(value("new", name)), F.lit(name)) for name in COMPARED]
    return versions.select(
        "pid",
        "id",
        F.col("old.doc_id").alias("old_doc_id"),
        F.col("new.doc_id").alias("new_doc_id"),
        F.concat_ws(",", *differing).alias("changed_fields"),
    )


def _links(keyed: DataFrame) -> DataFrame:
    return source_tokens(keyed).select("sources", F.col("id_str").alias(REPORTED_ID)).distinct()


def unlisted_links(links: DataFrame, index: DataFrame, features: DataFrame) -> DataFrame:
    """Those of ``links`` that no event of ``index`` lists; of the feed, only two columns are read."""
    if links.isEmpty():
        return links
    lists = features.select("id", "doc_id", F.col("properties.ids").alias("ids"), F.col("properties.sources").alias("sources"))
    others = source_tokens(lists.join(index, ["id", "doc_id"]))
    wanted = broadcast_if_small(links.select(F.col("sources").alias("_source"), F.col(REPORTED_ID).alias("_id")))
    same = (F.col("sources") == F.col("_source")) & F.col("id_str").eqNullSafe(F.col("_id"))
    return links.subtract(others.join(wanted, same, "left_semi").select("sources", "id_str"))


def revise_events(wh: Warehouse, features: DataFrame) -> DataFrame:
    """Replace stored events by later versions in ``features``; one row per replaced event.

    Says which documents held the old and the new version and which fields differ. Called
    again, it finds nothing to replace. Events that are not stored yet are left to the loads.
    """
    loads = wh.committed_loads()
    index = wh.read(EVENTS_INDEX, loads)
    outdated = _written(outdated_events(index, features), "outdated_events")
    if outdated.isEmpty():
        return wh.read(REVISED_EVENTS, {}).select(*REPORT)
    versions = _written(both_versions(outdated, features), "revised_versions")
    old, new = (load_rows(versions.select("id", "pid", f"{version}.*"), "pid") for version in ("old", "new"))
    new = with_times(new)

    t_tokens = type_tokens(new)
    new_sources, new_types, s_lookup, t_lookup = new_members(wh, loads, source_tokens(new), t_tokens)
    listed = _links(new)
    unchanged = index.join(outdated.select("id"), "id", "left_anti")
    no_more_listed = unlisted_links(_written(_links(old).subtract(listed), "unlisted_links"), unchanged, features)
    linked = wh.read("sources_properties", loads).select(F.col("sid").alias("_sid"), F.col(REPORTED_ID).alias("_id"))
    known = (F.col("sid") == F.col("_sid")) & F.col(REPORTED_ID).eqNullSafe(F.col("_id"))
    links = listed.join(s_lookup, "sources").join(linked, known, "left_anti")

    number = max(loads) + 1
    wh.append(
        event_rows(new, t_tokens, t_lookup)
        | {
            "sources": new_sources,
            "types": new_types,
            "sources_properties": links.join(index.select(F.col("id").alias(REPORTED_ID), "pid"), REPORTED_ID, "left")
            .select("sid", "pid", REPORTED_ID),
            DOCUMENTS_INDEX: wh.read(DOCUMENTS_INDEX, {}),
            REVISED_EVENTS: changes(versions),
            DROPPED_LINKS: no_more_listed.join(s_lookup, "sources").select("sid", REPORTED_ID),
        },
        number,
        kind=REVISION,
    )
    return wh.read(REVISED_EVENTS, {number: wh.committed_loads()[number]}).select(*REPORT)


def run_revise_event_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the event tables as first reported, then correct them with all later revisions."""
    features = quake_features(spark, tables_dir)
    feed = [read(spark, tables_dir) for read in (fetch_log, known_sources, known_types)]
    return revise_events(load_event_warehouse(spark, features, *feed, run_folder(spark, "revised_warehouse")), features)


# --- reference SQL (DuckDB dialect), compared with the job in tests -----------

_DIFFERING = ", ".join(
    f"CASE WHEN o.{f} IS DISTINCT FROM n.{f} THEN '{name}' END"
    for name in COMPARED
    for f in ["geometry" if name == "geometry" else f"properties.{name}"]
)

REVISE_EVENT_WAREHOUSE_SQL = f"""
WITH starts AS (SELECT doc_id, min(window_start) AS ws FROM fetch_log GROUP BY doc_id),
o AS (SELECT q.* FROM quake_features q LEFT JOIN starts USING (doc_id) WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY ws NULLS LAST, doc_id) = 1),
n AS (SELECT * FROM quake_features
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY properties.updated DESC NULLS LAST, doc_id DESC) = 1)
SELECT o.id, o.doc_id AS old_doc_id, n.doc_id AS new_doc_id, concat_ws(',', {_DIFFERING}) AS changed_fields
FROM o JOIN n USING (id)
WHERE n.properties.updated > o.properties.updated OR (o.properties.updated IS NULL AND n.properties.updated IS NOT NULL)
"""
