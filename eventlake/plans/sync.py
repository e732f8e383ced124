"""Bringing the event tables up to date: request, land and load in one job.

A run has three steps, and each is one commit:

1. The windows without a successful answer are requested, with retries. Every attempt
   is stored with its status and answer.
2. The answers are parsed. Unreadable documents and features without an id are set apart.
3. The documents are loaded into the event tables, in order of their windows.

A call after a stop finishes the run that was begun, from its first missing step on. Any
other call starts a new run, which requests only windows that have no answer yet.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.commits import CommittedTables
from eventlake.operators.keys import assign_dense_keys
from eventlake.plans.fetching import successful_windows
from eventlake.plans.warehouse import EVENTS_INDEX, Warehouse, load_batches, load_event_warehouse, load_rows
from eventlake.schema import FEATURE_ROW_SCHEMA
from eventlake.session import run_folder
from eventlake.sources.feed import (
    ATTEMPTS,
    OK,
    RETRY_WAIT_SECONDS,
    landed_documents,
    replay_answers,
    request_log,
    request_pending,
    request_url,
)
from eventlake.sources.geojson import features_of, parse_bodies
from eventlake.sources.tables import feed_responses, fetch_log, known_sources, known_types, quake_features

_FEATURES = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FEATURE_ROW_SCHEMA)
DOCUMENT_TABLES = {
    "features": _FEATURES,
    "features_without_id": _FEATURES,
    "documents": "doc_id bigint, n_features bigint",
    "unreadable_documents": "doc_id bigint, landed_at timestamp_ntz, path string",
}


def landed_features(spark: SparkSession, root: str) -> CommittedTables:
    """The parsed answers: features, and what was set apart; one commit per run."""
    return CommittedTables(spark, root, DOCUMENT_TABLES)


def _parse(documents: CommittedTables, landed: DataFrame, run: int) -> None:
    spark = landed.sparkSession
    path = run_folder(spark, "parsed_answers")
    parsed = parse_bodies(landed)
    parsed.write.parquet(path)  # bodies are parsed once, for all tables
    parsed = spark.read.schema(parsed.schema).parquet(path)
    features = features_of(parsed).select(*[f.name for f in FEATURE_ROW_SCHEMA])
    readable = F.col("features").isNotNull()
    documents.append(
        {
            "features": features.where("id is not null"),
            "features_without_id": features.where("id is null"),
            "documents": parsed.where(readable).select("doc_id", F.size("features").cast("long").alias("n_features")),
            "unreadable_documents": parsed.where(~readable).select("doc_id", "landed_at", "path"),
        },
        run,
    )


def sync_event_feed(
    wh: Warehouse, windows: DataFrame, request: Callable[[DataFrame], DataFrame], root: str
) -> DataFrame:
    """Request, land and load what ``wh`` lacks of ``windows``; one row per requested window.

    ``windows`` has ``doc_id, window_start, window_end, request_url``. ``request`` turns
    windows into attempts: ``fetch_windows`` with its options, or ``replay_answers``.
    ``root`` keeps the requests and the parsed answers. Per window the report tells how
    many requests were sent, the wait due between them, whether it was loaded, failed or
    unreadable, how many features it had and how many events were new.
    """
    spark = wh.spark
    requests = request_log(windows, os.path.join(root, "requests"))
    documents = landed_features(spark, os.path.join(root, "landed"))
    runs = requests.committed_loads()
    run, loads = max(runs, default=0), {c["label"]: c for c in wh.commits()}
    if f"feed run {run}" in loads or not run:
        run = request_pending(windows, requests.root, request)
        runs = requests.committed_loads()
    attempts = requests.read(ATTEMPTS, {run: runs[run]})
    if run not in documents.committed_loads():
        _parse(documents, landed_documents(attempts), run)
    parsed = {run: documents.committed_loads()[run]}
    readable = documents.read("documents", parsed)
    label = f"feed run {run}"
    if label not in loads:
        starts = attempts.groupBy("doc_id").agg(F.min("window_start").alias("window_start"))
        order = [F.asc("window_start"), F.asc("doc_id")]
        order = assign_dense_keys(readable.join(starts, "doc_id"), order, "batch_no").select("doc_id", "batch_no")
        load_batches(wh, load_rows(documents.read("features", parsed)), order, max(wh.committed_loads()) + 1, label=label)
    load = next(c for c in wh.commits() if c["label"] == label)
    added = wh.read(EVENTS_INDEX, {load["load_id"]: load["commit"]}).groupBy("doc_id").agg(F.count("id").alias("added"))
    sent = attempts.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.bool_or(F.col("status") == OK), F.lit(False)).alias("answered")
    )
    report = sent.join(readable, "doc_id", "left").join(added, "doc_id", "left")
    outcome = F.when(~F.col("answered"), "failed").when(F.col("n_features").isNull(), "unreadable").otherwise("loaded")
    return report.select(
        "doc_id",
        "requests",
        F.expr(f"{RETRY_WAIT_SECONDS} * requests * (requests - 1) div 2").alias("waited_s"),
        outcome.alias("outcome"),
        F.coalesce("n_features", F.lit(0)).alias("features"),
        F.coalesce("added", F.lit(0)).alias("events_added"),
    )


def unanswered_windows(responses: DataFrame, log: DataFrame) -> DataFrame:
    """The windows that a feed on record can answer and that ``log`` has no success for."""
    windows = responses.groupBy("doc_id").agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end")
    )
    done = successful_windows(log).select("doc_id")
    return windows.join(done, "doc_id", "left_anti").withColumn("request_url", request_url())


def run_fetch_feed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request every window still pending; the documents that landed."""
    responses = feed_responses(spark, tables_dir)
    windows = unanswered_windows(responses, fetch_log(spark, tables_dir))
    root = run_folder(spark, "fetch_feed_windows")
    request_pending(windows, root, lambda pending: replay_answers(pending, responses))
    return landed_documents(request_log(windows, root).read(ATTEMPTS))


def run_sync_event_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load what was fetched before, then request and load the windows still missing."""
    root, log, responses = run_folder(spark, "sync"), fetch_log(spark, tables_dir), feed_responses(spark, tables_dir)
    stored = quake_features(spark, tables_dir), log, known_sources(spark, tables_dir), known_types(spark, tables_dir)
    wh = load_event_warehouse(spark, *stored, os.path.join(root, "warehouse"))
    windows = unanswered_windows(responses, log)
    return sync_event_feed(wh, windows, lambda pending: replay_answers(pending, responses), root)


# --- reference SQL (DuckDB dialect), compared with the job in tests -----------

SYNC_EVENT_FEED_SQL = """
WITH answers AS (
  SELECT *, row_number() OVER w AS n
  FROM feed_responses
  WHERE doc_id NOT IN (SELECT doc_id FROM fetch_log WHERE status = 200)
  WINDOW w AS (PARTITION BY doc_id ORDER BY response_no, response_id)),
ends AS (SELECT doc_id, min(n) FILTER (WHERE status = 200) AS last_n, max(n) AS all_n, min(window_start) AS ws
         FROM answers GROUP BY doc_id),
bodies AS (
  SELECT doc_id, ws, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM answers JOIN ends USING (doc_id) WHERE n = last_n),
readable AS (
  SELECT doc_id, ws, json_extract(doc, '$.features') AS features FROM bodies
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.features') = 'ARRAY'),
ids AS (SELECT doc_id, ws, json_extract_string(unnest(json_extract(features, '$[*]')), '$.id') AS id FROM readable),
added AS (
  SELECT doc_id, count(*) AS n FROM (
    SELECT id, doc_id FROM ids WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM quake_features)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ws, doc_id) = 1)
  GROUP BY doc_id)
SELECT doc_id, coalesce(last_n, all_n) AS requests,
       CAST(30 * (coalesce(last_n, all_n) * (coalesce(last_n, all_n) - 1) // 2) AS BIGINT) AS waited_s,
       CASE WHEN last_n IS NULL THEN 'failed' WHEN r.doc_id IS NULL THEN 'unreadable' ELSE 'loaded' END AS outcome,
       CAST(coalesce(json_array_length(r.features), 0) AS BIGINT) AS features, coalesce(added.n, 0) AS events_added
FROM ends LEFT JOIN readable r USING (doc_id) LEFT JOIN added USING (doc_id)
"""
