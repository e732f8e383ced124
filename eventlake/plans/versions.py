"""The current-state table of events, keyed by id."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.current import CURRENT_EVENTS_SQL
from eventlake.operators.versions import STATE_SCHEMA, reduce_versions, state_view
from eventlake.session import run_folder
from eventlake.sources.tables import quake_features


def write_state(state: DataFrame, path: str) -> DataFrame:
    """Store a state and read it back."""
    state.write.parquet(path)
    return state.sparkSession.read.schema(STATE_SCHEMA).parquet(path)


def latest_event_versions(spark: SparkSession, features: DataFrame, path: str) -> DataFrame:
    """Merge all feature versions into a current-state table stored at ``path``."""
    return state_view(write_state(reduce_versions(features), path))


def run_latest_event_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(run_folder(spark, "latest_event_versions"), "state")
    return latest_event_versions(spark, quake_features(spark, tables_dir), path)


# --- reference SQL (DuckDB dialect), compared with the jobs in tests ----------

LATEST_EVENT_VERSIONS_SQL = CURRENT_EVENTS_SQL + """
SELECT c.id, c.doc_id, v.versions, c.mag, c.place, c.status, c.net, c.time, c.updated
FROM cur c JOIN (
  SELECT id, count(DISTINCT properties.updated)
             + max(CASE WHEN properties.updated IS NULL THEN 1 ELSE 0 END) AS versions
  FROM quake_features GROUP BY id) v USING (id)
"""


