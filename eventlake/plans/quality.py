"""Feed quality: late and repeated rows, revisions, malformed lists and rows,
text variants, unknown dimension members and unmatched aliases.

These read every feature row (all versions), so each one is a single pass
with partial aggregation; lookups of window starts (one row per fetch
window) are broadcast behind a size check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.columns import (
    epoch_ms_to_timestamp,
    is_bad_number,
    normalize_text,
    split_wrapped_list,
    valid_magnitude,
)
from eventlake.operators.current import current_events
from eventlake.operators.joins import broadcast_if_small
from eventlake.session import run_folder
from eventlake.plans.integrity import rows_with_keys
from eventlake.sources.tables import fetch_log, known_sources, known_types, quake_features

LIST_COLUMNS = ("ids", "sources", "types")
TEXT_FIELDS = ("magType", "type", "net", "status")


def window_starts(log: DataFrame) -> DataFrame:
    """Start of each document's window: the smallest ``window_start`` logged for it."""
    return log.groupBy("doc_id").agg(F.min("window_start").alias("window_start"))


def _hours_between(earlier, later):
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3.6e9)


def late_arriving_rows(features: DataFrame, log: DataFrame) -> DataFrame:
    """Feature rows whose event time lies before their document's window."""
    rows = features.select(
        "id", "doc_id", epoch_ms_to_timestamp("properties.time").alias("time")
    ).where(F.col("time").isNotNull())
    starts = broadcast_if_small(window_starts(log))
    return (
        rows.join(starts, "doc_id")
        .where(F.col("time") < F.col("window_start"))
        .select(
            "id",
            "doc_id",
            "time",
            "window_start",
            _hours_between(F.col("time"), F.col("window_start")).alias("lateness_hours"),
        )
    )


def document_load_summary(features: DataFrame, log: DataFrame) -> DataFrame:
    """What each window document delivered: rows, events, late and timeless rows."""
    rows = features.select(
        "doc_id",
        "id",
        epoch_ms_to_timestamp("properties.time").alias("time"),
        valid_magnitude("properties.mag").alias("mag"),
    )
    starts = broadcast_if_small(window_starts(log))
    joined = rows.join(starts, "doc_id", "left")
    return joined.groupBy("doc_id").agg(
        F.first("window_start", ignorenulls=True).alias("window_start"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count(F.when(F.col("time").isNull(), 1)).alias("null_time_rows"),
        F.count(F.when(F.col("time") < F.col("window_start"), 1)).alias("late_rows"),
        F.min("mag").alias("min_mag"),
        F.max("mag").alias("max_mag"),
    )


def duplicate_feature_rows(features: DataFrame) -> DataFrame:
    """Exact repeated rows per window document, nested fields included.

    Only rows whose id recurs in their document can be repeats, so no others are
    compared as a whole.
    """
    per_id = features.groupBy("doc_id", "id").agg(F.count(F.lit(1)).alias("_n"))
    suspects = rows_with_keys(features, per_id.where("_n > 1").select("doc_id", "id"))
    extra = (
        suspects.groupBy(*features.columns).agg((F.count(F.lit(1)) - 1).alias("extra"))
        .groupBy("doc_id").agg(F.sum("extra").alias("exact_repeats"))
        .where("exact_repeats > 0")
    )
    per_doc = per_id.groupBy("doc_id").agg(
        F.sum("_n").alias("rows"), F.count(F.when((F.col("_n") > 1) & F.col("id").isNotNull(), 1)).alias("repeated_ids")
    )
    return per_doc.join(extra, per_doc["doc_id"].eqNullSafe(extra["doc_id"])).select(
        per_doc["doc_id"],
        "rows",
        (F.col("rows") - F.col("exact_repeats")).alias("distinct_rows"),
        "exact_repeats",
        "repeated_ids",
    )


def revised_event_changes(features: DataFrame) -> DataFrame:
    """First against latest version of every event published more than once."""
    rows = features.select(
        "id",
        "doc_id",
        F.col("properties.updated").alias("u"),
        F.col("properties.mag").alias("mag"),
        F.col("properties.status").alias("status"),
    ).where(F.col("u").isNotNull())
    payload = F.struct("mag", "status", "u")
    per_id = rows.groupBy("id").agg(
        F.count_distinct("u").alias("versions"),
        F.min_by(payload, F.struct("u", "doc_id")).alias("_first"),
        F.max_by(payload, F.struct("u", "doc_id")).alias("_latest"),
    )
    return per_id.where(F.col("versions") >= 2).select(
        "id",
        "versions",
        F.col("_first.mag").alias("first_mag"),
        F.col("_latest.mag").alias("latest_mag"),
        (F.col("_latest.mag") - F.col("_first.mag")).alias("mag_change"),
        F.col("_first.status").alias("first_status"),
        F.col("_latest.status").alias("latest_status"),
        epoch_ms_to_timestamp("_first.u").alias("first_updated"),
        epoch_ms_to_timestamp("_latest.u").alias("latest_updated"),
    )


def list_token_anomalies(features: DataFrame) -> DataFrame:
    """Per list field: null lists, empty lists, empty inner tokens, repeated tokens.

    One pass computes all twelve counts; ``stack`` turns them into three rows.
    """
    aggs = []
    for name in LIST_COLUMNS:
        c = F.col(f"properties.{name}")
        pieces = F.split(c, ",")
        n = F.size(pieces)
        tokens = F.array_remove(pieces, "")
        inner = F.slice(pieces, 2, F.greatest(n - 2, F.lit(0)))
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{name}_null"),
            F.count(F.when(c.isNotNull() & (F.size(tokens) == 0), 1)).alias(f"{name}_empty"),
            F.count(
                F.when(c.isNotNull() & (n > 2) & F.array_contains(inner, ""), 1)
            ).alias(f"{name}_inner"),
            F.count(
                F.when(c.isNotNull() & (F.size(F.array_distinct(tokens)) < F.size(tokens)), 1)
            ).alias(f"{name}_repeat"),
        ]
    counts = features.agg(*aggs)
    stack = ", ".join(
        f"'{n}', {n}_null, {n}_empty, {n}_inner, {n}_repeat" for n in LIST_COLUMNS
    )
    return counts.selectExpr(
        f"stack({len(LIST_COLUMNS)}, {stack}) AS "
        "(list_column, null_lists, empty_lists, empty_tokens, repeated_tokens)"
    )


def text_variant_report(features: DataFrame) -> DataFrame:
    """Categorical values that differ only in case or surrounding white space."""
    pairs = ", ".join(f"'{f}', properties.{f}" for f in TEXT_FIELDS)
    raw = features.selectExpr(f"stack({len(TEXT_FIELDS)}, {pairs}) AS (field, value)").where(
        F.col("value").isNotNull()
    )
    per_value = raw.groupBy("field", "value").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_value.groupBy("field", normalize_text("value").alias("normal_value"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def malformed_reason() -> F.Column:
    """First shape problem of a feature row, or null for a loadable row."""
    coords = F.col("geometry.coordinates")
    first3 = F.slice(coords, 1, 3)
    n_sources = F.coalesce(F.size(split_wrapped_list("properties.sources")), F.lit(0))
    n_ids = F.coalesce(F.size(split_wrapped_list("properties.ids")), F.lit(0))
    mag = F.col("properties.mag")
    return (
        F.when(F.col("properties.time").isNull(), "no_time")
        .when(F.col("geometry").isNull(), "no_geometry")
        .when(
            coords.isNull()
            | (F.size(coords) < 3)
            | F.exists(first3, lambda x: x.isNull()),
            "short_coordinates",
        )
        .when(mag.isNotNull() & is_bad_number(mag), "bad_magnitude")
        .when(n_sources == 0, "no_sources")
        .when(n_ids < n_sources, "short_ids")
    )


def split_malformed_features(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantine rows with ``id``, ``doc_id`` and ``reason``)."""
    tagged = features.withColumn("_reason", malformed_reason())
    loadable = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(
        "id", "doc_id", F.col("_reason").alias("reason")
    )
    return loadable, quarantine


def unmatched_related_ids(features: DataFrame) -> DataFrame:
    """Alias ids that name no event anywhere in the feed, with how many events list each.

    Listings are counted before the join, so an alias that very many events
    list meets the known ids as one row. It is an outer join because Spark would
    move an anti join below the counts.
    """
    related = F.explode(F.array_distinct(split_wrapped_list("ids"))).alias("related_id")
    listed = (
        current_events(features, ["ids"])
        .select("id", related)
        .where(F.col("related_id") != F.col("id"))
        .groupBy("related_id")
        .agg(F.count(F.lit(1)).alias("listed_by"))
    )
    known = features.select(F.col("id").alias("related_id")).distinct().withColumn("known", F.lit(True))
    return listed.join(known, "related_id", "left").where(F.col("known").isNull()).drop("known")


def new_dimension_members(
    features: DataFrame, sources: DataFrame, types: DataFrame
) -> DataFrame:
    """Tokens the feed uses that the stored dimensions lack, with first sighting."""
    time = epoch_ms_to_timestamp("properties.time")
    out = None
    for dim, stored, col in (("sources", sources, "sources"), ("types", types, "types")):
        listed = features.select(
            time.alias("time"),
            F.explode(F.array_distinct(split_wrapped_list(f"properties.{col}"))).alias("member"),
        )
        per_member = listed.groupBy("member").agg(
            F.min("time").alias("first_seen"), F.count(F.lit(1)).alias("rows")
        )
        known = broadcast_if_small(stored.select(F.col(col).alias("member")).distinct())
        new = per_member.join(known, "member", "left_anti").select(
            F.lit(dim).alias("dimension"), "member", "first_seen", "rows"
        )
        out = new if out is None else out.unionByName(new)
    return out


# --- runners -----------------------------------------------------------------


def run_late_arriving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arriving_rows(quake_features(spark, tables_dir), fetch_log(spark, tables_dir))


def run_document_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_load_summary(quake_features(spark, tables_dir), fetch_log(spark, tables_dir))


def run_duplicate_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_feature_rows(quake_features(spark, tables_dir))


def run_revised_event_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revised_event_changes(quake_features(spark, tables_dir))


def run_list_token_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_token_anomalies(quake_features(spark, tables_dir))


def run_text_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_variant_report(quake_features(spark, tables_dir))


def run_quarantine_malformed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write loadable rows and the quarantine apart; return the stored quarantine."""
    loadable, quarantine = split_malformed_features(quake_features(spark, tables_dir))
    out = run_folder(spark, "quarantine_features")
    loadable.write.parquet(os.path.join(out, "loadable"))
    quarantine.write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


def run_unmatched_related_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_related_ids(quake_features(spark, tables_dir))


def run_new_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_dimension_members(
        quake_features(spark, tables_dir),
        known_sources(spark, tables_dir),
        known_types(spark, tables_dir),
    )


# --- reference SQL (DuckDB dialect), compared with the jobs in tests ----------

_STARTS = "(SELECT doc_id, min(window_start) AS window_start FROM fetch_log GROUP BY doc_id)"
_TOKENS = "list_filter(string_split({c}, ','), lambda x: x <> '')"

LATE_ARRIVING_ROWS_SQL = f"""
SELECT q.id, q.doc_id, epoch_ms(q.properties.time) AS time, s.window_start,
       (epoch_us(s.window_start) - epoch_us(epoch_ms(q.properties.time))) / 3.6e9 AS lateness_hours
FROM quake_features q JOIN {_STARTS} s USING (doc_id)
WHERE epoch_ms(q.properties.time) < s.window_start
"""

DOCUMENT_LOAD_SUMMARY_SQL = f"""
SELECT q.doc_id, any_value(s.window_start) AS window_start, count(*) AS rows,
       count(DISTINCT q.id) AS distinct_ids,
       count(*) FILTER (WHERE q.properties.time IS NULL) AS null_time_rows,
       count(*) FILTER (WHERE epoch_ms(q.properties.time) < s.window_start) AS late_rows,
       min(CASE WHEN NOT isnan(q.properties.mag) THEN q.properties.mag END) AS min_mag,
       max(CASE WHEN NOT isnan(q.properties.mag) THEN q.properties.mag END) AS max_mag
FROM quake_features q LEFT JOIN {_STARTS} s USING (doc_id)
GROUP BY q.doc_id
"""

DUPLICATE_FEATURE_ROWS_SQL = """
WITH whole AS (SELECT doc_id, count(*) AS n FROM quake_features
               GROUP BY id, doc_id, type, properties, geometry),
     per_doc AS (SELECT doc_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
                 FROM whole GROUP BY doc_id),
     ids AS (SELECT doc_id, count(*) AS repeated_ids FROM
               (SELECT doc_id, id FROM quake_features GROUP BY 1, 2 HAVING count(*) > 1)
             GROUP BY doc_id)
SELECT p.doc_id, p.rows, p.distinct_rows, p.rows - p.distinct_rows AS exact_repeats,
       coalesce(i.repeated_ids, 0) AS repeated_ids
FROM per_doc p LEFT JOIN ids i USING (doc_id)
WHERE p.rows > p.distinct_rows
"""

REVISED_EVENT_CHANGES_SQL = """
WITH r AS (SELECT id, doc_id, properties.updated AS u, properties.mag AS mag,
                  properties.status AS status
           FROM quake_features WHERE properties.updated IS NOT NULL),
     f AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id ORDER BY u, doc_id) = 1),
     l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC, doc_id DESC) = 1),
     v AS (SELECT id, count(DISTINCT u) AS versions FROM r GROUP BY id HAVING count(DISTINCT u) >= 2)
SELECT v.id, v.versions, f.mag AS first_mag, l.mag AS latest_mag, l.mag - f.mag AS mag_change,
       f.status AS first_status, l.status AS latest_status,
       epoch_ms(f.u) AS first_updated, epoch_ms(l.u) AS latest_updated
FROM v JOIN f USING (id) JOIN l USING (id)
"""

LIST_TOKEN_ANOMALIES_SQL = " UNION ALL ".join(
    f"""
SELECT '{c}' AS list_column,
       count(*) FILTER (WHERE properties.{c} IS NULL) AS null_lists,
       count(*) FILTER (WHERE properties.{c} IS NOT NULL
                        AND len({_TOKENS.format(c='properties.' + c)}) = 0) AS empty_lists,
       count(*) FILTER (WHERE properties.{c} IS NOT NULL
                        AND len(string_split(properties.{c}, ',')) > 2
                        AND list_contains(string_split(properties.{c}, ',')[2:-2], '')) AS empty_tokens,
       count(*) FILTER (WHERE properties.{c} IS NOT NULL
                        AND len(list_distinct({_TOKENS.format(c='properties.' + c)}))
                            < len({_TOKENS.format(c='properties.' + c)})) AS repeated_tokens
FROM quake_features"""
    for c in LIST_COLUMNS
)

TEXT_VARIANT_REPORT_SQL = """
WITH raw AS (
  SELECT 'magType' AS field, properties.magType AS value FROM quake_features
  UNION ALL SELECT 'type', properties.type FROM quake_features
  UNION ALL SELECT 'net', properties.net FROM quake_features
  UNION ALL SELECT 'status', properties.status FROM quake_features)
SELECT field, lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS normal_value,
       count(DISTINCT value) AS variants, count(*) AS rows
FROM raw WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2
"""

QUARANTINE_MALFORMED_FEATURES_SQL = f"""
SELECT id, doc_id, reason FROM (
  SELECT id, doc_id, CASE
    WHEN properties.time IS NULL THEN 'no_time'
    WHEN geometry IS NULL THEN 'no_geometry'
    WHEN geometry.coordinates IS NULL OR len(geometry.coordinates) < 3
         OR list_contains(list_transform(geometry.coordinates[1:3], lambda x: x IS NULL), true)
         THEN 'short_coordinates'
    WHEN properties.mag IS NOT NULL AND (isnan(properties.mag) OR isinf(properties.mag))
         THEN 'bad_magnitude'
    WHEN coalesce(len({_TOKENS.format(c='properties.sources')}), 0) = 0 THEN 'no_sources'
    WHEN coalesce(len({_TOKENS.format(c='properties.ids')}), 0)
         < coalesce(len({_TOKENS.format(c='properties.sources')}), 0) THEN 'short_ids'
  END AS reason FROM quake_features) WHERE reason IS NOT NULL
"""

UNMATCHED_RELATED_IDS_SQL = """
WITH cur AS (SELECT id, properties.ids AS ids FROM quake_features
             QUALIFY row_number() OVER (PARTITION BY id
               ORDER BY properties.updated DESC NULLS LAST, doc_id DESC) = 1),
     listed AS (SELECT DISTINCT id, unnest(list_filter(string_split(ids, ','),
                  lambda x: x <> '')) AS related_id FROM cur)
SELECT related_id, count(*) AS listed_by FROM listed
WHERE related_id <> id AND related_id NOT IN (SELECT id FROM quake_features)
GROUP BY related_id
"""

NEW_DIMENSION_MEMBERS_SQL = " UNION ALL ".join(
    f"""
SELECT '{dim}' AS dimension, member, min(t) AS first_seen, count(*) AS rows FROM (
  SELECT epoch_ms(properties.time) AS t,
         unnest(list_distinct({_TOKENS.format(c='properties.' + dim)})) AS member
  FROM quake_features)
WHERE member NOT IN (SELECT {dim} FROM {table}) GROUP BY member"""
    for dim, table in (("sources", "known_sources"), ("types", "known_types"))
)
