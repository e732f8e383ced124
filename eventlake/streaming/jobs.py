"""Continuous versions of the load and of the reports.

Each job reads feature rows (or landed documents) as a stream and checkpoints its
progress. A micro-batch appends what it changes to committed tables (or to a file
sink, which is exactly-once by itself); the changes are merged when they are read, and
now and then for good. A batch that is replayed after a restart finds its own commit
and adds nothing. The runners use
``trigger(availableNow=True)``: they process everything landed so far in
micro-batches and stop, which is how a scheduled incremental job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.columns import (
    epoch_ms_to_timestamp,
    hour_of_day,
    magnitude_bin,
    split_wrapped_list,
)
from eventlake.operators.commits import MERGE_EVERY, CommittedTables
from eventlake.operators.joins import broadcast_if_small
from eventlake.operators.keys import assign_dense_keys, max_key
from eventlake.operators.versions import (
    STATE_DDL,
    merge_versions,
    reduce_versions,
    state_view,
)
from eventlake.plans.quality import window_starts
from eventlake.plans.warehouse import DOCUMENTS_INDEX, EVENTS_INDEX, Warehouse, load_batches, load_rows
from eventlake.schema import FEATURE_ROW_SCHEMA, RAW_DOCUMENT_SCHEMA
from eventlake.session import checkpoint_root, run_folder
from eventlake.sources.geojson import first_landings, parse_documents
from eventlake.sources.tables import (
    fetch_log,
    known_sources,
    known_types,
    table_path,
)
from eventlake.streaming.sources import stream_parquet


def _run(stream: DataFrame, batch_fn, checkpoint: str, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def sum_counts(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Fold signed counts per key; groups that fall to zero disappear."""
    return counts.groupBy(*keys).agg(F.sum(value).alias(value)).where(F.col(value) != 0)


def _commit_once(tables: CommittedTables, rows: dict[str, DataFrame], batch_id: int) -> None:
    if batch_id not in {c["load_id"] for c in tables.commits()}:
        tables.append(rows, batch_id)


# --- current-state merge -----------------------------------------------------


def stream_latest_versions_merge(
    spark: SparkSession, features: DataFrame, root: str, merge_every: int = MERGE_EVERY
) -> DataFrame:
    """Upsert streamed feature rows by id into a current-state table at ``root``.

    Each batch writes one row per id that it holds, and never reads the state.
    """
    checkpoint_root(spark)
    tables = CommittedTables(spark, os.path.join(root, "state"), {"versions": STATE_DDL})

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _commit_once(tables, {"versions": reduce_versions(batch)}, batch_id)
        tables.merge({"versions": merge_versions}, merge_every)

    _run(features, upsert, os.path.join(root, "checkpoint"), "latest_versions_merge")
    return state_view(merge_versions(tables.read("versions")))


# --- hourly counts per magnitude bin -----------------------------------------

_PLACES = "id string, o struct<has_updated: boolean, updated_ms: bigint, doc_id: bigint>, mag_bin string, event_hour int"
_COUNTS = "mag_bin string, event_hour int, event_times bigint"


def _latest_places(places: DataFrame) -> DataFrame:
    """Bin and hour of each id's latest version."""
    latest = places.groupBy("id").agg(F.max("o").alias("o"), F.max_by(F.struct("mag_bin", "event_hour"), "o").alias("p"))
    return latest.select("id", "o", "p.mag_bin", "p.event_hour")


def _added_counts(counts: DataFrame) -> DataFrame:
    return sum_counts(counts, ["mag_bin", "event_hour"], "event_times")


def stream_hourly_bin_counts(
    spark: SparkSession, features: DataFrame, root: str, merge_every: int = MERGE_EVERY
) -> DataFrame:
    """Counts per (mag_bin, event_hour) of current events, kept as rows stream in.

    Each batch looks up where the events that it holds were counted before, and
    writes -1 for the old place and +1 for the new one; a revision moves its count.
    """
    checkpoint_root(spark)
    tables = CommittedTables(spark, os.path.join(root, "state"), {"places": _PLACES, "counts": _COUNTS})

    def update(batch: DataFrame, batch_id: int) -> None:
        new = _latest_places(
            batch.select(
                "id",
                F.struct(
                    F.col("properties.updated").isNotNull().alias("has_updated"),
                    F.col("properties.updated").alias("updated_ms"),
                    F.col("doc_id").cast("long").alias("doc_id"),
                ).alias("o"),
                magnitude_bin("properties.mag").alias("mag_bin"),
                hour_of_day(epoch_ms_to_timestamp("properties.time")).alias("event_hour"),
            )
        )
        known = tables.read("places").join(broadcast_if_small(new.select("id")), "id", "left_semi")
        place = F.struct("mag_bin", "event_hour")
        moves = (
            known.withColumn("is_new", F.lit(False))
            .unionByName(new.withColumn("is_new", F.lit(True)))
            .groupBy("id")
            .agg(
                F.max_by(place, "o").alias("now"),
                F.max_by(F.when(~F.col("is_new"), place), F.when(~F.col("is_new"), F.col("o"))).alias("before"),
            )
        )
        one = lambda where, n: F.struct(where.alias("p"), F.lit(n).cast("long").alias("event_times"))
        changes = moves.select(F.explode(F.array(one(F.col("now"), 1), one(F.col("before"), -1))).alias("c"))
        counts = changes.select("c.p.mag_bin", "c.p.event_hour", "c.event_times").where("mag_bin is not null")
        _commit_once(tables, {"places": new, "counts": _added_counts(counts)}, batch_id)
        tables.merge({"places": _latest_places, "counts": _added_counts}, merge_every)

    _run(features, update, os.path.join(root, "checkpoint"), "hourly_bin_counts")
    return _added_counts(tables.read("counts"))


# --- dimension upkeep ----------------------------------------------------------


def stream_dimension_upsert(
    spark: SparkSession, features: DataFrame, sources: DataFrame, types: DataFrame, root: str
) -> DataFrame:
    """Network and product-type members kept current as rows stream in.

    Stored members keep their keys; a token not yet in its dimension gets the
    next key of that dimension when its batch is processed.
    """
    checkpoint_root(spark)
    schema = "dimension string, member string, member_key bigint"
    tables = CommittedTables(spark, os.path.join(root, "state"), {"members": schema})
    if not tables.committed_loads():
        seeds = [
            df.select(F.lit(name).alias("dimension"), F.col(name).alias("member"), F.col(key).alias("member_key"))
            for name, df, key in (("sources", sources, "sid"), ("types", types, "tid"))
        ]
        tables.append({"members": seeds[0].unionByName(seeds[1])}, 0)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        members, new_members = tables.read("members"), []
        for dim in ("sources", "types"):
            tokens = batch.select(F.explode(split_wrapped_list(f"properties.{dim}")).alias("member")).distinct()
            stored = members.where(F.col("dimension") == dim)
            new = tokens.join(broadcast_if_small(stored.select("member").distinct()), "member", "left_anti")
            keyed = assign_dense_keys(new, [F.asc("member")], "member_key", start=max_key(stored, "member_key"))
            new_members.append(keyed.select(F.lit(dim).alias("dimension"), "member", "member_key"))
        _commit_once(tables, {"members": new_members[0].unionByName(new_members[1])}, batch_id + 1)
        tables.merge({"members": lambda rows: rows})

    _run(features, upsert, os.path.join(root, "checkpoint"), "dimension_upsert")
    return tables.read("members")


# --- late rows -----------------------------------------------------------------


def stream_late_row_report(
    spark: SparkSession, features: DataFrame, log: DataFrame, root: str
) -> DataFrame:
    """Late rows flagged as they stream in: a stream-static join with window starts.

    The file sink records which batches it wrote, so a restart writes no row
    twice.
    """
    starts = broadcast_if_small(window_starts(log))
    rows = features.select(
        "id", "doc_id", epoch_ms_to_timestamp("properties.time").alias("time")
    ).where(F.col("time").isNotNull())
    late = (
        rows.join(starts, "doc_id")
        .where(F.col("time") < F.col("window_start"))
        .select(
            "id",
            "doc_id",
            "time",
            "window_start",
            (F.timestamp_diff("MICROSECOND", F.col("time"), F.col("window_start")) / F.lit(3.6e9))
            .alias("lateness_hours"),
        )
    )
    out = os.path.join(root, "late_rows")
    query = (
        late.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(late.schema).parquet(out)


# --- landed documents into the warehouse --------------------------------------


def stream_landed_documents(
    spark: SparkSession,
    documents: DataFrame,
    sources: DataFrame,
    types: DataFrame,
    root: str,
) -> DataFrame:
    """Load every newly landed document once into the event tables at ``root``.

    Each micro-batch keeps the first landing of each document, skips
    documents an earlier batch loaded, quarantines unreadable bodies and
    loads the rest in (landed_at, doc_id) order as one warehouse load whose id
    is the batch id, so a replayed batch is skipped or rewritten, never doubled.
    """
    checkpoint_root(spark)
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    wh.create(sources, types)
    quarantine = os.path.join(root, "quarantine")

    def load(batch: DataFrame, batch_id: int) -> None:
        loaded = wh.read(DOCUMENTS_INDEX).select("doc_id")
        docs = first_landings(batch).join(loaded, "doc_id", "left_anti")
        features, bad = parse_documents(docs)
        bad.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))
        order = assign_dense_keys(
            docs.select("doc_id", "landed_at"),
            [F.asc("landed_at"), F.asc("doc_id")],
            "batch_no",
        ).select("doc_id", "batch_no")
        load_batches(wh, load_rows(features), order, batch_id + 1)

    _run(documents, load, os.path.join(root, "checkpoint"), "landed_documents")
    index = wh.read(EVENTS_INDEX).select("pid", "doc_id")
    return wh.read("properties").join(index, "pid").select(
        "id", "doc_id", "mag", "time", "updated", "pid"
    )


# --- runners -------------------------------------------------------------------


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(tables_dir, "quake_features"), FEATURE_ROW_SCHEMA)


def run_stream_latest_versions_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_latest_versions")
    return stream_latest_versions_merge(spark, _features(spark, tables_dir), root)


def run_stream_hourly_bin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_hourly_bin_counts")
    return stream_hourly_bin_counts(spark, _features(spark, tables_dir), root)


def run_stream_dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_dimension_upsert")
    return stream_dimension_upsert(
        spark,
        _features(spark, tables_dir),
        known_sources(spark, tables_dir),
        known_types(spark, tables_dir),
        root,
    )


def run_stream_late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_late_rows")
    return stream_late_row_report(
        spark, _features(spark, tables_dir), fetch_log(spark, tables_dir), root
    )


def run_stream_landed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_landed_documents")
    docs = stream_parquet(spark, table_path(tables_dir, "raw_documents"), RAW_DOCUMENT_SCHEMA)
    return stream_landed_documents(
        spark, docs, known_sources(spark, tables_dir), known_types(spark, tables_dir), root
    )
