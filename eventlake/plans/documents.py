"""The landing zone: parsing window documents, and merging them into the current events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.columns import epoch_ms_to_timestamp
from eventlake.schema import FEATURE_ROW_SCHEMA
from eventlake.session import run_folder
from eventlake.sources.geojson import feature_columns, first_landings, parse_documents
from eventlake.sources.tables import quake_features, raw_documents


def parse_feed_documents(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Features of every readable document, parsed once from its first landing.

    Unreadable documents are written to ``quarantine_path`` with their
    ``doc_id``, ``landed_at`` and ``path``.
    """
    features, quarantine = parse_documents(first_landings(raw))
    quarantine.write.parquet(quarantine_path)
    return feature_columns(features)


def merge_landed_documents(stored: DataFrame, raw: DataFrame, root: str) -> DataFrame:
    """Merge landed documents into the current events; what happened to each landed id.

    Writes to new folders under ``root``: ``current_events`` (feature rows, one
    per id, which can be the next merge's ``stored``), ``unreadable_documents``
    and ``features_without_id``. A landed version replaces the stored one only
    if its ``updated`` is greater, so merging the same documents again changes
    nothing. One aggregation decides both the winner and the action.
    """
    spark = raw.sparkSession
    features, unreadable = parse_documents(first_landings(raw))
    unreadable.write.parquet(os.path.join(root, "unreadable_documents"))
    parsed = os.path.join(root, "landed_features")
    features.write.parquet(parsed)
    landed = spark.read.schema(features.schema).parquet(parsed)
    landed.where("id IS NULL").write.parquet(os.path.join(root, "features_without_id"))

    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FEATURE_ROW_SCHEMA]
    both = stored.select(*columns, F.lit(True).alias("is_stored"), F.lit(-1).alias("pos")).unionByName(
        landed.where("id IS NOT NULL").select(*columns, F.lit(False).alias("is_stored"), "pos")
    )
    updated = F.col("properties.updated")
    version = F.struct(updated.isNotNull(), updated, "is_stored", "doc_id", "pos")
    merged = both.groupBy("id").agg(
        F.max_by(F.struct("doc_id", "type", "properties", "geometry", "is_stored"), version).alias("v"),
        F.bool_or("is_stored").alias("was_stored"),
        F.bool_and("is_stored").alias("only_stored"),
    )
    action = (
        F.when(F.col("only_stored"), F.lit(None))
        .when(~F.col("was_stored"), "insert")
        .when(F.col("v.is_stored"), "keep")
        .otherwise("update")
    )
    current = merged.select("id", "v.doc_id", "v.type", "v.properties", "v.geometry", action.alias("action"))
    path = os.path.join(root, "current_events")
    current.write.parquet(path)
    return spark.read.schema(current.schema).parquet(path).where("action IS NOT NULL").select(
        "id",
        "action",
        "doc_id",
        "properties.mag",
        "properties.place",
        epoch_ms_to_timestamp("properties.updated").alias("updated"),
    )


def run_parse_feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(run_folder(spark, "parse_feed_documents"), "quarantine")
    return parse_feed_documents(raw_documents(spark, tables_dir), out)


def run_merge_landed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "merge_landed_documents")
    return merge_landed_documents(quake_features(spark, tables_dir), raw_documents(spark, tables_dir), root)
