"""Alias groups: event ids linked through the ``ids`` lists.

An event is reported under several ids (one per contributing network). Every
row links its own id to each token of its ``ids`` list; the connected
components of those links are the alias groups, so one physical event is
recognised under all of its ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.columns import split_wrapped_list
from eventlake.operators.components import connected_components
from eventlake.operators.current import current_events
from eventlake.sources.tables import quake_features


def alias_edges(features: DataFrame) -> DataFrame:
    """``src, dst``: each row's id to each of its ids tokens (all versions)."""
    return (
        features.select(
            F.col("id").alias("src"),
            F.explode(split_wrapped_list("properties.ids")).alias("dst"),
        )
        .distinct()
    )


def alias_group_components(features: DataFrame) -> DataFrame:
    """One row per id or alias: its component, the component's size, and
    whether the node is the id of some feature row."""
    edges = alias_edges(features)
    ids = features.select(F.col("id").alias("node")).distinct()
    nodes = ids.unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    flagged = comp.join(ids.withColumn("is_event", F.lit(True)), "node", "left")
    return flagged.join(sizes, "component").select(
        F.col("node").alias("node_id"),
        F.col("component").alias("component_id"),
        "component_size",
        F.coalesce("is_event", F.lit(False)).alias("is_event"),
    )


def alias_resolution_map(features: DataFrame) -> DataFrame:
    """Every id or alias mapped to the canonical event of its alias group: the
    group's event with the earliest current time (null last), then smallest id."""
    groups = alias_group_components(features)
    times = current_events(features, ["time_ms"])
    events = groups.where("is_event").join(
        times, groups["node_id"] == times["id"]
    )
    canonical = events.groupBy("component_id").agg(
        F.min_by(
            "node_id", F.struct(F.col("time_ms").isNull(), F.col("time_ms"), F.col("node_id"))
        ).alias("canonical_id")
    )
    return groups.join(canonical, "component_id").select(
        F.col("node_id").alias("alias_id"), "canonical_id"
    )


def run_alias_group_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alias_group_components(quake_features(spark, tables_dir))


def run_alias_resolution_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alias_resolution_map(quake_features(spark, tables_dir))
