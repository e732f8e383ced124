"""A current-state table of events, merged by id.

The state holds one row per event id: the latest version seen so far (the
greatest ``updated``, null lowest, then the greatest ``doc_id``) and the set
of distinct ``updated`` values seen. Merging is a commutative, idempotent
aggregation, so applying rows in any order, in any batches, or twice gives
the same table: a later version replaces an earlier one, never the reverse.

Updates are reduced per id first (partial aggregation; ``collect_set`` keeps
only distinct ``updated`` values), so each id meets the state with one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.columns import epoch_ms_to_timestamp

STATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "v",
            T.StructType(
                [
                    T.StructField("doc_id", T.LongType()),
                    T.StructField("updated_ms", T.LongType()),
                    T.StructField("time_ms", T.LongType()),
                    T.StructField("mag", T.DoubleType()),
                    T.StructField("place", T.StringType()),
                    T.StructField("status", T.StringType()),
                    T.StructField("net", T.StringType()),
                ]
            ),
        ),
        T.StructField("o", T.StructType([
            T.StructField("has_updated", T.BooleanType()),
            T.StructField("updated_ms", T.LongType()),
            T.StructField("doc_id", T.LongType()),
        ])),
        T.StructField("seen", T.ArrayType(T.LongType())),
        T.StructField("seen_null", T.BooleanType()),
    ]
)


STATE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STATE_SCHEMA)


def reduce_versions(features: DataFrame) -> DataFrame:
    """Feature rows (nested) reduced to one state row per id."""
    rows = features.select(
        "id",
        F.struct(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("properties.updated").alias("updated_ms"),
            F.col("properties.time").alias("time_ms"),
            F.col("properties.mag").alias("mag"),
            F.col("properties.place").alias("place"),
            F.col("properties.status").alias("status"),
            F.col("properties.net").alias("net"),
        ).alias("v"),
        F.struct(
            F.col("properties.updated").isNotNull().alias("has_updated"),
            F.col("properties.updated").alias("updated_ms"),
            F.col("doc_id").cast("long").alias("doc_id"),
        ).alias("o"),
        F.col("properties.updated").alias("u"),
    )
    return rows.groupBy("id").agg(
        F.max_by("v", "o").alias("v"),
        F.max("o").alias("o"),
        F.collect_set("u").alias("seen"),
        F.coalesce(F.bool_or(F.col("u").isNull()), F.lit(False)).alias("seen_null"),
    )


def merge_versions(states: DataFrame) -> DataFrame:
    """One state row per id from any number of them, in any order."""
    return states.groupBy("id").agg(
        F.max_by("v", "o").alias("v"),
        F.max("o").alias("o"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"),
        F.bool_or("seen_null").alias("seen_null"),
    )


def state_view(state: DataFrame) -> DataFrame:
    """The current-state table as users read it."""
    return state.select(
        "id",
        F.col("v.doc_id").alias("doc_id"),
        (F.size("seen") + F.when(F.col("seen_null"), 1).otherwise(0)).cast("long").alias("versions"),
        F.col("v.mag").alias("mag"),
        F.col("v.place").alias("place"),
        F.col("v.status").alias("status"),
        F.col("v.net").alias("net"),
        epoch_ms_to_timestamp("v.time_ms").alias("time"),
        epoch_ms_to_timestamp("v.updated_ms").alias("updated"),
    )
