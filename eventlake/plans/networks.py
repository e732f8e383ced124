"""Contributing networks and product types: shares, overlaps and estimates.

Pair counts (two networks on one event, two product types on one event) are
computed per *distinct token set*: events are first grouped by their sorted,
de-duplicated token list, which aggregates partially before the shuffle and
collapses millions of events onto the few list shapes the feed uses. Pairs are
then expanded once per shape and weighted by its event count, so no event's
pairs are ever materialised row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.columns import epoch_ms_to_timestamp, month_start, split_wrapped_list
from eventlake.operators.current import CURRENT_EVENTS_SQL, current_events
from eventlake.sources.tables import quake_features

# HyperLogLog sketch size (log2 of buckets): about 0.8% relative standard error.
HLL_LG_CONFIG_K = 14


def network_contribution_share(features: DataFrame) -> DataFrame:
    """Per source token: events listing it, events it is the primary network of,
    and its share of all current events.

    One pass: every event yields one row per distinct value of its sources and
    its network (or one null row when it has neither), marked as listed, primary
    or both. The number of events is the sum of first rows, a window over the
    small per-source table. Networks that no event lists are left out.
    """
    ev = current_events(features, ["net", "sources"])
    tokens = F.coalesce(split_wrapped_list("sources"), F.array().cast("array<string>"))
    named = ev.select("net", tokens.alias("tokens"))
    values = F.array_distinct(F.array_compact(F.concat("tokens", F.array("net"))))
    rows = named.select("net", "tokens", F.posexplode_outer(values).alias("pos", "source"))
    per_source = rows.groupBy("source").agg(
        F.count_if(F.array_contains("tokens", F.col("source"))).alias("events"),
        F.count_if(F.col("net") == F.col("source")).alias("primary_events"),
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("_firsts"),
    )
    total = F.sum("_firsts").over(Window.partitionBy())
    return (
        per_source.withColumn("share", F.col("events") / total)
        .where(F.col("source").isNotNull() & (F.col("events") > 0))
        .select("source", "events", "primary_events", "share")
    )


def _pairs_per_token_set(tokens: F.Column, left: str, right: str) -> F.Column:
    """Expression: all (a, b) with a < b from a sorted distinct token array."""
    return F.expr(
        f"""flatten(transform(sequence(0, size({tokens}) - 2),
              i -> transform(slice({tokens}, i + 2, size({tokens}) - i - 1),
                             b -> named_struct('{left}', {tokens}[i], '{right}', b))))"""
    )


def token_pair_counts(events: DataFrame, list_col: str, left: str, right: str) -> DataFrame:
    """Events listing both tokens, for every pair of distinct tokens of ``list_col``."""
    shapes = (
        events.select(
            F.array_sort(F.array_distinct(split_wrapped_list(list_col))).alias("_set")
        )
        .where(F.size("_set") >= 2)
        .groupBy("_set")
        .agg(F.count(F.lit(1)).alias("_events"))
    )
    pairs = shapes.select(
        F.explode(_pairs_per_token_set("_set", left, right)).alias("_p"), "_events"
    )
    return pairs.groupBy(F.col(f"_p.{left}").alias(left), F.col(f"_p.{right}").alias(right)).agg(
        F.sum("_events").alias("shared_events")
    )


def network_pair_overlap(features: DataFrame) -> DataFrame:
    """Events jointly reported by each unordered pair of networks."""
    ev = current_events(features, ["sources"])
    return token_pair_counts(ev, "sources", "source_a", "source_b")


def type_cooccurrence(features: DataFrame) -> DataFrame:
    """Events listing both of each unordered pair of product types."""
    ev = current_events(features, ["types"])
    return token_pair_counts(ev, "types", "type_a", "type_b")


def approx_distinct_events_per_network(features: DataFrame) -> DataFrame:
    """Rows and estimated distinct event ids per (month, net), from HLL sketches.

    Sketches merge across partitions (and could be stored and merged across
    loads), so no per-group id set is ever built.
    """
    rows = features.select(
        "id",
        F.col("properties.net").alias("net"),
        month_start(epoch_ms_to_timestamp("properties.time")).alias("month"),
    ).where(F.col("month").isNotNull())
    return rows.groupBy("month", "net").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", HLL_LG_CONFIG_K)).cast("double").alias(
            "approx_events"
        ),
    )


def approx_top_networks(features: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Networks whose share of feature rows is at least ``threshold``.

    Counting per network is a partial hash aggregation: each task emits one
    counter per network, so the heavy-hitter question costs one small shuffle
    and its counts are exact, well inside the allowed error.
    """
    nets = features.select(F.col("properties.net").alias("net")).where(F.col("net").isNotNull())
    counts = nets.groupBy("net").agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    # One row per network: the total is a window over that small table.
    total = F.sum("approx_rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("approx_rows") / total).where(
        F.col("share") >= threshold
    )


# --- runners -----------------------------------------------------------------


def run_network_contribution_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network_contribution_share(quake_features(spark, tables_dir))


def run_network_pair_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network_pair_overlap(quake_features(spark, tables_dir))


def run_type_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_cooccurrence(quake_features(spark, tables_dir))


def run_approx_distinct_events_per_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_events_per_network(quake_features(spark, tables_dir))


def run_approx_top_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_networks(quake_features(spark, tables_dir))


# --- reference SQL (DuckDB dialect), compared with the jobs in tests ----------

_TOKENS = "list_distinct(list_filter(string_split({c}, ','), lambda x: x <> ''))"

NETWORK_CONTRIBUTION_SHARE_SQL = CURRENT_EVENTS_SQL + """
, listed AS (SELECT id, net, unnest(""" + _TOKENS.format(c="sources") + """) AS source FROM cur)
SELECT source, count(*) AS events,
       (SELECT count(*) FROM cur WHERE cur.net = listed.source) AS primary_events,
       count(*) / (SELECT count(*) FROM cur) AS share
FROM listed GROUP BY source
"""


def _pair_sql(col: str, left: str, right: str) -> str:
    return CURRENT_EVENTS_SQL + f"""
, listed AS (SELECT DISTINCT id, unnest({_TOKENS.format(c=col)}) AS tok FROM cur)
SELECT a.tok AS {left}, b.tok AS {right}, count(*) AS shared_events
FROM listed a JOIN listed b ON a.id = b.id AND a.tok < b.tok
GROUP BY 1, 2
"""


NETWORK_PAIR_OVERLAP_SQL = _pair_sql("sources", "source_a", "source_b")
TYPE_COOCCURRENCE_SQL = _pair_sql("types", "type_a", "type_b")

# Exact counts; the estimates are checked against these within their bounds.
EXACT_DISTINCT_EVENTS_PER_NETWORK_SQL = """
SELECT CAST(date_trunc('month', epoch_ms(properties.time)) AS DATE) AS month,
       properties.net AS net, count(*) AS rows, CAST(count(DISTINCT id) AS DOUBLE) AS approx_events
FROM quake_features WHERE properties.time IS NOT NULL GROUP BY 1, 2
"""

EXACT_TOP_NETWORKS_SQL = """
WITH c AS (SELECT properties.net AS net, CAST(count(*) AS DOUBLE) AS approx_rows
           FROM quake_features WHERE properties.net IS NOT NULL GROUP BY 1)
SELECT net, approx_rows, approx_rows / (SELECT sum(approx_rows) FROM c) AS share
FROM c WHERE approx_rows / (SELECT sum(approx_rows) FROM c) >= 0.05
"""
