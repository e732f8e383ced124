"""Questions about magnitude: the biggest events, bins and hours of day.

All of them read current events (the latest version of each id). The hourly
counts aggregate partially before their one shuffle; rankings then run over
the small count table (at most seven bins times 25 hour values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.columns import hour_of_day, magnitude_bin
from eventlake.operators.current import CURRENT_EVENTS_SQL, current_events
from eventlake.sources.tables import quake_features

_LOCATED = ["mag", "place", "time", "time_ms", "longitude", "latitude", "depth"]
_LOCATED_OUT = ["id", "mag", "place", "time", "longitude", "latitude", "depth"]


def _with_valid_mag(events: DataFrame) -> DataFrame:
    return events.where(F.col("mag").isNotNull() & ~F.isnan("mag"))


def biggest_event(features: DataFrame) -> DataFrame:
    """The one current event with the greatest magnitude, with its location.

    NaN and null magnitudes never win; ties go to the earliest time (null
    last), then the smallest id. Planned as a top-1 (``TakeOrderedAndProject``):
    each task keeps its best row, so no full sort happens.
    """
    ev = _with_valid_mag(current_events(features, _LOCATED))
    return (
        ev.orderBy(F.desc("mag"), F.asc_nulls_last("time_ms"), F.asc("id"))
        .limit(1)
        .select(*_LOCATED_OUT)
    )


def biggest_events_with_ties(features: DataFrame) -> DataFrame:
    """Every current event whose magnitude equals the greatest magnitude.

    The greatest magnitude is one row, which is joined back to the events, so
    tied events stay where they are however many there are.
    """
    ev = _with_valid_mag(current_events(features, _LOCATED))
    return ev.join(F.broadcast(ev.agg(F.max("mag").alias("mag"))), "mag").select(*_LOCATED_OUT)


def top_k_events_by_magnitude(features: DataFrame, k: int = 10) -> DataFrame:
    """The k largest current events: greatest mag, then earliest time, then id."""
    ev = _with_valid_mag(current_events(features, ["mag", "time", "time_ms", "place"]))
    order = [F.desc("mag"), F.asc_nulls_last("time_ms"), F.asc("id")]
    top = ev.orderBy(*order).limit(k)
    # Numbering runs over the k rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"),
        "id",
        "mag",
        "time",
        "place",
    )


def magnitude_bin_labels(features: DataFrame) -> DataFrame:
    """Each current event with its magnitude bin and UTC hour of day."""
    ev = current_events(features, ["mag", "time"])
    return ev.select(
        "id",
        "mag",
        magnitude_bin("mag").alias("mag_bin"),
        hour_of_day("time").alias("event_hour"),
    )


def binned_events(features: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Current events that have a magnitude bin, with bin and hour columns."""
    ev = current_events(features, ["mag", "time", *(extra or [])])
    return ev.select(
        "*",
        magnitude_bin("mag").alias("mag_bin"),
        hour_of_day("time").alias("event_hour"),
    ).where(F.col("mag_bin").isNotNull())


def count_by_bin_hour(binned: DataFrame) -> DataFrame:
    """Events per (mag_bin, event_hour); a null hour groups like any hour."""
    return binned.groupBy("mag_bin", "event_hour").agg(
        F.count(F.lit(1)).alias("event_times")
    )


def hourly_counts_by_bin(features: DataFrame) -> DataFrame:
    """Current events per magnitude bin and UTC hour of day."""
    return count_by_bin_hour(binned_events(features))


def rank_within_bin(counts: DataFrame) -> DataFrame:
    """Rank hours within each bin by descending count; ties share a rank."""
    w = Window.partitionBy("mag_bin").orderBy(F.desc("event_times"))
    return counts.withColumn("rk", F.rank().over(w).cast("int"))


def rank_hours_within_bin(features: DataFrame) -> DataFrame:
    """Hourly counts per bin with the rank of each hour inside its bin."""
    return rank_within_bin(hourly_counts_by_bin(features))


def peak_hour_by_magnitude(features: DataFrame) -> DataFrame:
    """Per bin, every hour with the bin's highest count, sorted by bin then hour."""
    ranked = rank_hours_within_bin(features)
    return (
        ranked.where(F.col("rk") == 1)
        .select("mag_bin", "event_hour", "event_times")
        .orderBy(F.asc("mag_bin"), F.asc_nulls_first("event_hour"))
    )


HOUR_COLUMNS = [f"h{h:02d}" for h in range(24)]


def bin_hour_matrix(features: DataFrame) -> DataFrame:
    """Counts pivoted into one row per bin and one column per UTC hour.

    The pivot values are listed, so Spark does not scan for them, and the
    aggregation is one hash aggregate of 25 conditional counts per bin.
    """
    binned = binned_events(features)
    aggs = [
        F.count(F.when(F.col("event_hour") == h, 1)).alias(name)
        for h, name in enumerate(HOUR_COLUMNS)
    ]
    aggs.append(F.count(F.when(F.col("event_hour").isNull(), 1)).alias("no_hour"))
    return binned.groupBy("mag_bin").agg(*aggs)


def depth_by_magnitude_bin(features: DataFrame) -> DataFrame:
    """Event count and min / mean / max depth per magnitude bin."""
    binned = binned_events(features, ["depth"])
    return binned.groupBy("mag_bin").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count("depth").alias("depth_count"),
        F.min("depth").alias("min_depth"),
        F.avg("depth").alias("avg_depth"),
        F.max("depth").alias("max_depth"),
    )


def approx_depth_quantiles_by_bin(
    features: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Median and 90th-percentile depth per bin from a quantile sketch.

    ``percentile_approx`` keeps a mergeable sketch per bin with rank error
    ``1 / accuracy`` (0.01% by default), so skewed bins cost no more than
    others and nothing is sorted.
    """
    binned = binned_events(features, ["depth"]).where(F.col("depth").isNotNull())
    q = F.percentile_approx("depth", [0.5, 0.9], accuracy)
    return (
        binned.groupBy("mag_bin")
        .agg(F.count(F.lit(1)).alias("depth_count"), q.alias("_q"))
        .select(
            "mag_bin",
            "depth_count",
            F.col("_q")[0].alias("depth_p50"),
            F.col("_q")[1].alias("depth_p90"),
        )
    )


# --- runners: (spark, tables_dir) -> DataFrame -------------------------------


def run_biggest_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return biggest_event(quake_features(spark, tables_dir))


def run_biggest_events_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return biggest_events_with_ties(quake_features(spark, tables_dir))


def run_top_k_events_by_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_k_events_by_magnitude(quake_features(spark, tables_dir))


def run_magnitude_bin_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return magnitude_bin_labels(quake_features(spark, tables_dir))


def run_hourly_counts_by_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_counts_by_bin(quake_features(spark, tables_dir))


def run_rank_hours_within_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_hours_within_bin(quake_features(spark, tables_dir))


def run_peak_hour_by_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_hour_by_magnitude(quake_features(spark, tables_dir))


def run_bin_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bin_hour_matrix(quake_features(spark, tables_dir))


def run_depth_by_magnitude_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return depth_by_magnitude_bin(quake_features(spark, tables_dir))


def run_approx_depth_quantiles_by_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_depth_quantiles_by_bin(quake_features(spark, tables_dir))


# --- reference SQL (DuckDB dialect), compared with the jobs in tests ----------

BIGGEST_EVENT_SQL = CURRENT_EVENTS_SQL + """
SELECT id, mag, place, time, longitude, latitude, depth FROM cur
WHERE mag IS NOT NULL AND NOT isnan(mag)
ORDER BY mag DESC, time_ms ASC NULLS LAST, id LIMIT 1
"""

BIGGEST_EVENTS_WITH_TIES_SQL = CURRENT_EVENTS_SQL + """
SELECT id, mag, place, time, longitude, latitude, depth FROM cur
WHERE mag = (SELECT max(mag) FROM cur WHERE NOT isnan(mag))
"""

TOP_K_EVENTS_BY_MAGNITUDE_SQL = CURRENT_EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY mag DESC, time_ms ASC NULLS LAST, id) AS INTEGER)
         AS rank_no, id, mag, time, place
FROM cur WHERE mag IS NOT NULL AND NOT isnan(mag)
QUALIFY rank_no <= 10
"""

MAGNITUDE_BIN_LABELS_SQL = CURRENT_EVENTS_SQL + """
SELECT id, mag, mag_bin, event_hour FROM binned
"""

HOURLY_COUNTS_BY_BIN_SQL = CURRENT_EVENTS_SQL + """
SELECT mag_bin, event_hour, count(*) AS event_times
FROM binned WHERE mag_bin IS NOT NULL GROUP BY mag_bin, event_hour
"""

RANK_HOURS_WITHIN_BIN_SQL = CURRENT_EVENTS_SQL + """
SELECT mag_bin, event_hour, count(*) AS event_times,
       CAST(rank() OVER (PARTITION BY mag_bin ORDER BY count(*) DESC) AS INTEGER) AS rk
FROM binned WHERE mag_bin IS NOT NULL GROUP BY mag_bin, event_hour
"""

PEAK_HOUR_BY_MAGNITUDE_SQL = CURRENT_EVENTS_SQL + """
SELECT mag_bin, event_hour, event_times FROM (
  SELECT mag_bin, event_hour, count(*) AS event_times,
         rank() OVER (PARTITION BY mag_bin ORDER BY count(*) DESC) AS rk
  FROM binned WHERE mag_bin IS NOT NULL GROUP BY mag_bin, event_hour)
WHERE rk = 1 ORDER BY mag_bin, event_hour NULLS FIRST
"""

BIN_HOUR_MATRIX_SQL = CURRENT_EVENTS_SQL + "SELECT mag_bin, " + ", ".join(
    f"count(*) FILTER (WHERE event_hour = {h}) AS {name}" for h, name in enumerate(HOUR_COLUMNS)
) + """, count(*) FILTER (WHERE event_hour IS NULL) AS no_hour
FROM binned WHERE mag_bin IS NOT NULL GROUP BY mag_bin
"""

DEPTH_BY_MAGNITUDE_BIN_SQL = CURRENT_EVENTS_SQL + """
SELECT mag_bin, count(*) AS event_count, count(depth) AS depth_count,
       min(depth) AS min_depth, avg(depth) AS avg_depth, max(depth) AS max_depth
FROM binned WHERE mag_bin IS NOT NULL GROUP BY mag_bin
"""
