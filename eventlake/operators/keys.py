"""Dense surrogate keys that do not depend on partitioning.

A global ``row_number()`` window sends every row to one task, and
``monotonically_increasing_id()`` leaves gaps. Instead the rows are
range-partitioned on the full (unique) ordering and sorted within each
partition, so partition ``p`` holds one contiguous slice of the order.
``monotonically_increasing_id()`` then numbers rows within each partition
(partition index in the upper bits), the per-partition row counts give each
slice its starting offset, and ``offset + position`` is the dense key.

Range partitioning samples the data and splits even a very busy day into
several slices, because the ordering ends with a unique column. The numbered
rows are stored before the counts are taken, so both reads see the same
partitioning; the offsets, one per partition, travel as a literal array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import run_folder

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits


def assign_dense_keys(
    df: DataFrame,
    order: list[Column],
    key: str,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = ``start`` + 1, 2, ... in the order given by ``order``.

    ``order`` must be a total order over the rows (end it with a unique
    column). The numbered rows are stored, so later readers fetch only the
    columns they need.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rowpos", F.monotonically_increasing_id())
    )
    path = run_folder(spark, "dense_keys")
    ordered.write.parquet(path)
    numbered = spark.read.schema(ordered.schema).parquet(path)
    part = F.shiftright(F.col("_rowpos"), _ROW_BITS)
    # One count per partition (bounded by the partition count, not the data)
    # comes back to the driver and returns as a literal array of offsets.
    counts = dict(
        numbered.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("c")).collect()
    )
    offsets, total = [], start
    for p in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(p, 0)
    in_part = F.col("_rowpos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    base = F.element_at(F.array(*[F.lit(o) for o in offsets]), (part + 1).cast("int"))
    if not offsets:
        base = F.lit(start)
    return numbered.withColumn(key, (base + in_part + F.lit(1)).cast("long")).drop("_rowpos")


def max_key(df: DataFrame, key: str) -> int:
    """Highest key in use, 0 for an empty table (a single scalar to the driver)."""
    row = df.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).first()
    return int(row["m"])
