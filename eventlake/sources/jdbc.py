"""An external relational store: append loaded tables, read stored state back.

Appends go through Spark's JDBC writer, one connection per partition, so a
table is written in parallel; reads push the aggregation (``max(pid)``) and
the member lists down to the database as queries. JDBC appends are not
idempotent: run them from the committed warehouse tables, once per load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.schema import TABLE_NAMES


def append_tables(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
) -> None:
    """Append each table to the database table of the same name."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    for name in TABLE_NAMES:
        if name in tables:
            tables[name].write.jdbc(url, name, mode="append", properties=props)


def read_store_state(
    spark: SparkSession, url: str, properties: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """Stored maximum event key and the known dimension members."""
    props = properties or {}

    def query(sql: str) -> DataFrame:
        return spark.read.jdbc(url, f"({sql}) AS q", properties=props)

    return {
        "max_pid": query("SELECT COALESCE(MAX(pid), 0) AS max_pid FROM properties"),
        "sources": query("SELECT sid, sources FROM sources"),
        "types": query("SELECT tid, types FROM types"),
    }
