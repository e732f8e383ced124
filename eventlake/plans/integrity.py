"""Key checks on the landed tables before loading.

Parquet tables enforce no primary or foreign keys, so the uniqueness and
reference rules the load relies on are checked as aggregations and anti
joins. Every check reports the violating values; an empty result means the
rule holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.joins import broadcast_if_small
from eventlake.plans.warehouse import Warehouse, load_event_warehouse
from eventlake.session import run_folder
from eventlake.sources.tables import (
    fetch_log,
    known_sources,
    known_types,
    quake_features,
    raw_documents,
)

OK = 200
EVENTS_PER_TASK = 250_000  # whose keys one task checks in every table

# Child table and column, parent table and key.
REFERENCES = (
    ("geometry", "pid", "properties", "pid"),
    ("sources_properties", "sid", "sources", "sid"),
    ("sources_properties", "pid", "properties", "pid"),
    ("types_properties", "tid", "types", "tid"),
    ("types_properties", "pid", "properties", "pid"),
    ("related_events", "original_event_pid", "properties", "pid"),
)
EVENT_KEYS = ("pid", "id")  # with about as many values as there are events


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values in more than one row, or null in part, found by the key columns alone."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > 1) | any_null).drop("_n")


def rows_with_keys(df: DataFrame, found: DataFrame) -> DataFrame:
    """The whole rows of ``df`` with the key values ``found``, nulls included."""
    same = reduce(lambda a, b: a & b, [df[k].eqNullSafe(found[k]) for k in found.columns])
    return df.join(broadcast_if_small(found), same, "left_semi")


def key_violations(
    df: DataFrame, table: str, keys: list[str], exact_repeats_allowed: bool = False
) -> DataFrame:
    """Key values that break uniqueness, with their rows and distinct rows.

    Repeated keys are found first, from the key columns alone; only rows that have
    one are compared as a whole. Distinct rows per key come from counting groups,
    never from collecting rows. A null key part always violates; its rows are
    reported under a null ``key_value``.
    """
    df = rows_with_keys(df, repeated_keys(df, keys))
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    key_text = F.when(~any_null, F.concat_ws(",", *[F.col(k).cast("string") for k in keys]))
    per_key = whole.groupBy(key_text.alias("key_value")).agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows")
    )
    breaks = F.col("distinct_rows") > 1 if exact_repeats_allowed else F.col("occurrences") > 1
    return per_key.where(F.col("key_value").isNull() | breaks).select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_column"),
        "key_value",
        F.col("occurrences").cast("long"),
        "distinct_rows",
    )


def check_unique_keys(
    features: DataFrame, log: DataFrame, sources: DataFrame, types: DataFrame
) -> DataFrame:
    """Uniqueness of the feature key, the attempt id and both dimensions' columns."""
    checks = [
        key_violations(features, "quake_features", ["id", "doc_id"], exact_repeats_allowed=True),
        key_violations(log, "fetch_log", ["attempt_id"]),
        key_violations(sources, "known_sources", ["sid"]),
        key_violations(sources, "known_sources", ["sources"]),
        key_violations(types, "known_types", ["tid"]),
        key_violations(types, "known_types", ["types"]),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def check_foreign_keys(features: DataFrame, docs: DataFrame, log: DataFrame) -> DataFrame:
    """Feature and landing rows whose document has no successful fetch on record."""
    status = broadcast_if_small(
        log.groupBy("doc_id").agg(
            F.coalesce(F.bool_or(F.col("status") == OK), F.lit(False)).alias("_ok")
        )
    )
    out = None
    for name, child in (("quake_features", features), ("raw_documents", docs)):
        counts = (
            child.select("doc_id")
            .where(F.col("doc_id").isNotNull())
            .groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("child_rows"))
        )
        failing = (
            counts.join(status, "doc_id", "left")
            .where(F.col("_ok").isNull() | ~F.col("_ok"))
            .select(
                F.lit(name).alias("table_name"),
                "doc_id",
                "child_rows",
                F.when(F.col("_ok").isNull(), "missing").otherwise("not_fetched").alias("reason"),
            )
        )
        out = failing if out is None else out.unionByName(failing)
    return out.withColumnRenamed("table_name", "child_table")


def event_tasks(events: DataFrame) -> int:
    """How many tasks the keys of ``events`` are dealt out to."""
    return events.count() // EVENTS_PER_TASK + 1


def _keys(df: DataFrame, column: str, tasks: int | None) -> DataFrame:
    """One column of ``df``, dealt out to ``tasks`` by value if given.

    Event keys take few bytes when compressed. By these, adaptive execution would give one
    task more keys than its memory holds. Columns with few values are best left as they are.
    """
    keys = df.select(column)
    return keys.repartition(tasks, column) if tasks else keys


def check_foreign_key(
    child: DataFrame, column: str, parent: DataFrame, key: str, child_name: str, tasks: int | None = None
) -> DataFrame:
    """Child key values with no parent row; null child keys pass. ``tasks`` share the keys, if given."""
    parents = _keys(parent.select(F.col(key).alias(column)), column, tasks).distinct()
    return (
        _keys(child.where(F.col(column).isNotNull()), column, tasks)
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("child_rows"))
        .join(parents, column, "left_anti")
        .select(
            F.lit(child_name).alias("table_name"),
            F.lit(column).alias("key_column"),
            F.col(column).cast("string").alias("key_value"),
            "child_rows",
        )
    )


def warehouse_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key and reference violations of the seven loaded tables.

    Primary keys: ``properties.pid``, ``geometry.pid``, ``sources.sid``,
    ``types.tid`` and the unique ``properties.id``; references from the
    bridges, the geometry and the related events to their parents. One row per
    violating value: ``check`` ('unique' or 'reference'), table, column,
    value and the rows involved.
    """
    unique = [
        ("properties", "pid"), ("properties", "id"), ("geometry", "pid"),
        ("sources", "sid"), ("types", "tid"),
    ]
    out, tasks = None, event_tasks(tables["properties"])
    for table, col in unique:
        v = (
            _keys(tables[table], col, tasks if col in EVENT_KEYS else None)
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col(col).isNull() | (F.col("rows") > 1))
            .select(
                F.lit("unique").alias("check"),
                F.lit(table).alias("table_name"),
                F.lit(col).alias("key_column"),
                F.col(col).cast("string").alias("key_value"),
                "rows",
            )
        )
        out = v if out is None else out.unionByName(v)
    return out.unionByName(reference_violations(tables, tables, tasks))


def reference_violations(
    children: dict[str, DataFrame], parents: dict[str, DataFrame], tasks: int | None = None
) -> DataFrame:
    """Keys in ``children`` that have no row in ``parents``, as ``warehouse_violations`` reports them.

    ``tasks`` share the keys of events.
    """
    tasks = tasks or event_tasks(parents["properties"])
    out = None
    for child, col, parent, key in REFERENCES:
        shared_by = tasks if key in EVENT_KEYS else None
        v = check_foreign_key(children[child], col, parents[parent], key, child, shared_by).select(
            F.lit("reference").alias("check"),
            "table_name",
            "key_column",
            "key_value",
            F.col("child_rows").alias("rows"),
        )
        out = v if out is None else out.unionByName(v)
    return out


def load_violations(wh: Warehouse, load_id: int) -> DataFrame:
    """References that the rows of one load break; no other load's rows are read as children."""
    added = {load_id: wh.committed_loads()[load_id]}
    return reference_violations({name: wh.read(name, added) for name in wh.tables()}, wh.tables())


# --- runners -----------------------------------------------------------------


def run_check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_unique_keys(
        quake_features(spark, tables_dir),
        fetch_log(spark, tables_dir),
        known_sources(spark, tables_dir),
        known_types(spark, tables_dir),
    )


def run_check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_foreign_keys(
        quake_features(spark, tables_dir),
        raw_documents(spark, tables_dir),
        fetch_log(spark, tables_dir),
    )


def run_warehouse_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the event tables, then check keys and references of all seven."""
    feed = [read(spark, tables_dir) for read in (quake_features, fetch_log, known_sources, known_types)]
    return warehouse_violations(load_event_warehouse(spark, *feed, run_folder(spark, "warehouse_integrity")).tables())


# --- reference SQL (DuckDB dialect), compared with the jobs in tests ----------


def _violations_sql(table: str, keys: list[str], repeats_allowed: bool) -> str:
    null_test = " OR ".join(f"{k} IS NULL" for k in keys)
    text = " || ',' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    cond = "distinct_rows > 1" if repeats_allowed else "occurrences > 1"
    return f"""
SELECT '{table}' AS table_name, '{",".join(keys)}' AS key_column, key_value,
       occurrences, distinct_rows FROM (
  SELECT CASE WHEN {null_test} THEN NULL ELSE {text} END AS key_value,
         sum(n)::BIGINT AS occurrences, count(*) AS distinct_rows
  FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY 1)
WHERE key_value IS NULL OR {cond}"""


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    [
        _violations_sql("quake_features", ["id", "doc_id"], True),
        _violations_sql("fetch_log", ["attempt_id"], False),
        _violations_sql("known_sources", ["sid"], False),
        _violations_sql("known_sources", ["sources"], False),
        _violations_sql("known_types", ["tid"], False),
        _violations_sql("known_types", ["types"], False),
    ]
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS child_table, c.doc_id, count(*) AS child_rows,
       CASE WHEN s.ok IS NULL THEN 'missing' ELSE 'not_fetched' END AS reason
FROM {t} c LEFT JOIN (SELECT doc_id, coalesce(bool_or(status = 200), false) AS ok
                     FROM fetch_log GROUP BY doc_id) s
  USING (doc_id)
WHERE c.doc_id IS NOT NULL AND (s.ok IS NULL OR NOT s.ok)
GROUP BY c.doc_id, s.ok"""
    for t in ("quake_features", "raw_documents")
)
