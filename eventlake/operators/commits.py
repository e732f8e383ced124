"""Tables that grow by whole commits, on storage without transactions.

Every attempt at a commit writes new folders, one per table, and a marker last. Readers
see committed attempts only. A commit that stopped between two tables is simply made
again, and nothing is ever overwritten.

A *merged* commit holds the merged rows of all commits up to its own, so readers start
with it. Writing changes and merging them now and then keeps every commit as small as
what it adds. One writer at a time.

A *revision* replaces rows of earlier commits: next to the new rows it writes a list of what
they replace, and readers leave out earlier rows that a list names. So old and new rows of
one thing are never seen together, and rows that no list names are never written again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
COMMIT_SCHEMA = (
    "load_id int, commit string, load_month date, label string, merged boolean, last_keys map<string, bigint>"
)
MERGE_EVERY = 32
LOAD, REVISION = "load", "revision"  # how the names of commits begin


def load_number(commit: Column) -> Column:
    return F.split_part(commit, F.lit("-"), F.lit(2)).cast("int")


def only_revisions(loads: Mapping[int, str]) -> dict[int, str]:
    return {number: commit for number, commit in loads.items() if commit.startswith(REVISION)}


class CommittedTables:
    """Tables under one root folder, written together and read as of their commits.

    ``schemas`` gives each table's columns, ``keys`` the surrogate key of some tables and
    ``partitions`` the column by whose values a table's files are laid out. ``replaced``
    names, for tables whose rows can be revised, the table that lists replaced rows and how
    columns correspond: ``{"orders": ("_revised", {"order_no": "no"})}``. Only revisions
    write these lists.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        keys: Mapping[str, str] | None = None,
        partitions: Mapping[str, str] | None = None,
        replaced: Mapping[str, tuple[str, Mapping[str, str]]] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.schemas = dict(schemas)
        self.keys = dict(keys or {})
        self.partitions = dict(partitions or {})
        self.replaced = dict(replaced or {})
        self.lists = {name for name, _ in self.replaced.values()}

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def markers(self) -> DataFrame:
        """One small row per commit; raises ``AnalysisException`` before the first."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path(COMMITS))

    def commits(self) -> list[Row]:
        """All commits in order, a merged one after those that it holds."""
        try:
            rows = self.markers().collect()
        except AnalysisException:
            return []
        return sorted(rows, key=lambda r: (r["load_id"], r["merged"]))

    def committed_loads(self) -> dict[int, str]:
        """The commits that readers see, by load: the last merged one and those after it."""
        seen: dict[int, str] = {}
        for row in self.commits():
            if row["merged"]:
                seen.clear()
            seen[row["load_id"]] = row["commit"]
        return seen

    def last_key(self, key: str) -> int:
        """The greatest value of a surrogate key so far, from the last commit; 0 if none."""
        commits = self.commits()
        return (commits[-1]["last_keys"] or {}).get(key) or 0 if commits else 0

    def append(
        self,
        tables: Mapping[str, DataFrame],
        load_id: int,
        month: dt.date | None = None,
        label: str | None = None,
        merged: bool = False,
        kind: str = LOAD,
    ) -> None:
        """Write one commit's rows of every table side by side, then its marker.

        The greatest keys are observed while the tables are written and kept in the marker.
        """
        before = self.commits()
        last_keys = dict(before[-1]["last_keys"] or {}) if before else {}
        commit = f"{kind}-{load_id}-{uuid.uuid4().hex}"
        observed = {self.keys[name]: Observation() for name in tables if name in self.keys}

        def write(name: str, df: DataFrame) -> None:
            key = self.keys.get(name)
            if key:
                df = df.observe(observed[key], F.max(key).alias("last"))
            by = [self.partitions[name]] if name in self.partitions else []
            df.write.partitionBy(*by).parquet(os.path.join(self.path(name), f"commit={commit}"))

        with ThreadPoolExecutor(len(tables)) as pool:
            for done in [pool.submit(write, name, df) for name, df in tables.items()]:
                done.result()
        for key, seen in observed.items():
            last_keys[key] = max(last_keys.get(key) or 0, seen.get["last"] or 0)
        marker = self.spark.createDataFrame([(load_id, commit, month, label, merged, last_keys)], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(self.path(COMMITS))

    def read_commits(self, table: str, loads: Mapping[int, str]) -> DataFrame:
        """The rows that the given commits wrote, with the ``commit`` of each; no other folder is listed."""
        schema = f"{self.schemas[table]}, commit string"
        if table in self.lists:
            loads = only_revisions(loads)
        if not loads:
            return self.spark.createDataFrame([], schema)
        folders = [os.path.join(self.path(table), f"commit={commit}") for commit in loads.values()]
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*folders)

    def read(self, table: str, loads: Mapping[int, str] | None = None) -> DataFrame:
        """A table as of its commits, without rows that a later one of them replaced."""
        loads = self.committed_loads() if loads is None else loads
        rows = self.read_commits(table, loads)
        if table in self.replaced and only_revisions(loads):
            name, columns = self.replaced[table]
            gone = self.read_commits(name, loads).select(
                load_number(F.col("commit")).alias("_revised_in"), *[F.col(c).alias(f"_gone_{c}") for c in columns.values()]
            )
            later = F.col("_revised_in") > load_number(F.col("commit"))
            for column, listed in columns.items():
                later &= F.col(column).eqNullSafe(F.col(f"_gone_{listed}"))
            rows = rows.join(gone, later, "left_anti")
        return rows.drop("commit")

    def merge(self, merges: Mapping[str, Callable[[DataFrame], DataFrame]], every: int = MERGE_EVERY) -> bool:
        """Once ``every`` commits have gathered, commit the merged rows of each table.

        ``merges`` gives for each table how its rows are reduced. A merge that stopped
        before its marker leaves the commits as they were, and the next call makes it again.
        """
        loads = self.committed_loads()
        if len(loads) < every:
            return False
        merged = {name: reduce_rows(self.read(name, loads)) for name, reduce_rows in merges.items()}
        self.append(merged, max(loads), merged=True)
        return True
