"""Reading the text tables, and small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import run_folder
from eventlake.sources.tables import read_table

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def whole_text(name: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    It cuts the lineage, survives lost executors, and later readers fetch only
    the columns they need. The shuffle files of the write are freed at its end.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, job), spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def sent_to_tasks(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function that gives ``value`` inside tasks.

    It travels as bytes that hold its classes too, because a broadcast by itself names
    classes only, and the executors have no copy of this package.
    """
    data, here = spark.sparkContext.broadcast(cloudpickle.dumps(value)), []

    def received() -> Any:
        if not here:
            here.append(cloudpickle.loads(data.value))
        return here[0]

    return received
