"""Streaming readers of landed Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILES_PER_BATCH = 1000


def _is_file(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.getFileStatus(location).isFile()


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files of a table: a folder of files, or one file.

    A single-file table is streamed from its folder with a file-name filter,
    so files of other tables beside it are not picked up.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)
