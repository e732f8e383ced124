"""Readers for the landed feed tables stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir`` (one Parquet dataset each)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; projections and filters push into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def quake_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quake_features")


def raw_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_documents")


def fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_log")


def known_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "known_sources")


def known_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "known_types")


def feed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_responses")


def cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cities")
