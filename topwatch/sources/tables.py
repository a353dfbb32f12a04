"""Batch readers. Each selects only the columns the jobs use, so the Parquet
scan reads no other column."""

import os

from pyspark.sql import DataFrame, SparkSession

LOG_COLUMNS = ("topic", "partition", "offset", "log_ts", "value")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_recharge_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw log: one row per delivered record (copies of a position included)."""
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def read_province_dim(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("province_code", "province_name")


def read_offset_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("topicName", "partitionId", "offset", "groupId")


def read_kpi_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("key", "field", "value", "expire_at")


def read_wordcount(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("words", "count")


def read_wordcount_edits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("edit_id", "tx_id", "action", "words", "count", "edit_ts")
