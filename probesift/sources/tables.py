"""Reading named Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; scans prune columns and push filters down."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
