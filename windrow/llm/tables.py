"""Read corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<base_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{str(base_dir).rstrip('/')}/{name}.parquet")
