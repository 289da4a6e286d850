"""Read source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.schemas import SOURCE_TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One source table below ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(base_dir, name))
