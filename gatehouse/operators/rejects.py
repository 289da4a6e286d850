"""Rows that a load drops, kept aside with the reason so they can be mended at the source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatehouse.workspace import read_or_empty


def append_rejects(spark: SparkSession, rejects: DataFrame, path: str, schema: StructType, key: list[str]) -> None:
    """Append rejected rows to the table at ``path``, but those whose ``key`` it holds.

    A load that a stop ended may run again: what it stored the first time is
    not stored twice. Keys may be null.
    """
    stored = read_or_empty(spark, path, schema).select(*(F.col(c).alias(f"_{c}") for c in key))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))
    rejects.join(stored, same, "left_anti").write.mode("append").parquet(path)
