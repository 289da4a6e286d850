"""Row-level change audit between two extracts of a table, and applying the changes.

The audit compares a before and an after extract by key: one row per
inserted (I), updated (U) or deleted (D) key, with JSON images of the row.
Only net changes are seen, and a changed key shows as D plus I.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatehouse.operators.keys import assign_keys
from gatehouse.schemas import ROW_AUDIT
from gatehouse.workspace import read_or_empty

# How row images print dates and timestamps: whole seconds, no zone.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss", "dateFormat": "yyyy-MM-dd"}


def row_image(cols: list[str]) -> Column:
    """A row as a JSON object; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def audit_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Changed keys between two extracts: ``op``, ``pk_json``, ``before_json``, ``after_json``.

    A full outer join on the key; rows are compared as whole structs with a
    NULL-safe, byte-exact equality, so identical rows give nothing. A table
    without a declared key cannot be audited.
    """
    if not keys:
        raise ValueError("the table has no declared key; a row audit needs one")
    cols = after.columns
    b = before.select(*keys, F.struct(*cols).alias("_b"))
    a = after.select(*keys, F.struct(*cols).alias("_a"))
    j = b.join(a, keys, "full_outer")
    op = (
        F.when(F.col("_b").isNull(), F.lit("I"))
        .when(F.col("_a").isNull(), F.lit("D"))
        .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("U"))
    )
    return j.withColumn("op", op).filter(F.col("op").isNotNull()).select(
        *keys,
        "op",
        F.to_json(F.struct(*[F.col(k) for k in keys])).alias("pk_json"),
        F.when(F.col("_b").isNotNull(), F.to_json(F.col("_b"), JSON_OPTIONS)).alias("before_json"),
        F.when(F.col("_a").isNotNull(), F.to_json(F.col("_a"), JSON_OPTIONS)).alias("after_json"),
    )


def append_audit(
    spark: SparkSession,
    changes: DataFrame,
    audit_path: str,
    table_schema: str,
    table_name: str,
    happened_at: dt.datetime,
    happened_by: str | None = None,
    host_name: str | None = None,
    program_name: str | None = None,
) -> None:
    """Append changes to the row audit table with time, user, host and program context."""
    existing = read_or_empty(spark, audit_path, ROW_AUDIT)
    ctx = changes.select(
        F.lit(happened_at).cast("timestamp_ntz").alias("happened_at"),
        (F.lit(happened_by) if happened_by else F.current_user()).alias("happened_by"),
        F.lit(table_schema).alias("table_schema"),
        F.lit(table_name).alias("table_name"),
        "op",
        "pk_json",
        "before_json",
        "after_json",
        F.lit(host_name or "unknown").alias("host_name"),
        F.lit(program_name or spark.sparkContext.appName).alias("program_name"),
    )
    rows = assign_keys(ctx, existing, "audit_id", ["table_schema", "table_name", "pk_json"])
    rows.select(*[f.name for f in ROW_AUDIT.fields]).write.mode("append").parquet(audit_path)


def apply_changes(base: DataFrame, changes: DataFrame, keys: list[str], schema: StructType) -> DataFrame:
    """Apply I, U and D changes to ``base``; applying the same set twice changes nothing.

    Every changed key is removed, then the after image of each I and U is
    added back, parsed with the table's schema.
    """
    touched = changes.select(*keys).distinct()
    images = changes.filter(F.col("op").isin("I", "U")).select(
        F.from_json(F.col("after_json"), schema, JSON_OPTIONS).alias("_r")
    ).select("_r.*")
    return base.join(touched, keys, "left_anti").unionByName(images)
