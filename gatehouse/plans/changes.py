"""Change audit of the user and program dimensions and applying a change set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import audit
from gatehouse.plans.common import RUN_CLOCK, table
from gatehouse.schemas import DIM_USER, ROW_AUDIT
from gatehouse.workspace import Workspace

USER_KEY = ["user_id"]


def audited_user_changes(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> tuple[Workspace, str]:
    """Diff the two user extracts and append the changes to the row audit table."""
    ws = ws or Workspace(spark)
    changes = audit.audit_changes(table(spark, base_dir, "dim_user_prev"), table(spark, base_dir, "dim_user"), USER_KEY)
    path = ws.table("row_audit")
    audit.append_audit(spark, changes, path, "core", "dim_user", RUN_CLOCK, host_name="warehouse")
    return ws, path


def audit_user_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts, updates and deletes of users between the two extracts."""
    _, path = audited_user_changes(spark, base_dir)
    rows = spark.read.schema(ROW_AUDIT).parquet(path).filter(F.col("table_name") == "dim_user")
    return rows.select(
        F.from_json("pk_json", "user_id long")["user_id"].alias("user_id"), "op", "pk_json", "before_json", "after_json"
    )


def audit_program_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts, updates and deletes of programs between the two extracts.

    They are appended to the row audit table that holds the user changes too.
    """
    _, path = audited_user_changes(spark, base_dir)
    changes = audit.audit_changes(
        table(spark, base_dir, "dim_program_prev"), table(spark, base_dir, "dim_program"), ["program_id"]
    )
    audit.append_audit(spark, changes, path, "core", "dim_program", RUN_CLOCK, host_name="warehouse")
    rows = spark.read.schema(ROW_AUDIT).parquet(path).filter(F.col("table_name") == "dim_program")
    return rows.select(
        F.from_json("pk_json", "program_id long")["program_id"].alias("program_id"),
        "op", "pk_json", "before_json", "after_json",
    )


def upsert_users_from_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the audited change set to the previous extract, giving the current user table."""
    ws, path = audited_user_changes(spark, base_dir)
    rows = spark.read.schema(ROW_AUDIT).parquet(path).filter(F.col("table_name") == "dim_user")
    changes = rows.select(F.from_json("pk_json", "user_id long")["user_id"].alias("user_id"), "op", "after_json")
    merged = audit.apply_changes(table(spark, base_dir, "dim_user_prev"), changes, USER_KEY, DIM_USER)
    out = ws.table("dim_user_merged")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.schema(DIM_USER).parquet(out)
