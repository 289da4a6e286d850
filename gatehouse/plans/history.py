"""Jobs of the student history: parsing the feed, both merges and as-of lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import history, quality
from gatehouse.plans.attendance import closed_days
from gatehouse.plans.common import table
from gatehouse.functions.numeric import percent
from gatehouse.operators.attendance import read_daily
from gatehouse.workspace import Workspace

# The day of the point-in-time lookup.
LOOKUP_DAY = dt.date(2026, 1, 15)


def merged(spark: SparkSession, base_dir: str, mode: str, ws: Workspace | None = None):
    """Apply every call of the feed to an empty history; write the state and the quarantine.

    Returns ``(history, outcomes)`` read back from the run folder.
    """
    ws = ws or Workspace(spark)
    calls = history.parse_calls(table(spark, base_dir, "snapshot_feed"))
    hist, outcomes = history.merge_history(spark, calls, history.empty_history(spark), mode)
    hist_path, out_path, q_path = ws.table(f"student_history_{mode}"), ws.table(f"call_outcomes_{mode}"), ws.table(
        f"snapshot_quarantine_{mode}"
    )
    hist.write.mode("overwrite").parquet(hist_path)
    outcomes.write.mode("overwrite").parquet(out_path)
    out = spark.read.parquet(out_path)
    failed = out.filter(F.col("outcome") == "failed").select("feed_id", "reason")
    table(spark, base_dir, "snapshot_feed").join(failed, "feed_id").write.mode("overwrite").parquet(q_path)
    return spark.read.parquet(hist_path), out


def parse_snapshot_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed snapshot rows of every call without an impossible date."""
    calls = history.parse_calls(table(spark, base_dir, "snapshot_feed"))
    return history.snapshot_rows(calls)


def merge_student_history_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every call applied by the three steps exactly, overlaps and repeated numbers included."""
    hist, _ = merged(spark, base_dir, history.LITERAL)
    return hist.select(*history.HISTORY_COLUMNS)


def merge_student_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every call applied with a contiguous timeline."""
    hist, _ = merged(spark, base_dir, history.CONTIGUOUS)
    return hist.select(*history.HISTORY_COLUMNS)


def snapshot_call_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per call: number of snapshots, applied or failed, and why."""
    _, outcomes = merged(spark, base_dir, history.LITERAL)
    return outcomes.select("feed_id", "snapshots", "outcome", "reason")


def current_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every student in the contiguous history."""
    hist, _ = merged(spark, base_dir, history.CONTIGUOUS)
    return history.current_rows(hist).select(
        "external_ref", "full_name", "program_code", "section", "effective_from", "version_no"
    )


def student_version_on_date(spark: SparkSession, base_dir: str, day: dt.date = LOOKUP_DAY) -> DataFrame:
    """The version of each student in force on one day."""
    hist, _ = merged(spark, base_dir, history.CONTIGUOUS)
    return history.version_on(hist, day).select(
        "external_ref", "program_code", "section", "effective_from", "effective_to", "version_no"
    )


def check_student_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timeline rule breaches of the literal merge."""
    hist, _ = merged(spark, base_dir, history.LITERAL)
    return history.timeline_breaches(hist)


def invoices_with_student_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each invoice with the student's program and section in force on the invoice date."""
    hist, _ = merged(spark, base_dir, history.CONTIGUOUS)
    inv = table(spark, base_dir, "fact_invoice").select("invoice_id", "user_id", "invoice_date")
    users = table(spark, base_dir, "dim_user").select("user_id", "external_ref")
    j = inv.join(users, "user_id", "left")
    out = history.as_of_join(j, hist, "external_ref", "invoice_date", ["program_code", "section", "version_no"])
    return out.select("invoice_id", "user_id", "invoice_date", "external_ref", "program_code", "section", "version_no")


def absences_by_section_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absenteeism by the program and section each student was in on each attendance day."""
    imported, daily_path = closed_days(spark, base_dir)
    hist, _ = merged(spark, base_dir, history.CONTIGUOUS, imported.ws)
    daily = read_daily(spark, daily_path).select("user_id", "attendance_date", "status")
    users = table(spark, base_dir, "dim_user").select("user_id", "external_ref")
    j = history.as_of_join(daily.join(users, "user_id"), hist, "external_ref", "attendance_date",
                           ["program_code", "section"], "inner")
    agg = j.groupBy("program_code", "section").agg(
        F.count(F.lit(1)).alias("attendance_rows"), F.count_if(F.col("status") == "absent").alias("absences")
    )
    return agg.withColumn("absenteeism_pct", percent(F.col("absences"), F.col("attendance_rows")))


def orphan_snapshot_programs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Program codes in usable snapshots that match no program."""
    rows = parse_snapshot_feed(spark, base_dir)
    return quality.find_orphans(rows, "program_code", table(spark, base_dir, "dim_program"), "program_code")
