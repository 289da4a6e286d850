"""Jobs of the daily attendance close, the nightly replay and late re-closes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.dates import business_day_calendar, date_dimension
from gatehouse.operators import attendance, ingest, visits
from gatehouse.plans.common import SPAN_END, SPAN_START, ImportedFacts, import_all, table
from gatehouse.schemas import FACT_PUNCH, RUN_LOG_EVENTS
from gatehouse.workspace import Workspace, checkpointed, read_or_empty

# The day the single-day close reports on.
STATUS_DAY = dt.date(2026, 1, 14)


def closed_days(spark: SparkSession, base_dir: str, imported: ImportedFacts | None = None) -> tuple[ImportedFacts, str]:
    """Import all uploads, close every day of the span and write the daily table."""
    imported = imported or import_all(spark, base_dir)
    daily = attendance.close_days(imported.facts(), table(spark, base_dir, "dim_user"), SPAN_START, SPAN_END)
    path = imported.ws.table("fact_daily_attendance")
    attendance.write_daily(daily, path)
    return imported, path


def close_attendance_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close every day of the span from the imported facts."""
    _, path = closed_days(spark, base_dir)
    return attendance.read_daily(spark, path)


def attendance_status_for_day(spark: SparkSession, base_dir: str, day: dt.date = STATUS_DAY) -> DataFrame:
    """Each user's attendance status on one day: a single nightly close."""
    imported = import_all(spark, base_dir)
    daily = attendance.close_days(imported.facts(), table(spark, base_dir, "dim_user"), day, day)
    path = imported.ws.table("fact_daily_attendance")
    attendance.write_daily(daily, path)
    return attendance.read_daily(spark, path).filter(F.col("attendance_date") == F.lit(day))


def _nightly(spark: SparkSession, base_dir: str) -> tuple[ImportedFacts, str, DataFrame]:
    imported = import_all(spark, base_dir)
    batches = ingest.batch_summary(table(spark, base_dir, "punch_raw"))
    seen = attendance.visible_nightly(imported.facts(), batches, SPAN_START)
    daily = attendance.close_days(seen, table(spark, base_dir, "dim_user"), SPAN_START, SPAN_END)
    path = imported.ws.table("fact_daily_attendance")
    attendance.write_daily(daily, path)
    return imported, path, batches


def nightly_import_and_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the nightly routine: each day closed once, from the uploads seen by D+2 00:00.

    Uploads are handled in load order and a night takes the uploads first
    loaded before it starts, so the facts equal those of a full import and a
    fact is visible to the close of its day exactly when its upload was
    handled by then. The replay therefore closes all nights in one job.
    """
    _, path, _ = _nightly(spark, base_dir)
    return attendance.read_daily(spark, path)


def reclose_late_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """List all days with late facts and re-close those that the nightly table holds, leaving its other partitions."""
    imported, path, batches = _nightly(spark, base_dir)
    late = attendance.late_facts(imported.facts(), batches)
    late_path = imported.ws.table("late_days")
    late.write.mode("overwrite").parquet(late_path)
    late = spark.read.parquet(late_path)
    held = late.filter(F.col("attendance_date").between(F.lit(SPAN_START), F.lit(SPAN_END)))
    reclose(spark, imported, table(spark, base_dir, "dim_user"), held, path)
    return late


def reclose(spark: SparkSession, imported: ImportedFacts, users: DataFrame, late: DataFrame, daily_path: str) -> None:
    """Re-close the listed dates from all facts, overwriting only their partitions."""
    dates = late.select(F.col("attendance_date").alias("punch_date"))
    facts = imported.facts().join(F.broadcast(dates), "punch_date", "left_semi")
    bounds = late.agg(F.min("attendance_date").alias("lo"), F.max("attendance_date").alias("hi")).first()
    if bounds["lo"] is None:
        return
    daily = attendance.close_days(facts, users, bounds["lo"], bounds["hi"]).join(
        F.broadcast(late.select("attendance_date")), "attendance_date", "left_semi"
    )
    attendance.write_daily(daily, daily_path)


def late_arriving_punches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged punches loaded two or more days after their punch date, per punch date."""
    return attendance.late_staged_punches(table(spark, base_dir, "punch_raw"))


def close_night(
    spark: SparkSession, staged: DataFrame, users: DataFrame, ws: Workspace, night: dt.date, executed_by: str = "nightly"
) -> None:
    """One night of the routine: import the uploads first loaded before D+2 00:00, then close D.

    Appends facts and run log rows below ``ws`` and overwrites the one date
    partition of the daily table. An upload is handled on one night only,
    whatever its outcome; one whose attempt a stop left RUNNING is taken up
    again. Running it for each night in order gives the table of
    ``nightly_import_and_close``.
    """
    moment = dt.datetime.combine(night + dt.timedelta(days=2), dt.time())
    log_path, facts_path = ws.table("import_log"), ws.table("fact_punch")
    log = ingest.collapse_run_log(read_or_empty(spark, log_path, RUN_LOG_EVENTS))
    handled = log.filter(
        (F.col("operation") == ingest.IMPORT_OPERATION) & (F.col("executed_by") == executed_by) & F.col("finished_at").isNotNull()
    )
    ready = checkpointed(
        ingest.batch_summary(staged)
        .filter(F.col("first_loaded_at") < F.lit(moment).cast("timestamp_ntz"))
        .join(handled.select("batch_id"), "batch_id", "left_anti")
    )
    if not ready.isEmpty():
        ingest.run_import(spark, ingest.with_upload(staged, ready, []), users, facts_path, log_path, moment, executed_by)
    daily = attendance.close_days(read_or_empty(spark, facts_path, FACT_PUNCH), users, night, night)
    attendance.write_daily(daily, ws.table("fact_daily_attendance"))


def campus_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every visit to the campus, from an IN to the OUT that follows it."""
    return visits.visits(import_all(spark, base_dir).facts())


def peak_campus_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date, the most visits under way at one moment and when that was first reached."""
    return visits.peak_occupancy(campus_visits(spark, base_dir))


def longest_absence_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active user, the longest run of working days absent in the academic year, and the one open at its end."""
    _, path = closed_days(spark, base_dir)
    calendar = business_day_calendar(date_dimension(spark, SPAN_START, SPAN_END), table(spark, base_dir, "holiday"))
    working = calendar.filter("is_working").select(F.col("full_date").alias("attendance_date"))
    return visits.absence_streaks(attendance.read_daily(spark, path), table(spark, base_dir, "dim_user"), working)
