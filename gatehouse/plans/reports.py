"""Attendance reports over the closed daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.dates import date_dimension, month_calendar
from gatehouse.operators import kpi
from gatehouse.operators.attendance import read_daily
from gatehouse.plans.attendance import closed_days
from gatehouse.plans.common import CALENDAR_END, CALENDAR_START, SPAN_END, SPAN_START, table


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    _, path = closed_days(spark, base_dir)
    return read_daily(spark, path)


def absenteeism_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline absenteeism over the academic year."""
    cal = date_dimension(spark, SPAN_START, SPAN_END)
    return kpi.absenteeism(
        _daily(spark, base_dir), table(spark, base_dir, "dim_user"), cal, table(spark, base_dir, "holiday"),
        SPAN_START, SPAN_END,
    )


def monthly_absenteeism_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline absenteeism row for each month of the academic year, in one job."""
    users = table(spark, base_dir, "dim_user")
    active = users.filter(F.col("is_active")).count()
    cal = date_dimension(spark, SPAN_START, SPAN_END)
    months = month_calendar(spark, SPAN_START, SPAN_END)
    return kpi.monthly_absenteeism(_daily(spark, base_dir), active, months, cal, table(spark, base_dir, "holiday"))


def absenteeism_by_program(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absenteeism per program for active users, highest first."""
    return kpi.absenteeism_by_program(
        _daily(spark, base_dir), table(spark, base_dir, "dim_user"), table(spark, base_dir, "dim_program"),
        SPAN_START, SPAN_END,
    )


def attendance_daily_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily attendance with user, program and calendar attributes."""
    cal = date_dimension(spark, CALENDAR_START, CALENDAR_END)
    return kpi.attendance_daily_view(
        _daily(spark, base_dir), table(spark, base_dir, "dim_user"), table(spark, base_dir, "dim_program"), cal
    )


def duration_quantiles_by_program(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily minutes on campus per program.

    ``percentile_approx`` keeps a mergeable summary per program, so the
    estimate needs one pass and partial aggregation; with accuracy 10,000
    the rank error stays under 0.01% of the rows.
    """
    daily = _daily(spark, base_dir).filter(F.col("duration_minutes").isNotNull())
    users = table(spark, base_dir, "dim_user").select("user_id", "program_id")
    programs = table(spark, base_dir, "dim_program").select("program_id", "program_code")
    j = daily.join(users, "user_id").join(programs, "program_id", "left")
    q = F.percentile_approx("duration_minutes", [0.5, 0.9], 10000)
    agg = j.groupBy("program_code").agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
    return agg.select(
        "program_code", "days", F.col("_q")[0].cast("int").alias("median_minutes"),
        F.col("_q")[1].cast("int").alias("p90_minutes"),
    )


def daily_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of the academic year: closed rows by status, for an attendance dashboard."""
    return kpi.daily_status_counts(_daily(spark, base_dir))
