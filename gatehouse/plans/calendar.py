"""Calendar jobs: business days, payment terms, tenure and split lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions import dates, text
from gatehouse.plans.common import AS_OF, CALENDAR_END, CALENDAR_START, SPAN_END, SPAN_START, table


def business_days_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Working days per month of the academic year, net of weekends and holidays."""
    cal = dates.date_dimension(spark, SPAN_START, SPAN_END)
    hol = table(spark, base_dir, "holiday").select(F.col("holiday_date").alias("full_date")).distinct()
    flagged = cal.join(F.broadcast(hol.withColumn("_h", F.lit(True))), "full_date", "left")
    month = F.trunc("full_date", "month").alias("month_start")
    agg = flagged.groupBy(month).agg(
        F.count(F.lit(1)).cast("int").alias("calendar_days"),
        F.count_if(F.col("is_business_day") & F.col("_h").isNull()).cast("int").alias("business_days"),
        F.count_if(F.col("is_business_day") & F.col("_h").isNotNull()).cast("int").alias("holidays_on_weekdays"),
    )
    return agg.orderBy("month_start")


def invoice_business_days_to_due(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business days from invoice date to due date within the calendar."""
    cal = dates.business_day_calendar(
        dates.date_dimension(spark, CALENDAR_START, CALENDAR_END), table(spark, base_dir, "holiday")
    )
    inv = table(spark, base_dir, "fact_invoice").select("invoice_id", "invoice_date", "due_date")
    out = dates.with_business_days(inv, "invoice_date", "due_date", cal, CALENDAR_START, CALENDAR_END)
    return out.select("invoice_id", "business_days")


def expand_invoice_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per invoice and day of its payment term."""
    inv = table(spark, base_dir, "fact_invoice").select("invoice_id", "invoice_date", "due_date")
    return dates.expand_date_range(inv, "invoice_date", "due_date").select("invoice_id", "full_date")


def user_tenure_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole years each user has been on the rolls at the reporting date."""
    users = table(spark, base_dir, "dim_user")
    return users.select("user_id", dates.age_in_years(F.col("joined_on"), F.lit(AS_OF)).alias("tenure_years"))


def split_import_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per file name in each import attempt's comma-separated source list."""
    log = table(spark, base_dir, "import_log")
    return text.split_to_rows(log, "source", ",", keep=["log_id"])


