"""Calendar functions: the date dimension, ranges, business days and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Open end of a Type 2 interval.
OPEN_END = dt.date(9999, 12, 31)


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def date_dimension(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar parts.

    Sunday is day 1 of the week; weeks start on Sunday and week 1 holds
    1 January. ``is_business_day`` is Monday to Friday; holidays live in their
    own table. The size is fixed by the two bounds.
    """
    start, end = _date(start), _date(end)
    n = (end - start).days
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, max(n, -1) + 1, numPartitions=1).select(d.alias("full_date"))
    fd = F.col("full_date")
    dow = F.dayofweek(fd)
    return base.select(
        (F.year(fd) * 10000 + F.month(fd) * 100 + F.dayofmonth(fd)).cast("int").alias("date_id"),
        fd,
        F.dayofmonth(fd).cast("smallint").alias("day_of_month"),
        dow.cast("smallint").alias("day_of_week"),
        F.date_format(fd, "EEEE").alias("day_name"),
        ((F.dayofyear(fd) + F.dayofweek(F.trunc(fd, "year")) - 2) / 7 + 1).cast("int").cast("smallint").alias("week_of_year"),
        F.month(fd).cast("smallint").alias("month_of_year"),
        F.date_format(fd, "MMMM").alias("month_name"),
        F.quarter(fd).cast("smallint").alias("quarter_of_year"),
        F.year(fd).cast("smallint").alias("year"),
        dow.isin(1, 7).alias("is_weekend"),
        (~dow.isin(1, 7)).alias("is_business_day"),
    )


def month_calendar(spark: SparkSession, first_month, last_month) -> DataFrame:
    """One row per calendar month: ``month_start`` and ``month_end``."""
    first, last = _date(first_month).replace(day=1), _date(last_month).replace(day=1)
    n = (last.year - first.year) * 12 + last.month - first.month
    start = F.add_months(F.lit(first), F.col("id").cast("int"))
    return spark.range(0, n + 1, numPartitions=1).select(
        start.alias("month_start"), F.last_day(start).alias("month_end")
    )


def expand_date_range(df: DataFrame, from_col: str, to_col: str, out: str = "full_date") -> DataFrame:
    """One row per day from ``from_col`` to ``to_col`` inclusive, with no cap.

    The start day is always emitted, also when the end is earlier or NULL.
    """
    a, b = F.col(from_col), F.col(to_col)
    return df.withColumn(out, F.explode(F.sequence(a, F.greatest(a, b))))


def business_day_calendar(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar days with ``is_working`` (business day, not a holiday) and a running count.

    Every holiday counts, public or not. ``working_before`` is the number of
    working days strictly before the day. The calendar is bounded by its date
    range, so the running count is a small window.
    """
    hol = holidays.select(F.col("holiday_date").alias("full_date"), F.lit(True).alias("_holiday")).distinct()
    cal = calendar.select("full_date", "is_business_day").join(F.broadcast(hol), "full_date", "left")
    working = (F.col("is_business_day") & F.col("_holiday").isNull()).alias("is_working")
    w = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, -1)
    return cal.select("full_date", working).withColumn(
        "working_before", F.coalesce(F.sum(F.col("is_working").cast("int")).over(w), F.lit(0))
    )


def with_business_days(
    df: DataFrame,
    from_col: str,
    to_col: str,
    working_calendar: DataFrame,
    cal_start,
    cal_end,
    out: str = "business_days",
) -> DataFrame:
    """Add the inclusive count of working days between two date columns.

    Days outside the calendar do not count. NULL or reversed bounds give 0.
    Two broadcast equi-joins against the running count replace a per-row
    range scan of the calendar.
    """
    cal_start, cal_end = _date(cal_start), _date(cal_end)
    a = F.greatest(F.col(from_col), F.lit(cal_start))
    b = F.least(F.col(to_col), F.lit(cal_end))
    valid = F.col(from_col).isNotNull() & F.col(to_col).isNotNull() & (F.col(to_col) >= F.col(from_col))
    staged = df.withColumn("_a", F.when(valid, a)).withColumn("_b", F.when(valid, b))
    lo = F.broadcast(working_calendar.select(F.col("full_date").alias("_a"), F.col("working_before").alias("_before_a")))
    hi = F.broadcast(
        working_calendar.select(
            F.col("full_date").alias("_b"),
            (F.col("working_before") + F.col("is_working").cast("int")).alias("_through_b"),
        )
    )
    joined = staged.join(lo, "_a", "left").join(hi, "_b", "left")
    count = F.when(F.col("_a") <= F.col("_b"), F.col("_through_b") - F.col("_before_a"))
    return joined.withColumn(out, F.coalesce(count, F.lit(0)).cast("int")).drop(
        "_a", "_b", "_before_a", "_through_b"
    )


def age_in_years(birth: Column, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of``; NULL if either is NULL.

    The anniversary is ``add_months(birth, 12 * n)``, which puts a 29 February
    anniversary on 28 February in common years.
    """
    n = F.year(as_of) - F.year(birth)
    anniversary = F.add_months(birth, (n * 12).cast("int"))
    return F.when(anniversary > as_of, n - 1).otherwise(n).cast("int")
