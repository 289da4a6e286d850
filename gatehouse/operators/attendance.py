"""The daily attendance close: per user and day, first IN, last OUT, minutes and status.

A day runs midnight to midnight (half-open); night shifts split at midnight.
Active users without a punch that day get an ``absent`` row. Weekends and
holidays are not skipped, and inactive users who punched keep their row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.joins import FEW_ROWS, hot_keys, lookup_join
from gatehouse.schemas import DAILY_ATTENDANCE

# Thresholds of the status rules.
MIN_PRESENT_MINUTES = 240
LATE_AFTER = "10:30:00"

DAILY_COLUMNS = ["user_id", "attendance_date", "first_in", "last_out", "duration_minutes", "status"]


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _minute_index(ts: Column) -> Column:
    # Minutes since 1970-01-01 00:00 on the wall clock, independent of the session zone.
    days = F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1)))
    return days.cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def minutes_between(first: Column, last: Column) -> Column:
    """Minutes from ``first`` to ``last`` counted as minute boundaries.

    Both are truncated to the minute, then subtracted: 09:00:59 to 13:00:00 is
    240, and the result is negative when ``last`` precedes ``first``.
    """
    return (_minute_index(last) - _minute_index(first)).cast("int")


def _late_seconds(late_after: str) -> int:
    h, m, s = (int(x) for x in late_after.split(":"))
    return h * 3600 + m * 60 + s


def classify_days(days: DataFrame, min_minutes: int = MIN_PRESENT_MINUTES, late_after: str = LATE_AFTER) -> DataFrame:
    """Add ``duration_minutes`` and ``status``; first matching rule wins.

    No IN is ``absent``; fewer than ``min_minutes`` from first IN to last OUT
    (0 without an OUT) is ``half-day``; an IN after ``late_after`` is
    ``late``; else ``present``. Duration is NULL when either end is missing.
    """
    fi, lo = F.col("first_in"), F.col("last_out")
    duration = F.when(fi.isNotNull() & lo.isNotNull(), minutes_between(fi, lo))
    status = (
        F.when(fi.isNull(), F.lit("absent"))
        .when(F.coalesce(duration, F.lit(0)) < min_minutes, F.lit("half-day"))
        .when(_seconds_of_day(fi) > _late_seconds(late_after), F.lit("late"))
        .otherwise(F.lit("present"))
    )
    return days.withColumn("duration_minutes", duration).withColumn("status", status)


def _day_bounds(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    f = facts
    if "punch_date" in facts.columns:
        # Prunes date partitions of a written fact table.
        f = f.filter(F.col("punch_date").between(F.lit(start), F.lit(end)))
    return f.filter((F.col("punch_at") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("punch_at") < F.lit(hi).cast("timestamp_ntz")))


def daily_rollup(facts: DataFrame, start, end) -> DataFrame:
    """Per user and day with a punch: earliest IN and latest OUT."""
    start, end = _date(start), _date(end)
    f = _day_bounds(facts, start, end)
    return f.groupBy("user_id", F.to_date("punch_at").alias("attendance_date")).agg(
        F.min(F.when(F.col("direction") == "IN", F.col("punch_at"))).alias("first_in"),
        F.max(F.when(F.col("direction") == "OUT", F.col("punch_at"))).alias("last_out"),
    )


def close_days(facts: DataFrame, users: DataFrame, start, end, fill_absent: bool = True) -> DataFrame:
    """Daily rows for every date from ``start`` to ``end``.

    Punch rows and one marker row per active user and day are unioned and
    grouped once on (user, day): the map side pre-aggregates the punches, so
    a user holding a large share of all punches costs one row per day and
    task, and the absence fill needs no join. The markers are generated per
    user row, never as a cross product.
    """
    start, end = _date(start), _date(end)
    f = _day_bounds(facts, start, end).select(
        "user_id",
        F.to_date("punch_at").alias("attendance_date"),
        F.when(F.col("direction") == "IN", F.col("punch_at")).alias("_in"),
        F.when(F.col("direction") == "OUT", F.col("punch_at")).alias("_out"),
    )
    parts = f
    if fill_absent:
        markers = users.filter(F.col("is_active")).select(
            "user_id",
            F.explode(F.sequence(F.lit(start), F.lit(end))).alias("attendance_date"),
            F.lit(None).cast("timestamp_ntz").alias("_in"),
            F.lit(None).cast("timestamp_ntz").alias("_out"),
        )
        parts = f.unionByName(markers)
    days = parts.groupBy("user_id", "attendance_date").agg(
        F.min("_in").alias("first_in"), F.max("_out").alias("last_out")
    )
    return classify_days(days).select(*DAILY_COLUMNS)


def write_daily(daily: DataFrame, path: str) -> None:
    """Replace the written dates of the daily table, leaving other dates alone.

    Dynamic partition overwrite rewrites exactly the dates present in
    ``daily``, so closing a range twice gives the same table.
    """
    (
        daily.select(*[f.name for f in DAILY_ATTENDANCE.fields])
        .hint("rebalance", "attendance_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("attendance_date")
        .parquet(path)
    )


def read_daily(spark, path: str) -> DataFrame:
    return spark.read.schema(DAILY_ATTENDANCE).parquet(path).select(*DAILY_COLUMNS)


def handled_night(first_loaded_at: Column, first_night: dt.date) -> Column:
    """The night on which a nightly run first sees an upload.

    The run for day D starts at D+2 00:00 and takes uploads first loaded
    before then, so an upload first loaded at time t is taken on night
    ``date(t) - 1``, or on the first night if that is earlier.
    """
    return F.greatest(F.date_sub(F.to_date(first_loaded_at), 1), F.lit(first_night))


def _with_upload(facts: DataFrame, batches: DataFrame, cols: list[str]) -> DataFrame:
    if batches.count() <= FEW_ROWS:
        return facts.join(F.broadcast(batches.select("batch_id", *cols)), "batch_id").select(*facts.columns, *cols)
    n = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    per_upload = facts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_n"))
    hot = hot_keys(per_upload, "batch_id", "_n", n)
    return lookup_join(facts, "batch_id", batches.select("batch_id", *cols), hot, "inner", n)


def visible_nightly(facts: DataFrame, batches: DataFrame, first_night: dt.date) -> DataFrame:
    """Facts a nightly close of their punch date saw: those imported by that night."""
    b = batches.select("batch_id", handled_night(F.col("first_loaded_at"), first_night).alias("_night"))
    return _with_upload(facts, b, ["_night"]).filter(F.col("_night") <= F.col("punch_date")).drop("_night")


def late_facts(facts: DataFrame, batches: DataFrame) -> DataFrame:
    """Per punch date, facts whose upload first loaded on or after punch date + 2 at 00:00."""
    j = _with_upload(facts, batches, ["first_loaded_at"])
    late = F.col("first_loaded_at") >= F.date_add(F.col("punch_date"), 2).cast("timestamp_ntz")
    return (
        j.filter(late)
        .groupBy(F.col("punch_date").alias("attendance_date"))
        .agg(F.count(F.lit(1)).alias("late_facts"))
    )


def late_staged_punches(staged: DataFrame) -> DataFrame:
    """Per punch date, staged rows loaded on or after punch date + 2 at 00:00, as staged."""
    pd_ = F.to_date("punch_at")
    late = staged.filter(F.col("loaded_at") >= F.date_add(pd_, 2).cast("timestamp_ntz"))
    per_ref = late.groupBy(pd_.alias("punch_date"), "user_external_ref").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.datediff(F.to_date("loaded_at"), F.to_date("punch_at"))).alias("_lag"),
    )
    return per_ref.groupBy("punch_date").agg(
        F.sum("_rows").cast("long").alias("late_rows"),
        F.count(F.lit(1)).cast("long").alias("late_users"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )
