"""Time on campus from gate punches: visits, how many are under way, and runs of absence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.operators.attendance import minutes_between
from gatehouse.operators.joins import hot_keys
from gatehouse.workspace import checkpointed


def visits(facts: DataFrame) -> DataFrame:
    """Punches paired into visits: an IN whose next punch of the same user is an OUT.

    A user's punches are ordered by time, at the same second IN before OUT and
    then by device. Any other punch belongs to no visit. Midnight doesn't end
    a visit. A card that punches for more than an average partition's share of
    all punches is cut into days for the pairing; only each day's last punch
    looks for its partner on the days after.
    """
    order = ["punch_at", "direction", "device_id"]
    punch = F.struct(*order)
    partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    per_user = facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    busy = checkpointed(hot_keys(per_user, "user_id", "_n", partitions))
    next_of_user = F.lead(punch).over(Window.partitionBy("user_id").orderBy(*order))
    if busy.isEmpty():
        whole = facts.select("user_id", *order, next_of_user.alias("next"))
    else:
        others = facts.join(F.broadcast(busy), "user_id", "left_anti").select("user_id", *order, next_of_user.alias("next"))
        whole = others.union(_paired_by_day(facts.join(F.broadcast(busy), "user_id"), order))
    return whole.filter((F.col("direction") == "IN") & (F.col("next.direction") == "OUT")).select(
        "user_id", F.col("punch_at").alias("in_at"), F.col("next.punch_at").alias("out_at"), F.col("device_id").alias("in_device"),
        F.col("next.device_id").alias("out_device"),
        minutes_between(F.col("punch_at"), F.col("next.punch_at")).cast("int").alias("duration_minutes"),
    )


def _paired_by_day(facts: DataFrame, order: list[str]) -> DataFrame:
    """Each punch with the user's ``next`` one, where no task gets more than one day of a user."""
    punch, day = F.struct(*order), Window.partitionBy("user_id", "punch_date").orderBy(*order)
    paired = facts.select(
        "user_id", "punch_date", *order, F.lead(punch).over(day).alias("next"), F.first(punch).over(day).alias("_first")
    )
    # One row for each user and day: the first punch of the user's next day closes what this one leaves open.
    ends = paired.filter(F.col("next").isNull())
    after = F.lead("_first").over(Window.partitionBy("user_id").orderBy("punch_date"))
    whole = paired.filter(F.col("next").isNotNull()).union(ends.withColumn("next", after))
    return whole.select("user_id", *order, "next")


def peak_occupancy(visits: DataFrame) -> DataFrame:
    """Per date, the most visits under way at one moment, and the first moment with that many.

    Arrivals and departures are counted per second, then added up within each
    date on top of those who stayed from the dates before: one row per date is
    all that is added up in order. A visit of no duration is never under way.
    """
    long = visits.filter("out_at > in_at")
    both = F.array(F.struct(F.col("in_at").alias("at"), F.lit(1).alias("n")), F.struct(F.col("out_at").alias("at"), F.lit(-1).alias("n")))
    # At most a row per second, kept because it is used several times: the visits behind it are made only once.
    moves = checkpointed(long.select(F.inline(both)).groupBy("at").agg(F.sum("n").alias("n")))
    moves = moves.withColumn("visit_date", F.to_date("at"))
    changes = moves.groupBy("visit_date").agg(F.sum("n").alias("change"))
    dates = changes.agg(F.min("visit_date").alias("a"), F.max("visit_date").alias("b")).dropna()
    dates = dates.select(F.explode(F.sequence("a", "b")).alias("visit_date"))
    so_far = Window.orderBy("visit_date").rowsBetween(Window.unboundedPreceding, -1)
    stayed = dates.join(changes, "visit_date", "left").select("visit_date", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("stayed"))
    within = Window.partitionBy("visit_date").orderBy("at")
    midnight = F.col("visit_date").cast("timestamp_ntz")
    levels = moves.join(stayed, "visit_date").select("visit_date", "at", (F.col("stayed") + F.sum("n").over(within)).alias("level"))
    # At midnight those who stayed are present, unless somebody comes or goes in that very second.
    moved = moves.filter(F.col("at") == F.col("visit_date").cast("timestamp_ntz")).select("visit_date")
    starts = stayed.join(moved, "visit_date", "left_anti").select("visit_date", midnight.alias("at"), F.col("stayed").alias("level"))
    best = F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("best")
    peaks = levels.union(starts).groupBy("visit_date").agg(best).filter("best.below < 0")
    return peaks.select("visit_date", (-F.col("best.below")).cast("long").alias("peak_visits"), F.col("best.at").alias("peak_at"))


def absence_streaks(daily: DataFrame, users: DataFrame, working_days: DataFrame) -> DataFrame:
    """Per active user with an absence, the longest run of working days absent and the one still open at the end.

    ``working_days`` has a column ``attendance_date``. Only days from a user's
    ``joined_on`` on count; days between working days neither break a run nor
    lengthen it. The earliest of several longest runs is shown.
    """
    # A few hundred dates at most per year.
    number = F.row_number().over(Window.orderBy("attendance_date"))
    days = working_days.select("attendance_date").distinct().withColumn("day_no", number)
    last = days.agg(F.max("day_no").alias("last_no"))
    absent = daily.filter("status = 'absent'").join(users.filter("is_active").select("user_id", "joined_on"), "user_id")
    absent = absent.filter(F.col("attendance_date") >= F.col("joined_on")).join(F.broadcast(days), "attendance_date")
    # Within a run, the day's number and its place among the user's absences rise together.
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("day_no"))
    runs = absent.withColumn("run", F.col("day_no") - place).groupBy("user_id", "run").agg(
        F.count(F.lit(1)).cast("int").alias("streak_days"), F.min("attendance_date").alias("first_day"),
        F.max("attendance_date").alias("last_day"), F.max("day_no").alias("end_no"),
    ).crossJoin(F.broadcast(last))
    longest = F.max_by(F.struct("streak_days", "first_day", "last_day"), F.struct("streak_days", -F.col("run"))).alias("longest")
    still_open = F.max(F.when(F.col("end_no") == F.col("last_no"), F.col("streak_days")).otherwise(0)).alias("current_streak_days")
    return runs.groupBy("user_id").agg(longest, still_open).select("user_id", "longest.*", "current_streak_days")
