"""Type 2 student history: snapshot calls applied in order, with late arrivals.

Each snapshot call holds snapshots of students. Applied in call order, a call
(1) adds version 1 for a student with no rows, (2) closes the current row
and adds the next version when the snapshot's hash differs and it is dated no
earlier than the current row, and (3) inserts a non-current row for a
snapshot dated before a later version, when no row starts on that date. A
call fails, changing nothing, when a date is impossible or when one student
has two new or two changed snapshots in it.

Two timelines are kept: ``literal`` reproduces the three steps exactly
(late rows overlap their predecessor and share version numbers), and
``contiguous`` trims the predecessor of each late row and numbers new rows
after the student's previous maximum.

The steps are a fold over calls, but only within one student, so all students
are folded in parallel (see ``timeline``). Failed calls couple students; they
are found by a short fixed point whose rounds are Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from gatehouse.functions.hashing import row_hash
from gatehouse.operators.keys import assign_keys
from gatehouse.operators.timeline import CONTIGUOUS, LITERAL, call_steps, fold_calls
from gatehouse.schemas import STUDENT_HISTORY
from gatehouse.workspace import checkpointed

SNAPSHOT_ELEMENT = StructType(
    [
        StructField("external_ref", StringType()),
        StructField("full_name", StringType()),
        StructField("program_code", StringType()),
        StructField("section", StringType()),
        StructField("effective_from", StringType()),
    ]
)
SNAPSHOT_ARRAY = ArrayType(SNAPSHOT_ELEMENT)
# Dates in a snapshot must be real calendar dates written YYYY-MM-DD.
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TRACKED = ["full_name", "program_code", "section"]
HISTORY_COLUMNS = [f.name for f in STUDENT_HISTORY.fields]


def _good_date(c):
    return c.isNotNull() & c.rlike(DATE_FORM) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def parse_calls(feed: DataFrame, json_col: str = "payload") -> DataFrame:
    """Per call: ``feed_id``, the parsed ``snaps`` array, ``snapshots`` and a ``reason`` if unusable.

    ``bad_date`` marks a call with an element whose ``effective_from`` is not
    a real date; ``bad_payload`` one whose text is not a JSON array.
    """
    arr = F.from_json(F.col(json_col), SNAPSHOT_ARRAY)
    calls = feed.select("feed_id", "received_at", json_col, arr.alias("snaps"))
    bad_date = F.exists(F.col("snaps"), lambda x: ~_good_date(x["effective_from"]))
    reason = F.when(F.col("snaps").isNull(), F.lit("bad_payload")).when(bad_date, F.lit("bad_date"))
    return calls.withColumn("snapshots", F.coalesce(F.size("snaps"), F.lit(0)).cast("int")).withColumn("reason", reason)


def snapshot_rows(calls: DataFrame) -> DataFrame:
    """One typed row per snapshot of the usable calls, numbered from 1 within its call."""
    ok = calls.filter(F.col("reason").isNull())
    rows = ok.select("feed_id", F.posexplode("snaps").alias("_pos", "s"))
    return rows.select(
        "feed_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("s.external_ref").alias("external_ref"),
        F.col("s.full_name").alias("full_name"),
        F.col("s.program_code").alias("program_code"),
        F.col("s.section").alias("section"),
        F.to_date(F.col("s.effective_from"), "yyyy-MM-dd").alias("effective_from"),
    )


def student_hash(df: DataFrame) -> DataFrame:
    """Add ``row_hash`` over ``full_name|program_code|section``, NULL section as empty."""
    return df.withColumn(
        "row_hash", row_hash(F.col("full_name"), F.col("program_code"), F.coalesce(F.col("section"), F.lit("")))
    )


def resolve_failed_calls(spark: SparkSession, snaps: DataFrame, state: DataFrame, mode: str):
    """Calls that fail because one student has two new or two changed snapshots in them.

    Whether a call fails depends on the history left by the calls before it,
    and a failed call changes nothing for any of its students. Starting from
    no failures, each round skips the calls that failed in the round before and
    judges all calls again. A call's verdict rests on earlier calls only, so
    there is one set of failures that reproduces itself, and the rounds reach it:
    their number is the length of the longest chain of calls that change each
    other's verdict, whatever the number of failures. Only students of calls
    whose verdict ever changed are folded again.

    Returns the failed calls and the history rows with every other call applied.
    """
    refs = snaps.select("feed_id", F.col("external_ref").alias("_ref")).distinct()
    same = F.col("external_ref").eqNullSafe(F.col("_ref"))
    steps = call_steps(mode)
    failures = lambda folded: folded.select(F.explode("failed").alias("feed_id"))
    out = first = checkpointed(fold_calls(snaps, state, steps))
    failed = changed = checkpointed(failures(first).distinct())
    students = spark.createDataFrame([], refs.select("_ref").schema)
    while not changed.isEmpty():
        students = checkpointed(students.union(refs.join(changed, "feed_id").select("_ref")).distinct())
        marked = snaps.join(students, same, "left_semi").join(failed.withColumn("skipped", F.lit(True)), "feed_id", "left")
        again = checkpointed(fold_calls(marked, state.join(students, same, "left_semi"), steps))
        out = first.join(students, same, "left_anti").unionByName(again)
        now = checkpointed(failures(out).distinct())
        changed = checkpointed(now.exceptAll(failed).union(failed.exceptAll(now)))
        failed = now
    return failed, out.select("external_ref", F.inline("rows"))


def merge_history(
    spark: SparkSession, calls: DataFrame, state: DataFrame, mode: str = CONTIGUOUS, keys: DataFrame | None = None
):
    """Apply parsed calls, in ``feed_id`` order, to a history ``state``.

    Returns ``(history, outcomes)``: the new history with every row (new rows
    get a ``student_sk`` above the maximum in ``keys``, the state unless told
    otherwise) and one row per call with ``outcome`` applied or failed and the
    ``reason``.
    """
    snaps = checkpointed(student_hash(snapshot_rows(calls)))
    failed, out = resolve_failed_calls(spark, snaps, state, mode)
    kept = out.filter(F.col("student_sk").isNotNull())
    fresh = assign_keys(out.filter(F.col("student_sk").isNull()), state if keys is None else keys, "student_sk", ["external_ref", "feed_id", "position"])
    history = kept.select(*HISTORY_COLUMNS).unionByName(fresh.select(*HISTORY_COLUMNS))
    reasons = calls.select("feed_id", "snapshots", "reason").join(
        failed.withColumn("_dup", F.lit("duplicate_key")), "feed_id", "left"
    )
    reason = F.coalesce(F.col("reason"), F.col("_dup"))
    outcomes = reasons.select(
        "feed_id", "snapshots", F.when(reason.isNull(), F.lit("applied")).otherwise(F.lit("failed")).alias("outcome"),
        reason.alias("reason"),
    )
    return history, outcomes


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STUDENT_HISTORY)


def current_rows(history: DataFrame) -> DataFrame:
    """The current version of every student."""
    return history.filter(F.col("is_current"))


def version_on(history: DataFrame, day) -> DataFrame:
    """The version in force on ``day`` per student; empty intervals never match."""
    d = F.lit(day)
    return history.filter((F.col("effective_from") <= d) & (d <= F.col("effective_to")))


def as_of_join(facts: DataFrame, history: DataFrame, key: str, date_col: str, cols: list[str], how: str = "left") -> DataFrame:
    """Attach to each fact the columns of the version in force on its date.

    An equi-join on the student key with the interval as a residual
    condition; a student's versions are few, so each key meets a short list.
    """
    h = history.select(F.col("external_ref").alias("_ref"), F.col("effective_from").alias("_from"),
                       F.col("effective_to").alias("_to"), *cols)
    cond = (facts[key] == h["_ref"]) & (h["_from"] <= facts[date_col]) & (facts[date_col] <= h["_to"])
    return facts.join(h, cond, how).drop("_ref", "_from", "_to")


def timeline_breaches(history: DataFrame) -> DataFrame:
    """Counts of timeline rule breaches; all five rules always present.

    ``multiple_current`` and ``overlap``, ``repeated_version`` and ``gap`` count
    students; ``empty_interval`` counts rows. Overlap and gap compare each
    non-empty row with the one starting next, which finds every student with
    an overlapping pair without comparing all pairs.
    """
    from pyspark.sql import Window

    cur = history.groupBy("external_ref").agg(F.count_if(F.col("is_current")).alias("_n"))
    multiple = cur.agg(F.count_if(F.col("_n") > 1).alias("v")).select(F.lit("multiple_current").alias("rule"), "v")
    empty = history.agg(F.count_if(F.col("effective_to") < F.col("effective_from")).alias("v")).select(
        F.lit("empty_interval").alias("rule"), "v"
    )
    ver = history.groupBy("external_ref", "version_no").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    repeated = ver.agg(F.countDistinct("external_ref").alias("v")).select(F.lit("repeated_version").alias("rule"), "v")
    ne = history.filter(F.col("effective_to") >= F.col("effective_from"))
    w = Window.partitionBy("external_ref").orderBy("effective_from", "effective_to")
    run_end = F.max("effective_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    seq = ne.withColumn("_prev_end", run_end).withColumn("_prev_to", F.lag("effective_to").over(w))
    per_key = seq.groupBy("external_ref").agg(
        F.count_if(F.col("effective_from") <= F.col("_prev_end")).alias("_ov"),
        F.count_if(F.col("effective_from") > F.date_add(F.col("_prev_to"), 1)).alias("_gap"),
    )
    overlap = per_key.agg(F.count_if(F.col("_ov") > 0).alias("v")).select(F.lit("overlap").alias("rule"), "v")
    gap = per_key.agg(F.count_if(F.col("_gap") > 0).alias("v")).select(F.lit("gap").alias("rule"), "v")
    out = multiple.unionByName(empty).unionByName(overlap).unionByName(repeated).unionByName(gap)
    return out.select("rule", F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))
