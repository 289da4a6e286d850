"""Idempotent import of staged gate punches into the punch fact table.

Uploads (``batch_id``) are handled in load order, each at most once: an upload
already COMPLETED for the operation is skipped; otherwise its rows are resolved
to users, their direction normalised, and every event not yet in the fact table
is inserted. An upload holding one new event twice fails as a whole. Rows of
unknown cards or directions go to a table of their own, with the reason.

The rule reads as sequential, but only uploads that repeat an event
depend on their predecessors. Everything else is decided key by key in one
shuffle; the repeated keys, a small set, go through a monotone fixed point
that yields exactly the sequential outcome.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.hashing import row_hash, timestamp_text
from gatehouse.operators.joins import FEW_ROWS, hot_keys, lookup_join, sent_if_few
from gatehouse.operators.rejects import append_rejects
from gatehouse.schemas import FACT_PUNCH, REJECTED_PUNCH, RUN_LOG_EVENTS
from gatehouse.workspace import checkpointed, read_or_empty

IMPORT_OPERATION = "IMPORT_ATTENDANCE"
# Directions accepted after trimming spaces and upper-casing.
VALID_DIRECTIONS = ["IN", "OUT"]
EVENT_KEY = ["user_id", "punch_at", "device_id", "direction"]
# Staged rows of one date that are moved together: as many as fit a task, but no fewer than are worth a file.
DATE_ROWS = (10_000, 500_000)
# Longest error message the run log keeps.
ERROR_LIMIT = 2000

FAILURES = "batch_id string, error_message string"
RUNNING, COMPLETED, SKIPPED, FAILED = "RUNNING", "COMPLETED", "SKIPPED_IDEMPOTENT", "FAILED"


def normalised_direction(col: Column) -> Column:
    """Direction with leading and trailing spaces removed, upper-cased."""
    return F.upper(F.trim(col))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _looked_up(df: DataFrame, key: str, lookup: DataFrame, counts: DataFrame, count_col: str, how: str) -> DataFrame:
    """``lookup`` joined onto ``df``: where the rows are if it is small, else by a shuffle that spreads frequent keys.

    ``counts`` has the rows of each key in ``df``; it is only computed for the shuffle.
    """
    if lookup.count() <= FEW_ROWS:
        joined = df.join(F.broadcast(lookup), key, how)
        return joined.select(*df.columns, *[c for c in lookup.columns if c != key])
    n = _partitions(df)
    return lookup_join(df, key, lookup, hot_keys(counts, key, count_col, n), how, n)


def screen_staged(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Staged rows with ``user_id``, ``direction_norm`` and a ``reason`` when rejected.

    Card references must equal a user's ``external_ref`` exactly (case and
    spaces count); a row with both faults is ``unknown_user``. With many
    users, cards used for more than an average partition's share of the rows
    (a shared visitor card, say) are resolved through a broadcast, so no task
    gets all of one card's rows.
    """
    refs = users.select(F.col("external_ref").alias("user_external_ref"), "user_id")
    per_card = staged.groupBy("user_external_ref").agg(F.count(F.lit(1)).alias("_n"))
    d = normalised_direction(F.col("direction"))
    screened = _looked_up(staged, "user_external_ref", refs, per_card, "_n", "left").withColumn("direction_norm", d)
    reason = F.when(F.col("user_id").isNull(), F.lit("unknown_user")).when(
        ~F.col("direction_norm").isin(*VALID_DIRECTIONS), F.lit("bad_direction")
    )
    return screened.withColumn("reason", reason)


def batch_summary(staged: DataFrame) -> DataFrame:
    """One row per upload: its load-order position and first load time."""
    return staged.groupBy("batch_id").agg(
        F.min("stg_id").alias("batch_seq"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.count(F.lit(1)).alias("staged_rows"),
    )


def completed_batches(log: DataFrame, operation: str = IMPORT_OPERATION) -> DataFrame:
    """Uploads with a COMPLETED attempt of exactly ``operation`` (case counts)."""
    return (
        log.filter((F.col("status") == COMPLETED) & (F.col("operation") == operation))
        .select("batch_id")
        .distinct()
    )


def with_batch_actions(
    batches: DataFrame, log: DataFrame, operation: str = IMPORT_OPERATION, reopened: DataFrame | None = None
) -> DataFrame:
    """Mark each upload ``skip`` (already COMPLETED) or ``import``; ``reopened`` uploads got more rows since."""
    done = completed_batches(log, operation).withColumn("_done", F.lit(True))
    if reopened is not None:
        done = done.join(reopened.select("batch_id"), "batch_id", "left_anti")
    return batches.join(done, "batch_id", "left").withColumn(
        "action", F.when(F.col("_done"), F.lit("skip")).otherwise(F.lit("import"))
    ).drop("_done")


def in_call_order(calls: DataFrame) -> DataFrame:
    """Calls for uploads with ``batch_seq``, their place by ``called_at`` and then ``batch_id``.

    Only the calls of one moment are ranked together; the moments are few.
    """
    moments = calls.groupBy("called_at").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("called_at").rowsBetween(Window.unboundedPreceding, -1)
    moments = moments.select("called_at", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("called_at").orderBy("batch_id"))
    return calls.withColumn("_place", place).join(moments, "called_at").select(
        "batch_id", "source", "called_at", (F.col("_before") + F.col("_place")).alias("batch_seq")
    )


def with_upload(staged: DataFrame, batches: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Attach upload attributes to staged rows; no task gets all rows of a large upload."""
    return _looked_up(staged, "batch_id", batches.select("batch_id", *cols), batches.select("batch_id", "staged_rows"), "staged_rows", how)


def rejected_rows(staged: DataFrame, users: DataFrame, batches: DataFrame) -> DataFrame:
    """Staged rows of uploads to import that the import drops, with the reason."""
    todo = batches.filter(F.col("action") == "import")
    rows = with_upload(staged, todo, ["action"]).drop("action")
    return screen_staged(rows, users).filter(F.col("reason").isNotNull()).select("stg_id", "batch_id", "reason")


def punch_hash(user_id: Column, punch_at: Column, device_id: Column, direction: Column) -> Column:
    """Hash of ``user_id|punch_at|device_id|direction`` over UTF-16LE bytes."""
    return row_hash(user_id.cast("string"), timestamp_text(punch_at), device_id, direction)


def _by_date(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """``rows`` shuffled by ``punch_date`` and ``_part``, so that equal events and, but for busy dates, equal dates meet.

    ``dates`` has the number of rows ``_n`` of each date; those with many are cut into parts by event. The two
    columns follow from the event: groupings that name them beside it need no
    further shuffle, and neither does a write by date.
    """
    n, (least, most) = _partitions(rows), DATE_ROWS
    size = max(least, min(most, (dates.agg(F.sum("_n")).first()[0] or 0) // n))
    busy = dates.filter(F.col("_n") > size).select("punch_date", F.ceil(F.col("_n") / size).alias("_parts"))
    part = F.coalesce(F.pmod(F.xxhash64(*EVENT_KEY), F.col("_parts")), F.lit(0)).cast("int").alias("_part")
    dated = rows.withColumn("punch_date", F.to_date("punch_at")).join(F.broadcast(busy), "punch_date", "left")
    return dated.select("punch_date", part, *rows.columns).repartition(n, "punch_date", "_part")


@dataclass
class ImportPlan:
    """What an import run will do, before anything is written."""

    batches: DataFrame  # batch_id, batch_seq, staged_rows, action, and source and called_at of announced uploads
    failed: DataFrame  # batch_id, error_message
    facts: DataFrame  # new facts, FACT_PUNCH columns, together by date
    rejects: DataFrame  # dropped staged rows, REJECTED_PUNCH columns
    cached: DataFrame | None = None  # intermediate kept on disk until the facts are written


def _duplicate_message(key: Column, times: Column) -> Column:
    text = F.concat(
        F.lit("duplicate new event (user_id, punch_at, device_id, direction) = ("),
        F.concat_ws(
            ", ",
            key["user_id"].cast("string"),
            timestamp_text(key["punch_at"]),
            key["device_id"],
            key["direction"],
        ),
        F.lit(") staged "),
        times.cast("string"),
        F.lit(" times in the upload; nothing inserted"),
    )
    return F.substring(text, 1, ERROR_LIMIT)


def failed_batches(contenders: DataFrame, spark: SparkSession) -> DataFrame:
    """Uploads that fail because they hold one new event twice.

    ``contenders`` has one row per (event, upload) for every event staged twice
    in some upload, with the upload's ``batch_seq``, the count ``n`` and
    ``_known``, the order of the upload whose fact it is already, if any. An
    upload fails when, for such an event with ``n >= 2``, neither an earlier
    upload that did not fail nor an earlier upload's fact holds it, so a rerun
    judges an upload as the first run did. Failure only
    grows with the failed set, so iterating from the empty set reaches the
    sequential answer; each round is a small job over the contested keys.
    """
    failed = spark.createDataFrame([], "batch_id string")
    repeats = contenders.filter((F.col("n") >= 2) & (F.col("_known").isNull() | (F.col("_known") >= F.col("batch_seq"))))
    while True:
        ok = contenders.join(failed, "batch_id", "left_anti")
        first_ok = ok.groupBy(*EVENT_KEY).agg(F.min("batch_seq").alias("_first_ok"))
        trig = (
            repeats.join(failed, "batch_id", "left_anti")
            .join(first_ok, EVENT_KEY, "left")
            .filter(F.col("_first_ok").isNull() | (F.col("_first_ok") >= F.col("batch_seq")))
            .select("batch_id")
            .distinct()
        )
        if trig.isEmpty():
            break
        failed = checkpointed(failed.unionByName(trig))
    # Name one offending event per failed upload for the run log.
    ok = contenders.join(failed, "batch_id", "left_anti")
    first_ok = ok.groupBy(*EVENT_KEY).agg(F.min("batch_seq").alias("_first_ok"))
    reasons = (
        repeats.join(failed, "batch_id", "left_semi")
        .join(first_ok, EVENT_KEY, "left")
        .filter(F.col("_first_ok").isNull() | (F.col("_first_ok") > F.col("batch_seq")))
        .groupBy("batch_id")
        .agg(F.min(F.struct(F.struct(*EVENT_KEY).alias("k"), F.col("n"))).alias("_first"))
    )
    return reasons.select("batch_id", _duplicate_message(F.col("_first.k"), F.col("_first.n")).alias("error_message"))


def plan_import(
    spark: SparkSession,
    staged: DataFrame,
    users: DataFrame,
    log: DataFrame,
    existing_facts: DataFrame,
    ingested_at: dt.datetime,
    operation: str = IMPORT_OPERATION,
    reopened: DataFrame | None = None,
    calls: DataFrame | None = None,
    on_duplicate: str = "fail",
) -> ImportPlan:
    """Decide every upload's outcome and the facts it inserts, as one plan.

    Uploads are handled in order of their smallest ``stg_id``, or in that of
    ``calls``, which then also says which uploads there are. Uploads and
    users are looked up where the staged rows are, unless there are very many;
    the screened rows are then shuffled once, together with the stored facts, by
    date and, within busy dates, by event. The per-upload counts, the choice of
    the first upload inserting each event, the comparison with stored facts and
    the write by date reuse that partitioning. Events already in
    ``existing_facts`` are never inserted again; only the dates that the uploads
    to import touch are read from there. One pass over the staged rows
    yields both the accepted events and the rejected rows.
    """
    if on_duplicate not in ("fail", "drop"):
        raise ValueError(f"on_duplicate must be fail or drop, not {on_duplicate}")
    if calls is not None:
        calls = checkpointed(in_call_order(calls))
        per_upload = staged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("staged_rows"))
        named = with_upload(staged, calls.join(per_upload, "batch_id"), ["called_at"])
        staged = named.filter(F.col("loaded_at") < F.col("called_at")).drop("called_at")
    summary = checkpointed(
        staged.groupBy("batch_id").agg(
            F.min("stg_id").alias("batch_seq"), F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("staged_rows")
        )
    )
    if calls is not None:
        summary = calls.join(summary.drop("batch_seq"), "batch_id", "left").fillna(0, "staged_rows")
    batches = checkpointed(with_batch_actions(summary, log, operation, reopened))
    todo = batches.filter(F.col("action") == "import")
    rows = with_upload(staged, todo, ["batch_seq"])
    dates = checkpointed(rows.groupBy(F.to_date("punch_at").alias("punch_date")).agg(F.count(F.lit(1)).alias("_n")))
    known = existing_facts.join(F.broadcast(dates.select("punch_date")), "punch_date", "left_semi")
    kept = F.col("reason").isNull()
    screened = screen_staged(rows, users).select(
        "user_id", "punch_at", "device_id", "batch_id", "batch_seq", "reason",
        F.when(kept, F.col("direction_norm")).otherwise(F.col("direction")).alias("direction"),
        # Only rejected rows keep their card and staging id.
        F.when(~kept, F.col("user_external_ref")).alias("user_external_ref"), F.when(~kept, F.col("stg_id")).alias("stg_id"),
        F.lit(False).alias("_stored"),
    )
    both = screened.unionByName(known.select(*EVENT_KEY, F.lit(True).alias("_stored")), allowMissingColumns=True)
    # In the order in which facts are written: grouping the events sorts them already.
    event = ["punch_date", *EVENT_KEY, "_part"]
    # Accepted rows are counted per event and upload; rejected ones stay apart by their stg_id.
    judged = _by_date(both, dates).groupBy(
        *event, "batch_id", "batch_seq", "reason", "user_external_ref", "stg_id", "_stored"
    ).agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.DISK_ONLY)  # leaves the memory to the sorts
    per_upload = judged.filter(kept & ~F.col("_stored")).drop("reason", "user_external_ref", "stg_id")
    rejects = judged.filter(~kept).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n")))).select(
        "stg_id", "batch_id", "user_external_ref", "punch_at", "device_id", "direction", "reason",
        F.lit(ingested_at).cast("timestamp_ntz").alias("rejected_at"),
    )
    contested = sent_if_few(checkpointed(per_upload.filter(F.col("n") >= 2).select(*EVENT_KEY).distinct()))
    # Facts of uploads that aren't staged any more come from earlier runs: before every upload here.
    order = batches.select("batch_id", F.col("batch_seq").alias("_seq"))
    loaded = known.join(contested, EVENT_KEY, "left_semi").join(order, "batch_id", "left")
    loaded = loaded.groupBy(*EVENT_KEY).agg(F.min(F.coalesce("_seq", F.lit(-1))).alias("_known"))
    contenders = per_upload.join(contested, EVENT_KEY, "left_semi")
    contenders = checkpointed(contenders.join(loaded, EVENT_KEY, "left"))
    failed = checkpointed(failed_batches(contenders, spark)) if on_duplicate == "fail" else spark.createDataFrame([], FAILURES)

    # A stored fact takes part as an event without an upload.
    open_rows = judged.filter(kept).join(sent_if_few(failed.select("batch_id")), "batch_id", "left_anti")
    firsts = open_rows.groupBy(*event).agg(F.min_by("batch_id", "batch_seq").alias("batch_id"), F.max("_stored").alias("_stored"))
    facts = firsts.filter(~F.col("_stored")).select(
        *EVENT_KEY,
        "batch_id",
        punch_hash(F.col("user_id"), F.col("punch_at"), F.col("device_id"), F.col("direction")).alias("row_hash"),
        F.lit(ingested_at).cast("timestamp_ntz").alias("ingested_at"),
        "punch_date",
    )
    return ImportPlan(batches=batches, failed=failed, facts=facts, rejects=rejects, cached=judged)


def collapse_run_log(events: DataFrame) -> DataFrame:
    """The run log: one row per attempt, its latest event winning.

    The log is append-only: an attempt is first written RUNNING, then its
    outcome is appended under the same ``log_id``.
    """
    cols = [c for c in events.columns if c != "event_seq"]
    latest = events.groupBy("log_id").agg(F.max_by(F.struct(*cols), "event_seq").alias("_r"))
    return latest.select("_r.*")


def recent_runs(log: DataFrame, operation: str = IMPORT_OPERATION, n: int = 10) -> DataFrame:
    """The ``n`` latest attempts of ``operation``, newest first, numbered from 1."""
    top = log.filter(F.col("operation") == operation).orderBy(
        F.col("started_at").desc(), F.col("log_id").desc()
    ).limit(n)
    w = Window.orderBy(F.col("started_at").desc(), F.col("log_id").desc())
    return top.withColumn("position", F.row_number().over(w).cast("int"))


@dataclass
class ImportRun:
    """Outcome of one run: the log rows it appended and where the tables are."""

    log_ids: DataFrame  # batch_id, log_id of this run's attempts
    facts_path: str
    log_path: str


def log_attempts(attempts: DataFrame, log_path: str, operation: str, executed_by: str) -> None:
    """Append the start of attempts to the run log.

    ``attempts`` has ``log_id``, ``batch_id``, ``source`` and ``started_at``.
    """
    _append_events(attempts, log_path, operation, executed_by, 0, F.lit(None), F.lit(RUNNING), F.lit(None), F.lit(None))


def log_outcomes(outcomes: DataFrame, log_path: str, operation: str, executed_by: str) -> None:
    """Append how attempts ended: the columns of their start, and ``action``, ``error_message`` and ``landed`` rows.

    An attempt ends when it started, by the clock of the run.
    """
    status = (
        F.when(F.col("action") == "skip", F.lit(SKIPPED))
        .when(F.col("error_message").isNotNull(), F.lit(FAILED))
        .otherwise(F.lit(COMPLETED))
    )
    affected = F.when(status == COMPLETED, F.coalesce(F.col("landed"), F.lit(0)))
    _append_events(outcomes, log_path, operation, executed_by, 1, F.col("started_at"), status, affected, F.col("error_message"))


def _append_events(rows: DataFrame, log_path: str, operation: str, executed_by: str, seq: int, finished: Column,
                   status: Column, affected: Column, error: Column) -> None:
    rows.select(
        F.col("log_id").cast("long"),
        "batch_id",
        F.lit(operation).alias("operation"),
        F.col("source").cast("string"),
        F.col("started_at").cast("timestamp_ntz"),
        finished.cast("timestamp_ntz").alias("finished_at"),
        status.alias("status"),
        affected.cast("int").alias("rows_affected"),
        error.cast("string").alias("error_message"),
        F.lit(executed_by).alias("executed_by"),
        F.lit(seq).alias("event_seq"),
    ).write.mode("append").parquet(log_path)


def seed_run_log(spark: SparkSession, log: DataFrame, log_path: str) -> None:
    """Start a persistent run log from an existing log table."""
    log.select(*[F.col(f.name) for f in RUN_LOG_EVENTS.fields if f.name != "event_seq"], F.lit(1).alias("event_seq")) \
        .write.mode("append").parquet(log_path)


def start_run(
    spark: SparkSession, log_path: str, batch_id: str, operation: str, now: dt.datetime,
    source: str | None = None, executed_by: str = "gatehouse",
) -> int:
    """Log an attempt of any operation as RUNNING and return its ``log_id``.

    Ids follow the largest one in the log, so attempts are to be started one at a time.
    """
    log_id = (read_or_empty(spark, log_path, RUN_LOG_EVENTS).agg(F.max("log_id")).first()[0] or 0) + 1
    row = (log_id, batch_id, operation, source, now, None, RUNNING, None, None, executed_by, 0)
    spark.createDataFrame([row], RUN_LOG_EVENTS).write.mode("append").parquet(log_path)
    return log_id


def finish_run(
    spark: SparkSession, log_path: str, log_id: int, status: str, now: dt.datetime,
    rows_affected: int | None = None, error_message: str | None = None,
) -> None:
    """Log the outcome of an attempt that ``start_run`` began; long messages are cut."""
    if status not in (COMPLETED, FAILED, SKIPPED):
        raise ValueError(f"{status} is not an outcome")
    events = spark.read.schema(RUN_LOG_EVENTS).parquet(log_path).filter(F.col("log_id") == log_id)
    attempt = collapse_run_log(events).first()
    if attempt is None or attempt["status"] != RUNNING:
        raise ValueError(f"attempt {log_id} is not running")
    message = error_message and error_message[:ERROR_LIMIT]
    outcome = attempt.asDict() | {
        "finished_at": now, "status": status, "rows_affected": rows_affected, "error_message": message, "event_seq": 1,
    }
    row = tuple(outcome[name] for name in RUN_LOG_EVENTS.fieldNames())
    spark.createDataFrame([row], RUN_LOG_EVENTS).write.mode("append").parquet(log_path)


def write_facts(facts: DataFrame, facts_path: str, together: bool = False) -> None:
    """Append facts to the table partitioned by punch date, one writer per date.

    Facts that lie ``together`` by date already are written where they are. Hashes take up
    most of a fact and don't compress, so they are made after the rows have moved and been sorted.
    """
    moved = facts.drop("row_hash")
    if not together:
        moved = moved.hint("rebalance", "punch_date")
    moved = moved.sortWithinPartitions("punch_date", "user_id", "punch_at")
    hashed = moved.withColumn("row_hash", punch_hash(*(F.col(c) for c in EVENT_KEY)))
    hashed.select(*facts.columns).write.option("compression", "zstd").mode("append").partitionBy("punch_date").parquet(facts_path)


def run_import(
    spark: SparkSession,
    staged: DataFrame,
    users: DataFrame,
    facts_path: str,
    log_path: str,
    now: dt.datetime,
    executed_by: str = "gatehouse",
    operation: str = IMPORT_OPERATION,
    stop_after_facts: bool = False,
    reopened: DataFrame | None = None,
    source: str | None = None,
    calls: DataFrame | None = None,
    rejects_path: str | None = None,
    on_duplicate: str = "fail",
) -> ImportRun:
    """Import every staged upload once and append its attempt to the run log.

    Uploads in ``reopened`` (column batch_id) are imported though they are
    COMPLETED, because more of their rows arrived since. ``source`` names the
    files the staged rows came from, comma-separated, for the log.

    ``calls`` (batch_id, source, called_at; each upload once) names the uploads
    instead of leaving it to the staged rows: they run in order of the calls,
    each sees only rows loaded before its call, and one for which nothing was
    staged is COMPLETED with 0 rows, so that later rows of it are never loaded.

    ``on_duplicate="drop"`` inserts a new event once that an upload holds
    several times, where the default fails the upload. Dropped rows are appended
    to ``rejects_path``, unless told otherwise the fact table's path with
    ``_rejected`` behind it.

    Order of writes: RUNNING events, then rejects and facts, then the outcomes,
    so a stop at any point is safe to rerun: uploads without an outcome are
    handled again, rejects and events that have landed are no longer new, and
    ``rows_affected`` is counted from the facts tagged with the upload.
    ``stop_after_facts`` leaves the outcomes unwritten, as a crash after the
    fact write would.
    """
    events = read_or_empty(spark, log_path, RUN_LOG_EVENTS)
    log = collapse_run_log(events)
    existing = read_or_empty(spark, facts_path, FACT_PUNCH)
    plan = plan_import(spark, staged, users, log, existing, now, operation, reopened, calls, on_duplicate)

    base = log.agg(F.coalesce(F.max("log_id"), F.lit(0)).alias("b")).first()["b"]
    batches = plan.batches
    if calls is None:
        batches = batches.withColumns({"source": F.lit(source), "called_at": F.lit(now).cast("timestamp_ntz")})
    attempts = checkpointed(
        batches.select(
            "batch_id", "action", (F.lit(base) + F.col("batch_seq")).alias("log_id"), "source", F.col("called_at").alias("started_at")
        )
    )
    log_attempts(attempts, log_path, operation, executed_by)

    append_rejects(spark, plan.rejects, rejects_path or f"{facts_path}_rejected", REJECTED_PUNCH, ["batch_id", "stg_id"])
    write_facts(plan.facts, facts_path, together=True)
    if plan.cached is not None:
        plan.cached.unpersist()
    if stop_after_facts:
        return ImportRun(attempts.select("batch_id", "log_id"), facts_path, log_path)

    landed = (
        spark.read.schema(FACT_PUNCH).parquet(facts_path)
        .join(attempts.filter(F.col("action") == "import").select("batch_id"), "batch_id", "left_semi")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("landed"))
    )
    outcome = attempts.join(plan.failed, "batch_id", "left").join(landed, "batch_id", "left")
    log_outcomes(outcome, log_path, operation, executed_by)
    return ImportRun(attempts.select("batch_id", "log_id"), facts_path, log_path)


def run_log_rows(spark: SparkSession, run: ImportRun) -> DataFrame:
    """The run log rows appended by ``run``."""
    events = spark.read.schema(RUN_LOG_EVENTS).parquet(run.log_path)
    return collapse_run_log(events).join(run.log_ids.select("log_id"), "log_id", "left_semi")


def batch_profile(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Per upload: rows, unknown cards, bad directions, accepted rows and distinct events.

    Distinct events are counted with two aggregations (event within upload,
    then upload) instead of a distinct aggregate, so no row is expanded.
    """
    s = screen_staged(staged, users)
    per_row = s.select(
        "batch_id",
        "loaded_at",
        (F.col("reason") == "unknown_user").alias("_unknown"),
        (F.col("reason") == "bad_direction").alias("_bad"),
        F.when(F.col("reason").isNull(), F.struct("user_id", "punch_at", "device_id", "direction_norm")).alias("_ev"),
    )
    events = per_row.groupBy("batch_id", "_ev").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.coalesce(F.col("_unknown"), F.lit(False))).alias("_unknown_rows"),
        F.count_if(F.coalesce(F.col("_bad"), F.lit(False))).alias("_bad_rows"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    prof = events.groupBy("batch_id").agg(
        F.sum("_rows").alias("staged_rows"),
        F.sum("_unknown_rows").alias("unknown_user_rows"),
        F.sum("_bad_rows").alias("bad_direction_rows"),
        F.count("_ev").alias("distinct_events"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
    )
    return prof.select(
        "batch_id",
        F.col("staged_rows").cast("long"),
        F.col("unknown_user_rows").cast("long"),
        F.col("bad_direction_rows").cast("long"),
        (F.col("staged_rows") - F.col("unknown_user_rows") - F.col("bad_direction_rows")).cast("long").alias("accepted_rows"),
        F.col("distinct_events").cast("long"),
        "first_loaded_at",
        "last_loaded_at",
    )


def pending_batches(staged: DataFrame, log: DataFrame, operation: str = IMPORT_OPERATION) -> DataFrame:
    """Per staged upload: attempts so far, the latest status and whether a run loads or skips it."""
    rows = staged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    attempts = (
        log.filter(F.col("operation") == operation)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max_by("status", F.struct("started_at", "log_id")).alias("last_status"),
            F.max((F.col("status") == COMPLETED).cast("int")).alias("_done"),
        )
    )
    j = rows.join(attempts, "batch_id", "left")
    return j.select(
        "batch_id",
        F.col("staged_rows").cast("long"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        "last_status",
        F.when(F.col("_done") == 1, F.lit("skip")).otherwise(F.lit("import")).alias("action"),
    )
