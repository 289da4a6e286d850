"""The attendance import on small staged uploads built here."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import attendance, ingest
from gatehouse.operators.recovery import recoverable_events
from gatehouse.plans.attendance import close_night
from gatehouse.schemas import FACT_PUNCH, IMPORT_LOG, PUNCH_RAW, RUN_LOG_EVENTS
from gatehouse.workspace import Workspace

T = dt.datetime
NOW = T(2026, 5, 11, 2, 0, 0)


@pytest.fixture
def users(spark):
    return spark.createDataFrame([(1, "STU001"), (2, "STU002")], "user_id long, external_ref string")


def staged(spark, rows):
    """Rows (stg_id, batch, card, hour, minute, device, direction, loaded hour); made up for the test."""
    data = [
        (sid, b, card, T(2026, 5, 10, h, m, 0), dev, d, T(2026, 5, 11, lh, 0, 0))
        for sid, b, card, h, m, dev, d, lh in rows
    ]
    return spark.createDataFrame(data, PUNCH_RAW)


def run(spark, ws, stg, users, stop_after_facts=False):
    return ingest.run_import(spark, stg, users, ws.table("facts"), ws.table("log"), NOW,
                             stop_after_facts=stop_after_facts)


def facts(spark, ws):
    return spark.read.schema(FACT_PUNCH).parquet(ws.table("facts"))


def log_rows(spark, ws):
    return {r.batch_id: (r.status, r.rows_affected) for r in
            ingest.collapse_run_log(spark.read.schema(RUN_LOG_EVENTS).parquet(ws.table("log"))).collect()}


def test_fresh_batch_then_rerun_changes_nothing(spark, users):
    ws = Workspace(spark)
    stg = staged(spark, [(1, "B1", "STU001", 9, 0, "DEV-A", "IN", 1), (2, "B1", "STU001", 17, 30, "DEV-A", "OUT", 1)])
    run(spark, ws, stg, users)
    assert facts(spark, ws).count() == 2
    assert log_rows(spark, ws) == {"B1": ("COMPLETED", 2)}
    run(spark, ws, stg, users)
    assert facts(spark, ws).count() == 2
    log = ingest.collapse_run_log(spark.read.parquet(ws.table("log")))
    latest = ingest.recent_runs(log, "IMPORT_ATTENDANCE", 1).first()
    assert (latest.status, latest.rows_affected) == ("SKIPPED_IDEMPOTENT", None)


def test_direction_is_trimmed_and_upper_cased_and_bad_rows_drop(spark, users):
    ws = Workspace(spark)
    stg = staged(spark, [(1, "B1", "STU001", 9, 0, "DEV-A", "in", 1), (2, "B1", "STU001", 17, 30, "DEV-A", " Out ", 1),
                         (3, "B1", "STU999", 9, 0, "DEV-A", "IN", 1), (4, "B1", "STU001", 10, 0, "DEV-A", "X", 1),
                         (5, "B1", "stu001", 11, 0, "DEV-A", "IN", 1), (6, "B1", "STU002 ", 11, 0, "DEV-A", "I N", 1)])
    run(spark, ws, stg, users)
    got = sorted(r.direction for r in facts(spark, ws).collect())
    assert got == ["IN", "OUT"]
    batches = ingest.with_batch_actions(ingest.batch_summary(stg), spark.createDataFrame([], IMPORT_LOG))
    reasons = {r.stg_id: r.reason for r in ingest.rejected_rows(stg, users, batches).collect()}
    assert reasons == {3: "unknown_user", 4: "bad_direction", 5: "unknown_user", 6: "unknown_user"}


def test_empty_batch_completes_with_zero_then_skips_later_rows(spark, users):
    ws = Workspace(spark)
    empty = staged(spark, [(1, "B1", "STU999", 9, 0, "DEV-A", "IN", 1)])
    run(spark, ws, empty, users)
    assert log_rows(spark, ws) == {"B1": ("COMPLETED", 0)}
    later = staged(spark, [(1, "B1", "STU999", 9, 0, "DEV-A", "IN", 1), (2, "B1", "STU001", 9, 0, "DEV-A", "IN", 3)])
    run(spark, ws, later, users)
    assert facts(spark, ws).count() == 0


def test_event_already_loaded_under_another_batch_inserts_nothing(spark, users):
    ws = Workspace(spark)
    stg = staged(spark, [(1, "B1", "STU001", 9, 0, "DEV-A", "IN", 1), (2, "B2", "STU001", 9, 0, "DEV-A", "IN", 2)])
    run(spark, ws, stg, users)
    assert log_rows(spark, ws) == {"B1": ("COMPLETED", 1), "B2": ("COMPLETED", 0)}
    assert [r.batch_id for r in facts(spark, ws).collect()] == ["B1"]


def test_same_new_event_twice_fails_the_upload_and_a_later_upload_inserts_it(spark, users):
    ws = Workspace(spark)
    stg = staged(spark, [
        (1, "B1", "STU001", 9, 0, "DEV-A", "IN", 1), (2, "B1", "STU001", 9, 0, "DEV-A", "in", 1),
        (3, "B1", "STU002", 9, 0, "DEV-A", "IN", 1),
        # B2 repeats B1's event twice as well; with B1 failed it is new again, so B2 fails too.
        (4, "B2", "STU001", 9, 0, "DEV-A", "IN", 2), (5, "B2", "STU001", 9, 0, "DEV-A", "IN", 2),
        (6, "B3", "STU001", 9, 0, "DEV-A", "IN", 3), (7, "B3", "STU002", 9, 0, "DEV-A", "IN", 3),
        # B4 repeats an event B3 inserted: not new, so B4 completes.
        (8, "B4", "STU002", 9, 0, "DEV-A", "IN", 4), (9, "B4", "STU002", 9, 0, "DEV-A", "IN", 4),
    ])
    run(spark, ws, stg, users)
    log = log_rows(spark, ws)
    assert log == {"B1": ("FAILED", None), "B2": ("FAILED", None), "B3": ("COMPLETED", 2), "B4": ("COMPLETED", 0)}
    msg = ingest.collapse_run_log(spark.read.parquet(ws.table("log"))).filter(F.col("batch_id") == "B1").first().error_message
    assert msg and len(msg) <= ingest.ERROR_LIMIT
    assert sorted(r.batch_id for r in facts(spark, ws).collect()) == ["B3", "B3"]


def test_any_operation_can_log_its_start_and_outcome(spark):
    log_path = Workspace(spark).table("log")
    first = ingest.start_run(spark, log_path, "P1", "IMPORT_PAYMENTS", NOW, source="a.csv,b.csv")
    second = ingest.start_run(spark, log_path, "P2", "IMPORT_PAYMENTS", NOW)
    ingest.finish_run(spark, log_path, first, "FAILED", NOW, error_message="x" * 5000)
    rows = {r.log_id: r for r in ingest.collapse_run_log(spark.read.schema(RUN_LOG_EVENTS).parquet(log_path)).collect()}
    assert (first, second) == (1, 2)
    assert (rows[1].status, rows[1].source, len(rows[1].error_message)) == ("FAILED", "a.csv,b.csv", ingest.ERROR_LIMIT)
    assert (rows[2].status, rows[2].finished_at) == ("RUNNING", None)
    with pytest.raises(ValueError):
        ingest.finish_run(spark, log_path, first, "COMPLETED", NOW)


def test_batch_profile_counts(spark, users):
    stg = staged(spark, [(1, "B1", "STU001", 9, 0, "DEV-A", "IN", 1), (2, "B1", "STU001", 9, 0, "DEV-A", " in", 1),
                         (3, "B1", "STU999", 9, 0, "DEV-A", "IN", 1), (4, "B1", "STU002", 9, 0, "DEV-A", "", 2)])
    r = ingest.batch_profile(stg, users).first()
    assert (r.staged_rows, r.unknown_user_rows, r.bad_direction_rows, r.accepted_rows, r.distinct_events) == (4, 1, 1, 2, 1)
    assert (r.first_loaded_at, r.last_loaded_at) == (T(2026, 5, 11, 1, 0, 0), T(2026, 5, 11, 2, 0, 0))


def test_nightly_runner_handles_each_upload_once_and_matches_the_replay(spark):
    # Four nights, the last without uploads. B2 fails, as it repeats an event; B3 holds a late punch of 10 May.
    # Made up for the test.
    rows = [
        (1, "B1", "STU001", T(2026, 5, 10, 9, 0, 0), "G", "IN", T(2026, 5, 11, 1, 0, 0)),
        (2, "B2", "STU002", T(2026, 5, 11, 9, 0, 0), "G", "IN", T(2026, 5, 12, 1, 0, 0)),
        (3, "B2", "STU002", T(2026, 5, 11, 9, 0, 0), "G", "IN", T(2026, 5, 12, 1, 0, 0)),
        (4, "B3", "STU002", T(2026, 5, 10, 8, 0, 0), "G", "IN", T(2026, 5, 13, 1, 0, 0)),
        (5, "B3", "STU001", T(2026, 5, 12, 9, 0, 0), "G", "IN", T(2026, 5, 13, 1, 0, 0)),
        (6, "B3", "STU002", T(2026, 5, 11, 9, 0, 0), "G", "IN", T(2026, 5, 13, 1, 0, 0)),
    ]
    stg = spark.createDataFrame(rows, PUNCH_RAW)
    people = spark.createDataFrame([(1, "STU001", True), (2, "STU002", True)], "user_id long, external_ref string, is_active boolean")
    ws, nights = Workspace(spark), [dt.date(2026, 5, d) for d in (10, 11, 12, 13)]
    for night in nights:
        close_night(spark, stg, people, ws, night)
    log = ingest.collapse_run_log(spark.read.schema(RUN_LOG_EVENTS).parquet(ws.table("import_log")))
    attempts = sorted((r.batch_id, r.status, r.rows_affected, r.started_at.day) for r in log.collect())
    assert attempts == [("B1", "COMPLETED", 1, 12), ("B2", "FAILED", None, 13), ("B3", "COMPLETED", 3, 14)]
    daily = attendance.read_daily(spark, ws.table("fact_daily_attendance"))
    nightly = sorted(map(tuple, daily.collect()), key=repr)
    present = {(r[0], r[1].day) for r in nightly if r[5] != "absent"}
    assert len(nightly) == 8 and present == {(1, 10), (1, 12)}

    all_ws = Workspace(spark)
    run(spark, all_ws, stg, people)
    seen = attendance.visible_nightly(facts(spark, all_ws), ingest.batch_summary(stg), nights[0])
    assert nightly == sorted(map(tuple, attendance.close_days(seen, people, nights[0], nights[-1]).collect()), key=repr)


@pytest.mark.parametrize("stop_first", [False, True])
def test_outcomes_are_the_same_after_a_stop_and_a_rerun(spark, users, stop_first):
    """B1 repeats an event that B2 holds once: B1 fails and B2 inserts it, however often the import runs."""
    ws = Workspace(spark)
    stg = staged(spark, [
        (1, "B1", "STU001", 9, 0, "G1", "IN", 1), (2, "B1", "STU001", 9, 0, "G1", "IN", 1), (3, "B1", "STU002", 9, 5, "G1", "IN", 1),
        (4, "B2", "STU001", 9, 0, "G1", "IN", 2),
    ])
    run(spark, ws, stg, users, stop_after_facts=stop_first)
    for _ in range(2):
        run(spark, ws, stg, users)
        assert [(r.user_id, r.batch_id) for r in facts(spark, ws).collect()] == [(1, "B2")]
        log = ingest.collapse_run_log(spark.read.parquet(ws.table("log")))
        assert {r.status for r in log.filter("batch_id = 'B1' AND status <> 'RUNNING'").collect()} == {"FAILED"}


def test_staged_rows_are_shuffled_once_to_choose_the_facts(spark, users):
    stg = staged(spark, [(1, "B1", "STU001", 9, 0, "DEV-A", "IN", 1), (2, "B2", "STU001", 9, 0, "DEV-A", "in", 2)])
    log, none = spark.createDataFrame([], IMPORT_LOG), spark.createDataFrame([], FACT_PUNCH)
    plan = ingest.plan_import(spark, stg, users, log, none, NOW)
    assert [r.batch_id for r in plan.facts.collect()] == ["B1"]
    text = plan.facts._jdf.queryExecution().executedPlan().toString()
    # One exchange of the staged rows and the stored facts they are compared with; the write by date needs no other.
    dealt_by = set(re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", text))
    assert [re.sub(r"#\d+L?", "", x) for x in dealt_by] == ["punch_date, _part"]
    plan.cached.unpersist()


def test_choosing_the_facts_sorts_them_for_the_write(spark, users):
    """Grouping events and writing them by date need the same order: they are sorted once."""
    stg = staged(spark, [(1, "B1", "STU001", 9, 0, "DEV-A", "IN", 1), (2, "B2", "STU001", 9, 0, "DEV-A", "in", 2)])
    log, none = spark.createDataFrame([], IMPORT_LOG), spark.createDataFrame([], FACT_PUNCH)
    plan = ingest.plan_import(spark, stg, users, log, none, NOW)
    written = plan.facts.drop("row_hash").sortWithinPartitions("punch_date", "user_id", "punch_at")
    written.collect()
    final = written._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].split("InMemoryRelation")[0]
    assert len(re.findall(r"\bSort \[", final)) == 1
    plan.cached.unpersist()


def test_a_busy_date_is_cut_into_parts_without_losing_or_repeating_events(spark, users, monkeypatch):
    monkeypatch.setattr(ingest, "DATE_ROWS", (2, 5))
    ws = Workspace(spark)
    rows = [(i, f"B{i % 3}", "STU001", 9 + i % 8, i % 60, "DEV-A", "IN", 1 + i % 3) for i in range(1, 41)]
    again = [(100 + i, "B9", *row[2:7], 9) for i, row in enumerate(rows)]
    stg = staged(spark, rows + again)
    for stop in (True, False, False):
        run(spark, ws, stg.filter("batch_id <> 'B9'") if stop else stg, users, stop_after_facts=stop)
        stored = facts(spark, ws)
        assert stored.count() == stored.select(*ingest.EVENT_KEY).distinct().count() == 40
        assert stored.filter("batch_id = 'B9'").isEmpty()
        assert len(stored.inputFiles()) > 1


def test_uploads_are_looked_up_where_the_facts_lie(spark):
    rows = [(1, T(2026, 5, 10, 9, 0, 0), "G", "IN", "B1", "x", NOW, dt.date(2026, 5, 10))]
    batches = spark.createDataFrame([("B1", T(2026, 5, 14, 1, 0, 0)), ("B2", NOW)], "batch_id string, first_loaded_at timestamp_ntz")
    stored = spark.createDataFrame(rows, FACT_PUNCH)
    assert [tuple(r) for r in attendance.late_facts(stored, batches).collect()] == [(dt.date(2026, 5, 10), 1)]
    seen = attendance.visible_nightly(stored, batches, dt.date(2026, 5, 10))
    assert seen.isEmpty() and seen.columns == stored.columns
    assert "Exchange hashpartitioning" not in seen._jdf.queryExecution().executedPlan().toString()


def test_recovery_passes_over_rows_that_are_facts_already(spark, users):
    """B1 is complete but for a mistyped card; B2 failed. Made up for the test."""
    stg = staged(spark, [
        (1, "B1", "STU001", 9, 0, "G", "IN", 1), (2, "B1", "stu002", 9, 5, "G", "IN", 1), (3, "B1", "stu001", 9, 0, "G", "IN", 1),
        (4, "B2", "STU002", 10, 0, "G", "IN", 2), (5, "B2", "STU002", 10, 0, "G", "IN", 2),
    ])
    stored = spark.createDataFrame([(1, T(2026, 5, 10, 9, 0, 0), "G", "IN", "B1", "x", NOW, dt.date(2026, 5, 10))], FACT_PUNCH)
    completed = spark.createDataFrame([("B1",)], "batch_id string")
    found = recoverable_events(stg, users, stored, completed)
    assert sorted((r.user_id, r.punch_at.hour, r.batch_id, r.cause) for r in found.collect()) == [
        (2, 9, "B1", "card_spelling"), (2, 10, "B2", "failed_upload"),
    ]
    assert "LeftSemi, BuildRight" in found._jdf.queryExecution().executedPlan().toString()
