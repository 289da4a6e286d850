"""Rejected rows, uploads called by name, and payment uploads; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from gatehouse.operators import ingest, recovery
from gatehouse.schemas import PUNCH_RAW, REJECTED_PUNCH, RUN_LOG_EVENTS
from gatehouse.workspace import Workspace

T = dt.datetime
NOW = T(2026, 5, 12, 2, 0, 0)


@pytest.fixture
def users(spark):
    return spark.createDataFrame([(1, "STU001"), (2, "STU002")], "user_id long, external_ref string")


def punches(spark, rows):
    """Rows (stg_id, batch, card, minute, direction, loaded hour)."""
    data = [(i, b, card, T(2026, 5, 10, 9, m), "G", d, T(2026, 5, 11, h)) for i, b, card, m, d, h in rows]
    return spark.createDataFrame(data, PUNCH_RAW)


def outcomes(spark, log_path):
    log = ingest.collapse_run_log(spark.read.schema(RUN_LOG_EVENTS).parquet(log_path))
    return sorted((r.log_id, r.batch_id, r.status, r.rows_affected) for r in log.filter("status <> 'RUNNING'").collect())


@pytest.mark.parametrize("stop_first", [False, True])
def test_each_rejected_row_is_stored_once_with_its_reason(spark, users, stop_first):
    ws = Workspace(spark)
    staged = punches(spark, [
        (1, "B1", "STU001", 0, " in", 1), (2, "B1", "STU009", 0, "IN", 1), (3, "B1", "STU009", 0, "IN", 1),
        (4, "B1", "STU002", 1, "X ", 1), (5, "B1", "STU009", 2, "X", 1), (None, "B2", None, 2, None, 1),
    ])
    for stop in [stop_first, False, False]:
        ingest.run_import(spark, staged, users, ws.table("facts"), ws.table("log"), NOW, stop_after_facts=stop)
    kept = spark.read.schema(REJECTED_PUNCH).parquet(ws.table("facts_rejected")).collect()
    assert sorted((r.stg_id or 0, r.user_external_ref, r.direction, r.reason) for r in kept) == [
        (0, None, None, "unknown_user"), (2, "STU009", "IN", "unknown_user"), (3, "STU009", "IN", "unknown_user"),
        (4, "STU002", "X ", "bad_direction"), (5, "STU009", "X", "unknown_user"),
    ]


def test_a_repeated_new_event_can_be_dropped_instead(spark, users):
    ws = Workspace(spark)
    staged = punches(spark, [(1, "B1", "STU001", 0, "IN", 1), (2, "B1", "STU001", 0, "in", 1), (3, "B2", "STU001", 0, "IN", 1)])
    ingest.run_import(spark, staged, users, ws.table("facts"), ws.table("log"), NOW, on_duplicate="drop")
    assert [o[1:] for o in outcomes(spark, ws.table("log"))] == [("B1", "COMPLETED", 1), ("B2", "COMPLETED", 0)]
    with pytest.raises(ValueError):
        ingest.run_import(spark, staged, users, ws.table("facts"), ws.table("log"), NOW, on_duplicate="keep")


def test_called_uploads_run_in_order_and_see_only_rows_loaded_before(spark, users):
    """B1 was staged first but is called last; EMPTY has no rows until after its call; OTHER is never called."""
    ws = Workspace(spark)
    staged = punches(spark, [
        (1, "B1", "STU001", 0, "IN", 1), (2, "B1", "STU002", 0, "IN", 1), (3, "B2", "STU001", 0, "IN", 1), (4, "B2", "STU001", 1, "IN", 9),
        (5, "EMPTY", "STU002", 5, "IN", 9), (6, "OTHER", "STU002", 6, "IN", 1),
    ])
    named = [("B1", "b1.csv", T(2026, 5, 11, 5)), ("B2", "b2.csv", T(2026, 5, 11, 4)), ("EMPTY", None, T(2026, 5, 11, 4))]
    calls = spark.createDataFrame(named, "batch_id string, source string, called_at timestamp_ntz")
    run = lambda: ingest.run_import(spark, staged, users, ws.table("facts"), ws.table("log"), NOW, calls=calls)
    first = ingest.run_log_rows(spark, run()).orderBy("log_id").collect()
    assert [(r.log_id, r.batch_id, r.source, r.started_at, r.status, r.rows_affected) for r in first] == [
        (1, "B2", "b2.csv", T(2026, 5, 11, 4), "COMPLETED", 1), (2, "EMPTY", None, T(2026, 5, 11, 4), "COMPLETED", 0),
        (3, "B1", "b1.csv", T(2026, 5, 11, 5), "COMPLETED", 1),
    ]
    later = [(b, s, at + dt.timedelta(days=1)) for b, s, at in named]
    calls = spark.createDataFrame(later, calls.schema)
    assert {r.status for r in ingest.run_log_rows(spark, run()).collect()} == {"SKIPPED_IDEMPOTENT"}
    assert spark.read.parquet(ws.table("facts")).count() == 2


def test_a_second_recovery_adds_nothing(spark):
    """B1 fails on a repeated event; stu002 is mistyped; TWIN fits two users but for case, so it stays out."""
    ws = Workspace(spark)
    users = spark.createDataFrame([(1, "STU001"), (2, "STU002"), (3, "Twin"), (4, "twin ")], "user_id long, external_ref string")
    staged = punches(spark, [
        (1, "B1", "STU001", 0, "IN", 1), (2, "B1", "STU001", 0, "IN", 1), (3, "B2", "stu002 ", 1, "in", 1), (4, "B2", "TWIN", 1, "IN", 1),
        (5, "B2", "STU002", 2, "IN", 1), (6, "B2", "STU009", 2, "IN", 1), (7, "B2", "stu002", 3, "X", 1),
    ])
    ingest.run_import(spark, staged, users, ws.table("facts"), ws.table("log"), NOW)
    recover = lambda hour: sorted((r.user_id, r.batch_id, r.cause) for r in recovery.recover_punches(
        spark, staged, users, ws.table("facts"), ws.table("log"), NOW + dt.timedelta(hours=hour)).collect())
    assert recover(1) == [(1, "B1", "failed_upload"), (2, "B2", "card_spelling")] and recover(2) == []
    assert [o[1:] for o in outcomes(spark, ws.table("log"))][2:] == [
        ("RECOVERY-20260512030000", "COMPLETED", 2), ("RECOVERY-20260512040000", "COMPLETED", 0),
    ]
