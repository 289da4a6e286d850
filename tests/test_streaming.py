"""Streaming jobs stopped and restarted on small inputs built here."""

from __future__ import annotations

import datetime as dt
import json

from gatehouse.operators import attendance, history
from gatehouse.schemas import FACT_PUNCH, SNAPSHOT_FEED
from gatehouse.operators.history_store import read_history
from gatehouse.streaming import daily, history as history_stream
from gatehouse.workspace import Workspace

T = dt.datetime
NOW = T(2026, 6, 1, 2, 0, 0)


def staged_rows():
    """Three days of uploads; made up for the test. B2 is staged twice in full and fails."""
    rows, sid = [], 0
    for day, batch, extra in [(1, "B1", 0), (2, "B2", 1), (3, "B3", 0)]:
        for copy in range(1 + extra):
            for user, h in [("STU001", 9), ("STU002", 10)]:
                sid += 1
                rows.append((sid, batch, user, T(2026, 5, day, h, 0, 0), "G", "IN", T(2026, 5, day + 1, 1 + 5 * copy, 0, 0)))
    # B3 also repeats one of B1's events; it is already loaded, so not new.
    sid += 1
    rows.append((sid, "B3", "STU001", T(2026, 5, 1, 9, 0, 0), "G", "IN", T(2026, 5, 4, 1, 0, 0)))
    return rows


def test_daily_status_stream_restart(spark):
    ws = Workspace(spark)
    facts_dir = ws.table("facts")
    facts = [
        (1, T(2026, 5, 1, 9, 0, 0), "G", "IN", "B1", "h", NOW, dt.date(2026, 5, 1)),
        (1, T(2026, 5, 1, 17, 0, 0), "G", "OUT", "B1", "h", NOW, dt.date(2026, 5, 1)),
        (2, T(2026, 5, 2, 11, 0, 0), "G", "IN", "B2", "h", NOW, dt.date(2026, 5, 2)),
    ]
    late = [(1, T(2026, 5, 1, 8, 0, 0), "G", "IN", "B9", "h", NOW, dt.date(2026, 5, 1)),
            (2, T(2026, 5, 2, 18, 0, 0), "G", "OUT", "B9", "h", NOW, dt.date(2026, 5, 2))]
    spark.createDataFrame(facts, FACT_PUNCH).write.mode("append").partitionBy("punch_date").parquet(facts_dir)
    daily.run_daily_status_stream(spark, facts_dir, ws.table("changes"), ws.table("ckpt"), files_per_trigger=1)
    first = {(r.user_id, r.attendance_date): r.status for r in daily.current_daily_status(spark, ws.table("changes")).collect()}
    assert first == {(1, dt.date(2026, 5, 1)): "present", (2, dt.date(2026, 5, 2)): "half-day"}
    # Late facts revise both days after a restart.
    spark.createDataFrame(late, FACT_PUNCH).write.mode("append").partitionBy("punch_date").parquet(facts_dir)
    daily.run_daily_status_stream(spark, facts_dir, ws.table("changes"), ws.table("ckpt"), files_per_trigger=1)
    got = daily.current_daily_status(spark, ws.table("changes"))
    want = attendance.close_days(spark.read.schema(FACT_PUNCH).parquet(facts_dir), spark.createDataFrame([], "user_id long, is_active boolean"),
                                 "2026-05-01", "2026-05-02", fill_absent=False)
    assert sorted(got.collect()) == sorted(want.collect())


def test_history_stream_restart_matches_batch(spark):
    calls = [
        [("S1", "A", "P", "a", "2026-01-01")],
        [("S1", "A", "P", "b", "2026-03-01"), ("S2", "B", "P", None, "2026-01-01")],
        [("S1", "A", "P", "c", "2026-02-01")],
        [("S2", "B", "P", None, "2026-02-30")],
        [("S2", "B", "Q", None, "2026-04-01"), ("S2", "B", "R", None, "2026-05-01")],
        [("S2", "B", "Q", None, "2026-04-01")],
    ]
    rows = [(i, T(2026, 1, 1) + dt.timedelta(days=i), "test",
             json.dumps([{"external_ref": k, "full_name": n, "program_code": p, "section": s, "effective_from": d}
                         for k, n, p, s, d in c])) for i, c in enumerate(calls, start=1)]
    ws = Workspace(spark)
    src, root = ws.table("feed"), ws.table("hist")
    spark.createDataFrame(rows[:3], SNAPSHOT_FEED).coalesce(1).write.mode("append").parquet(src)
    history_stream.run_history_stream(spark, src, root, ws.table("ckpt"))
    spark.createDataFrame(rows[3:], SNAPSHOT_FEED).coalesce(1).write.mode("append").parquet(src)
    history_stream.run_history_stream(spark, src, root, ws.table("ckpt"))
    got = sorted(read_history(spark, root).drop("student_sk").collect(), key=repr)
    batch, _ = history.merge_history(spark, history.parse_calls(spark.createDataFrame(rows, SNAPSHOT_FEED)),
                                     history.empty_history(spark), history.CONTIGUOUS)
    assert got == sorted(batch.drop("student_sk").collect(), key=repr)
    quarantined = spark.read.parquet(f"{root}/quarantine").select("feed_id", "reason").collect()
    assert sorted(tuple(r) for r in quarantined) == [(4, "bad_date"), (5, "duplicate_key")]
