"""The daily table: partition replacement, closing twice, and re-closing late days."""

from __future__ import annotations

import datetime as dt
import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import attendance, visits
from gatehouse.plans import attendance as jobs
from gatehouse.plans.common import SPAN_END, SPAN_START, table
from gatehouse.workspace import Workspace

D, T = dt.date, dt.datetime


def test_closing_replaces_only_its_dates_and_twice_changes_nothing(spark):
    facts = spark.createDataFrame(
        [(1, T(2026, 5, 10, 9, 0, 0), "G", "IN"), (1, T(2026, 5, 11, 9, 0, 0), "G", "IN")],
        "user_id long, punch_at timestamp_ntz, device_id string, direction string",
    )
    users = spark.createDataFrame([(1, True), (2, True)], "user_id long, is_active boolean")
    ws = Workspace(spark)
    path = ws.table("daily")
    attendance.write_daily(attendance.close_days(facts, users, "2026-05-10", "2026-05-11"), path)
    first = sorted(map(tuple, attendance.read_daily(spark, path).collect()), key=repr)
    attendance.write_daily(attendance.close_days(facts, users, "2026-05-10", "2026-05-11"), path)
    assert sorted(map(tuple, attendance.read_daily(spark, path).collect()), key=repr) == first
    # Re-close 11 May without its punch: only that date changes.
    attendance.write_daily(attendance.close_days(facts.filter(F.col("punch_at") < T(2026, 5, 11)), users,
                                                 "2026-05-11", "2026-05-11"), path)
    after = {(r.user_id, r.attendance_date): r.status for r in attendance.read_daily(spark, path).collect()}
    assert after[(1, D(2026, 5, 10))] == "half-day" and after[(1, D(2026, 5, 11))] == "absent"
    assert len(after) == 4


def test_reclose_of_late_days_catches_up_with_a_full_close(spark, sf001):
    imported, path, batches = jobs._nightly(spark, sf001)
    late = attendance.late_facts(imported.facts(), batches).filter(
        F.col("attendance_date").between(F.lit(SPAN_START), F.lit(SPAN_END))
    )
    before = attendance.read_daily(spark, path).checkpoint(eager=True)
    full = attendance.close_days(imported.facts(), table(spark, sf001, "dim_user"), SPAN_START, SPAN_END)
    assert before.exceptAll(full).count() > 0
    jobs.reclose(spark, imported, table(spark, sf001, "dim_user"), late, path)
    after = attendance.read_daily(spark, path)
    assert after.exceptAll(full).count() == 0 and full.exceptAll(after).count() == 0
    untouched = before.join(late, "attendance_date", "left_anti").select(*after.columns)
    assert untouched.exceptAll(after).count() == 0


@pytest.mark.parametrize(("busy", "exchanges"), [(0, 1), (300, 3)])
def test_visits_pair_each_in_with_the_next_out_and_cut_only_busy_cards_into_days(spark, busy, exchanges):
    rng, rows = random.Random(7), set()
    for user in range(60):
        for _ in range(10 + busy * (user == 0)):
            at = T(2026, 5, rng.randint(1, 28), rng.randint(0, 23), rng.choice([0, 30]))
            rows.add((user, at, rng.choice(["G1", "G2"]), rng.choice(["IN", "OUT"]), at.date()))
    facts = spark.createDataFrame(sorted(rows), "user_id long, punch_at timestamp_ntz, device_id string, direction string, punch_date date")
    expected = []
    for a, b in pairwise(sorted(rows, key=lambda r: (r[0], r[1], r[3], r[2]))):
        if a[0] == b[0] and (a[3], b[3]) == ("IN", "OUT"):
            expected.append((a[0], a[1], b[1], a[2], b[2], int((b[1] - a[1]).total_seconds() // 60)))
    found = visits.visits(facts)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    # Ordinary cards are shuffled and sorted once, by user; a busy one also by day, and again for its days' ends.
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(set(re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan))) == exchanges


def test_peaks_are_found_with_the_visits_made_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    at = lambda day, hour: T(2026, 5, day, hour)
    rows = [(at(1, 9), at(1, 12)), (at(1, 10), at(3, 8)), (at(1, 12), at(1, 13)), (at(2, 5), at(2, 5))]
    stays = spark.createDataFrame(rows, "in_at timestamp_ntz, out_at timestamp_ntz").coalesce(1)
    peaks = visits.peak_occupancy(stays.mapInArrow(counted, stays.schema))
    expected = [(D(2026, 5, 1), 2, at(1, 10)), (D(2026, 5, 2), 1, at(2, 0)), (D(2026, 5, 3), 1, at(3, 0))]
    assert sorted(map(tuple, peaks.collect())) == expected
    assert seen.value == len(rows)
