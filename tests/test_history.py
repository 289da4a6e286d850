"""Type 2 history merges on small snapshot calls built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from gatehouse.operators import history
from gatehouse.schemas import SNAPSHOT_FEED

D = dt.date


def feed(spark, calls):
    """One feed row per call; each call is a list of (key, name, program, section, date). Made up for the test."""
    rows = []
    for i, snaps in enumerate(calls, start=1):
        payload = json.dumps([
            {"external_ref": k, "full_name": n, "program_code": p, **({"section": s} if s is not None else {}),
             "effective_from": d} for k, n, p, s, d in snaps
        ])
        rows.append((i, dt.datetime(2026, 1, 1) + dt.timedelta(days=i), "test", payload))
    return spark.createDataFrame(rows, SNAPSHOT_FEED)


def merge(spark, calls, mode):
    hist, outcomes = history.merge_history(spark, history.parse_calls(feed(spark, calls)), history.empty_history(spark), mode)
    rows = sorted(((r.section, r.effective_from, r.effective_to, r.is_current, r.version_no) for r in hist.collect()),
                  key=repr)
    return rows, {r.feed_id: (r.outcome, r.reason) for r in outcomes.collect()}, hist


def snap(section, date):
    return ("K17", "Noor Idris", "PG-LAW", section, date)


BASE = [[snap("A", "2026-01-01")], [snap("B", "2026-04-01")]]
OPEN = D(9999, 12, 31)


@pytest.mark.parametrize("mode", [history.LITERAL, history.CONTIGUOUS])
def test_new_key_noop_and_change(spark, mode):
    rows, _, _ = merge(spark, [[snap("A", "2026-01-01")]], mode)
    assert rows == [("A", D(2026, 1, 1), OPEN, True, 1)]
    rows, _, _ = merge(spark, [[snap("A", "2026-01-01")], [snap("A", "2026-01-01")]], mode)
    assert len(rows) == 1
    rows, _, _ = merge(spark, BASE, mode)
    assert rows == sorted([("A", D(2026, 1, 1), D(2026, 3, 31), False, 1), ("B", D(2026, 4, 1), OPEN, True, 2)], key=repr)


def test_late_correction_literal_and_contiguous(spark):
    calls = BASE + [[snap("C", "2026-02-15")]]
    lit, _, _ = merge(spark, calls, history.LITERAL)
    assert ("A", D(2026, 1, 1), D(2026, 3, 31), False, 1) in lit
    assert ("C", D(2026, 2, 15), D(2026, 3, 31), False, 3) in lit
    con, _, _ = merge(spark, calls, history.CONTIGUOUS)
    assert ("A", D(2026, 1, 1), D(2026, 2, 14), False, 1) in con
    assert ("C", D(2026, 2, 15), D(2026, 3, 31), False, 3) in con


def test_change_after_late_row_numbers(spark):
    calls = BASE + [[snap("C", "2026-02-15")], [snap("D", "2026-06-01")]]
    lit, _, _ = merge(spark, calls, history.LITERAL)
    assert ("B", D(2026, 4, 1), D(2026, 5, 31), False, 2) in lit
    assert ("D", D(2026, 6, 1), OPEN, True, 3) in lit
    con, _, _ = merge(spark, calls, history.CONTIGUOUS)
    assert ("D", D(2026, 6, 1), OPEN, True, 4) in con


def test_two_late_rows_in_one_call(spark):
    calls = BASE + [[snap("C", "2026-02-01"), snap("D", "2026-03-01")]]
    lit, _, _ = merge(spark, calls, history.LITERAL)
    assert ("C", D(2026, 2, 1), D(2026, 3, 31), False, 3) in lit and ("D", D(2026, 3, 1), D(2026, 3, 31), False, 3) in lit
    con, _, _ = merge(spark, calls, history.CONTIGUOUS)
    assert con == sorted([
        ("A", D(2026, 1, 1), D(2026, 1, 31), False, 1),
        ("B", D(2026, 4, 1), OPEN, True, 2),
        ("C", D(2026, 2, 1), D(2026, 2, 28), False, 3),
        ("D", D(2026, 3, 1), D(2026, 3, 31), False, 4),
    ], key=repr)


@pytest.mark.parametrize("mode", [history.LITERAL, history.CONTIGUOUS])
def test_change_on_current_start_and_ignored_same_start(spark, mode):
    rows, _, _ = merge(spark, BASE + [[snap("C", "2026-04-01")]], mode)
    assert ("B", D(2026, 4, 1), D(2026, 3, 31), False, 2) in rows and ("C", D(2026, 4, 1), OPEN, True, 3) in rows
    rows, _, _ = merge(spark, BASE + [[snap("C", "2026-01-01")]], mode)
    assert len(rows) == 2


@pytest.mark.parametrize("mode", [history.LITERAL, history.CONTIGUOUS])
def test_failed_calls_change_nothing(spark, mode):
    calls = BASE + [
        [snap("C", "2026-05-01"), snap("D", "2026-06-01")],  # two changes of one key
        [snap("E", "2026-02-30")],  # impossible date
        [("S2", "Bo", "PG-LAW", None, "2026-01-01"), ("S2", "Bo", "PG-LAW", "X", "2026-01-02")],  # two new rows of one key
        [("S3", "Cy", "PG-LAW", None, "2026-01-01")],
    ]
    rows, outcomes, hist = merge(spark, calls, mode)
    assert outcomes == {1: ("applied", None), 2: ("applied", None), 3: ("failed", "duplicate_key"),
                        4: ("failed", "bad_date"), 5: ("failed", "duplicate_key"), 6: ("applied", None)}
    assert sorted(r.external_ref for r in hist.collect()) == ["K17", "K17", "S3"]


def test_a_failed_call_does_not_block_a_later_one(spark):
    # Call 2 fails (two new snapshots of S2), so S2 is still new at call 3, whose
    # two S2 snapshots then fail it too; call 4 then brings S2 in.
    calls = [
        [("S1", "A", "P", None, "2026-01-01")],
        [("S2", "B", "P", None, "2026-01-01"), ("S2", "B", "P", "x", "2026-01-02"), ("S1", "A", "Q", None, "2026-02-01")],
        [("S2", "B", "P", None, "2026-01-05"), ("S2", "B", "P", "y", "2026-01-06")],
        [("S2", "B", "P", None, "2026-01-07")],
    ]
    _, outcomes, hist = merge(spark, calls, history.CONTIGUOUS)
    assert [outcomes[i][0] for i in range(1, 5)] == ["applied", "failed", "failed", "applied"]
    assert sorted((r.external_ref, r.version_no) for r in hist.collect()) == [("S1", 1), ("S2", 1)]


def test_contiguous_laws_on_the_feed(spark, sf001):
    from gatehouse.plans.history import merge_student_history

    hist = merge_student_history(spark, sf001)
    breaches = {r.rule: r.violations for r in history.timeline_breaches(hist).collect()}
    assert breaches["multiple_current"] == 0 and breaches["overlap"] == 0 and breaches["repeated_version"] == 0
    assert hist.select("student_sk").distinct().count() == hist.count()


def test_as_of_lookup_skips_empty_intervals(spark):
    hist = spark.createDataFrame(
        [("S1", D(2026, 4, 1), D(2026, 3, 31), 2), ("S1", D(2026, 4, 1), OPEN, 3), ("S1", D(2026, 1, 1), D(2026, 3, 31), 1)],
        "external_ref string, effective_from date, effective_to date, version_no int",
    )
    facts = spark.createDataFrame([(1, "S1", D(2026, 4, 1)), (2, "S1", D(2026, 2, 1)), (3, "S9", D(2026, 2, 1))],
                                  "id int, external_ref string, d date")
    got = {r.id: r.version_no for r in history.as_of_join(facts, hist, "external_ref", "d", ["version_no"]).collect()}
    assert got == {1: 3, 2: 1, 3: None}


def test_snapshot_parsing_keeps_text_and_rejects_bad_dates(spark):
    payloads = [
        (1, '[{"external_ref":"S1 ","full_name":"Zoe\\u0308","program_code":"P","effective_from":"2026-01-01","extra":1}]'),
        (2, '[{"external_ref":"S2","full_name":"B","program_code":"P","effective_from":"2026-02-30"}]'),
        (3, '[{"external_ref":"S3","full_name":"C","program_code":"P","section":null,"effective_from":"2026-2-3"}]'),
    ]
    df = spark.createDataFrame([(i, dt.datetime(2026, 1, 1), "test", p) for i, p in payloads], SNAPSHOT_FEED)
    calls = history.parse_calls(df)
    assert {r.feed_id: r.reason for r in calls.collect()} == {1: None, 2: "bad_date", 3: "bad_date"}
    rows = history.snapshot_rows(calls).collect()
    assert [(r.feed_id, r.position, r.external_ref, r.full_name, r.section) for r in rows] == [
        (1, 1, "S1 ", "Zoë", None)
    ]


@pytest.mark.parametrize("mode", [history.LITERAL, history.CONTIGUOUS])
def test_failed_calls_do_not_reach_later_valid_ones(spark, mode):
    """Calls 2 and 3 fail; what call 3 says of Z must not make call 4 look like a duplicate. Made up for the test."""
    row = lambda key, section, date: (key, "Name", "P1", section, date)
    calls = [
        [row("K1", "a", "2026-01-01"), row("K2", "a", "2026-01-01"), row("Z", "z0", "2026-01-01")],
        [row("K1", "b", "2026-02-01"), row("K1", "c", "2026-02-02")],
        [row("K2", "b", "2026-02-01"), row("K2", "c", "2026-02-02"), row("Z", "z1", "2026-02-01")],
        [row("Z", "z0", "2026-03-01"), row("Z", "z2", "2026-03-02")],
    ]
    rows, outcomes, _ = merge(spark, calls, mode)
    assert [outcomes[i][0] for i in (1, 2, 3, 4)] == ["applied", "failed", "failed", "applied"]
    assert "z2" in {r[0] for r in rows} and "z1" not in {r[0] for r in rows}


@pytest.mark.parametrize("mode", [history.LITERAL, history.CONTIGUOUS])
def test_rounds_do_not_grow_with_the_number_of_failed_calls(spark, mode, monkeypatch):
    """In each of 12 unrelated groups a call fails and saves the one after it from failing. Made up for the test."""
    folds, fold = [], history.fold_calls
    monkeypatch.setattr(history, "fold_calls", lambda *args: folds.append(1) or fold(*args))
    calls = []
    for g in range(12):
        row = lambda key, section, date: (f"{key}{g}", "Name", "P1", section, date)
        calls += [
            [row("K", "a", "2026-01-01"), row("Z", "z0", "2026-01-01")],
            [row("K", "b", "2026-02-01"), row("K", "c", "2026-02-02"), row("Z", "z1", "2026-02-01")],
            [row("Z", "z0", "2026-03-01"), row("Z", "z2", "2026-03-02")],
        ]
    _, outcomes, hist = merge(spark, calls, mode)
    assert [outcomes[i][0] for i in range(1, 37)] == ["applied", "failed", "applied"] * 12
    assert hist.count() == 48
    assert len(folds) <= 4
