"""Row-level audit and applying change sets."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import audit
from gatehouse.plans.changes import audit_program_changes, audit_user_changes, upsert_users_from_changes
from gatehouse.plans.common import table
from gatehouse.schemas import DIM_PROGRAM, DIM_USER

D, T = dt.date, dt.datetime


def users(spark, rows):
    return spark.createDataFrame(rows, DIM_USER)


def row(uid, name, email=None, active=True):
    return (uid, f"STU{uid:05d}", name, "student", email, None, 1, D(2024, 2, 29), active, T(2024, 1, 1, 8, 0, 0),
            T(2024, 6, 1, 9, 30, 15))


def test_audit_ops_images_and_round_trip(spark):
    # Names and addresses below are made up for the test.
    before = users(spark, [row(1, "Ana"), row(2, "Bo", "b@x.org"), row(3, "Cy ")])
    after = users(spark, [row(1, "Ana"), row(2, "Bo", None), row(3, "Cy"), row(4, "Deé")])
    ch = audit.audit_changes(before, after, ["user_id"])
    got = {r.user_id: r for r in ch.collect()}
    assert {k: v.op for k, v in got.items()} == {2: "U", 3: "U", 4: "I"}
    assert got[4].before_json is None and got[4].pk_json == '{"user_id":4}'
    img = json.loads(got[2].after_json)
    assert "email" not in img and img["joined_on"] == "2024-02-29" and img["created_at"] == "2024-01-01T08:00:00"
    assert img["is_active"] is True
    merged = audit.apply_changes(before, ch, ["user_id"], DIM_USER)
    assert sorted(merged.collect()) == sorted(after.collect())
    again = audit.apply_changes(merged, ch, ["user_id"], DIM_USER)
    assert sorted(again.collect()) == sorted(after.collect())
    deleted = audit.audit_changes(after, before, ["user_id"])
    assert {r.user_id: r.op for r in deleted.collect()}[4] == "D"


def test_audit_needs_a_key(spark):
    df = users(spark, [row(1, "Ana")])
    with pytest.raises(ValueError):
        audit.audit_changes(df, df, [])


def test_user_extracts_round_trip(spark, sf001):
    rows = audit_user_changes(spark, sf001)
    assert rows.filter(F.col("op").isin("I", "U", "D")).count() == rows.count() > 0
    merged = upsert_users_from_changes(spark, sf001)
    assert sorted(merged.collect()) == sorted(table(spark, sf001, "dim_user").collect())


def test_program_changes_turn_the_old_extract_into_the_new(spark, sf001):
    rows = audit_program_changes(spark, sf001)
    assert {r.op for r in rows.select("op").distinct().collect()} == {"I", "U", "D"}
    merged = audit.apply_changes(table(spark, sf001, "dim_program_prev"), rows, ["program_id"], DIM_PROGRAM)
    assert sorted(merged.collect()) == sorted(table(spark, sf001, "dim_program").collect())
