"""Duplicate, orphan and rule checks, and KPI edge cases, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gatehouse.operators import kpi, quality

D = dt.date


def test_duplicates_group_nulls_and_order(spark):
    # Addresses are made up for the test.
    df = spark.createDataFrame([("dup@x.com",), ("dup@x.com",), ("unique@x.com",), (None,), (None,)], "email string")
    got = [tuple(r) for r in quality.find_duplicates(df, " email, ").collect()]
    assert got == [(None, 2), ("dup@x.com", 2)]


def test_orphans_count_nulls(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "fk long")
    parent = spark.createDataFrame([(1,)], "pk long")
    assert [tuple(r) for r in quality.find_orphans(child, "fk", parent, "pk").collect()] == [(9, 2), (None, 1)]


def test_constraint_rules(spark):
    df = spark.createDataFrame([(1, "ab", 5), (1, "abc", -1), (None, None, None), (2, "ab", 3)], "id long, code string, amt int")
    parent = spark.createDataFrame([(5,), (3,)], "v int")
    rules = quality.Rules(not_null=["id"], max_length={"code": 2}, checks={"amt_non_negative": F.col("amt") >= 0},
                          primary_key=["id"], unique=[["code"]], foreign_keys={"amt": (parent, "v")})
    got = {r.rule: r.violations for r in quality.check_constraints(df, rules).collect()}
    assert got == {"not_null:id": 1, "max_length:code": 1, "check:amt_non_negative": 1, "primary_key:id": 3,
                   "unique:code": 2, "foreign_key:amt": 1}


def test_checked_load_names_every_broken_rule_and_keeps_all_rows(spark, tmp_path):
    rows = [(1, "ab", 5), (1, "abc", -1), (None, None, None), (2, "ab", 3), (4, "x", 5)]
    df = spark.createDataFrame(rows, "id long, code string, amt int")
    parent = spark.createDataFrame([(5,), (5,), (3,)], "v int")
    rules = quality.Rules(not_null=["id"], max_length={"code": 2}, checks={"amt_non_negative": F.col("amt") >= 0},
                          primary_key=["id"], unique=[["code"]], foreign_keys={"amt": (parent, "v")})
    accepted, rejected = quality.load_checked(df, rules, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert [tuple(r) for r in accepted.collect()] == [(4, "x", 5)]
    assert sorted((r.id or 0, r.code or "", r.broken_rules) for r in rejected.collect()) == [
        (0, "", ["not_null:id", "primary_key:id"]), (1, "ab", ["primary_key:id", "unique:code"]),
        (1, "abc", ["check:amt_non_negative", "foreign_key:amt", "max_length:code", "primary_key:id"]), (2, "ab", ["unique:code"]),
    ]
    assert all(r.violations == 0 for r in quality.check_constraints(accepted, rules).collect())


def invoices(spark, rows):
    return spark.createDataFrame(
        [(i, 1, d, due, Decimal(a), Decimal(b)) for i, (d, due, a, b) in enumerate(rows, start=1)],
        "invoice_id long, user_id long, invoice_date date, due_date date, amount decimal(18,2), balance decimal(18,2)",
    )


def test_aging_bucket_edges(spark):
    as_of = D(2026, 7, 31)
    lags = [-5, 30, 31, 60, 61, 90, 91]
    inv = invoices(spark, [(as_of, as_of - dt.timedelta(days=n), "10.00", "1.00") for n in lags] + [(as_of, as_of, "5.00", "0.00")])
    got = [(r.bucket, r.invoice_count) for r in kpi.aging_buckets(inv, as_of).collect()]
    assert got == [("0-30", 2), ("31-60", 2), ("61-90", 2), ("90+", 1)]


def test_collection_rate_with_no_invoices_in_range(spark):
    inv = invoices(spark, [(D(2020, 1, 1), D(2020, 2, 1), "10.00", "1.00")])
    r = kpi.collection_rate(inv, D(2025, 8, 1), D(2026, 7, 31)).first()
    assert (r.invoiced, r.collected, r.outstanding_balance, r.collection_pct) == (None, None, None, None)
    r2 = kpi.collection_rate(invoices(spark, [(D(2026, 1, 1), D(2026, 2, 1), "0.00", "0.00")]), D(2025, 8, 1), D(2026, 7, 31)).first()
    assert r2.collection_pct == Decimal("0.00")
