"""Calendar, hash, text and status functions on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gatehouse.functions import dates, hashing, numeric, text
from gatehouse.operators import attendance

D = dt.date
T = dt.datetime


def test_row_hash_matches_utf16le_vectors(spark):
    df = spark.createDataFrame([("1", "2026-05-10 09:00:00", "DEV-A", "IN")], "a string, b string, c string, d string")
    got = df.select(hashing.row_hash(*[F.col(c) for c in "abcd"])).first()[0]
    assert got == "333389e777a98b914bbedd6020390363326c0849958a84687b68077a195c52da"
    df2 = spark.createDataFrame([("Alice", "BTC", "A")], "n string, p string, s string")
    got2 = df2.select(hashing.row_hash(F.col("n"), F.col("p"), F.col("s"))).first()[0]
    assert got2 == "11c77255be6761003c3ea4949053b3d207831bcf5b56cde4d3457d005aaef691"


def test_week_of_year_starts_on_sunday(spark):
    cal = dates.date_dimension(spark, "2027-01-01", "2028-12-31")
    weeks = {r.full_date: r.week_of_year for r in cal.filter(F.col("full_date").isin(D(2027, 1, 1), D(2027, 1, 3), D(2028, 12, 31))).collect()}
    assert weeks == {D(2027, 1, 1): 1, D(2027, 1, 3): 2, D(2028, 12, 31): 54}
    row = cal.filter(F.col("full_date") == D(2027, 1, 3)).first()
    assert (row.day_of_week, row.day_name, row.is_weekend, row.month_name, row.date_id) == (1, "Sunday", True, "January", 20270103)


def test_date_range_always_emits_start(spark):
    df = spark.createDataFrame([(1, D(2026, 1, 3), D(2026, 1, 1)), (2, D(2026, 1, 1), None), (3, D(2026, 1, 1), D(2026, 1, 3))],
                               "k int, a date, b date")
    rows = sorted((r.k, r.full_date) for r in dates.expand_date_range(df, "a", "b").collect())
    assert rows == [(1, D(2026, 1, 3)), (2, D(2026, 1, 1)), (3, D(2026, 1, 1)), (3, D(2026, 1, 2)), (3, D(2026, 1, 3))]


def test_business_days_april_with_a_holiday(spark):
    cal = dates.date_dimension(spark, "2026-01-01", "2026-12-31")
    hol = spark.createDataFrame([(D(2026, 4, 14), "Made-up holiday", False)], "holiday_date date, holiday_name string, is_public boolean")
    wc = dates.business_day_calendar(cal, hol)
    df = spark.createDataFrame(
        [(1, D(2026, 4, 1), D(2026, 4, 30)), (2, D(2026, 4, 30), D(2026, 4, 1)), (3, None, D(2026, 4, 1)),
         (4, D(2025, 12, 1), D(2026, 1, 2)), (5, D(2026, 4, 14), D(2026, 4, 14))],
        "k int, a date, b date",
    )
    got = {r.k: r.business_days for r in dates.with_business_days(df, "a", "b", wc, "2026-01-01", "2026-12-31").collect()}
    # 1 and 2 January 2026 are Thursday and Friday; days before the calendar do not count.
    assert got == {1: 21, 2: 0, 3: 0, 4: 2, 5: 0}


def test_age_counts_leap_day_on_28_february(spark):
    df = spark.createDataFrame([(D(2024, 2, 29), D(2025, 2, 27)), (D(2024, 2, 29), D(2025, 2, 28)), (None, D(2025, 1, 1)),
                                (D(2000, 7, 31), D(2026, 7, 31)), (D(2000, 8, 1), D(2026, 7, 31))], "b date, a date")
    got = [r[0] for r in df.select(dates.age_in_years(F.col("b"), F.col("a"))).collect()]
    assert got == [0, 1, None, 26, 25]


def test_split_is_literal_trims_spaces_only_and_numbers_kept_items(spark):
    df = spark.createDataFrame([(1, " a , ,b"), (2, None), (3, " , "), (4, "x.y|\tz\t, w"), (5, "a.b")], "k int, s string")
    got = sorted((r.k, r.ordinal, r.value) for r in text.split_to_rows(df, "s", ",", keep=["k"]).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (4, 1, "x.y|\tz\t"), (4, 2, "w"), (5, 1, "a.b")]
    dots = sorted((r.k, r.value) for r in text.split_to_rows(df.filter("k = 5"), "s", ".", keep=["k"]).collect())
    assert dots == [(5, "a"), (5, "b")]


def test_daily_status_rules(spark):
    day = D(2026, 5, 10)

    def at(h, m, s):
        return T(2026, 5, 10, h, m, s)

    cases = [
        (1, at(9, 0, 0), at(17, 30, 0), 510, "present"),
        (2, at(9, 0, 59), at(13, 0, 0), 240, "present"),
        (3, at(9, 0, 0), at(12, 59, 59), 239, "half-day"),
        (4, at(10, 30, 0), at(17, 0, 0), 390, "present"),
        (5, at(10, 30, 1), at(17, 0, 0), 390, "late"),
        (6, at(11, 0, 0), at(12, 0, 0), 60, "half-day"),
        (7, at(17, 0, 0), at(9, 0, 0), -480, "half-day"),
        (8, at(9, 0, 0), None, None, "half-day"),
        (9, None, at(17, 0, 0), None, "absent"),
    ]
    days = spark.createDataFrame([(c[0], day, c[1], c[2]) for c in cases],
                                 "user_id long, attendance_date date, first_in timestamp_ntz, last_out timestamp_ntz")
    got = {r.user_id: (r.duration_minutes, r.status) for r in attendance.classify_days(days).collect()}
    assert got == {c[0]: (c[3], c[4]) for c in cases}


def test_close_splits_night_shifts_and_fills_active_users(spark):
    facts = spark.createDataFrame(
        [(1, T(2026, 5, 10, 22, 0, 0), "G", "IN"), (1, T(2026, 5, 11, 6, 0, 0), "G", "OUT"),
         (3, T(2026, 5, 10, 9, 0, 0), "G", "IN")],
        "user_id long, punch_at timestamp_ntz, device_id string, direction string",
    )
    users = spark.createDataFrame([(1, True), (2, True), (3, False), (4, False)], "user_id long, is_active boolean")
    rows = attendance.close_days(facts, users, "2026-05-10", "2026-05-11").collect()
    got = {(r.user_id, r.attendance_date): (r.first_in is not None, r.last_out is not None, r.status) for r in rows}
    assert got == {
        (1, D(2026, 5, 10)): (True, False, "half-day"),
        (1, D(2026, 5, 11)): (False, True, "absent"),
        (2, D(2026, 5, 10)): (False, False, "absent"),
        (2, D(2026, 5, 11)): (False, False, "absent"),
        (3, D(2026, 5, 10)): (True, False, "half-day"),
    }


def test_percent_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 8), (0, 0), (2, 3), (1, 200), (None, 5)], "a long, b long")
    got = [r[0] for r in df.select(numeric.percent(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("12.50"), Decimal("0.00"), Decimal("66.67"), Decimal("0.50"), None]


def test_percent_rounds_once(spark):
    df = spark.sql("SELECT 49999999L AS a, 1000000000000L AS b UNION ALL SELECT 50000000L, 1000000000000L UNION ALL SELECT -1L, 8L")
    got = sorted(str(r[0]) for r in df.select(numeric.percent(F.col("a"), F.col("b"))).collect())
    assert got == ["-12.50", "0.00", "0.01"]
