"""Functions called in SQL text give what the functions for DataFrames give."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatehouse.functions import age_in_years, business_day_calendar, date_dimension, expand_date_range, split_to_rows, with_business_days
from gatehouse.functions.sql import register_functions

D = dt.date
START, END = D(2025, 1, 1), D(2026, 12, 31)


@pytest.fixture
def holidays(spark):
    holidays = spark.createDataFrame([(D(2025, 1, 1),), (D(2025, 1, 1),), (D(2025, 1, 4),), (D(2026, 12, 31),)], "holiday_date date")
    register_functions(spark, holidays, START, END)
    return holidays


@pytest.fixture
def spans(spark):
    rows = [(D(2025, 1, 1), D(2025, 1, 7)), (D(2024, 12, 1), D(2027, 3, 1)), (D(2025, 2, 3), D(2025, 2, 1)), (None, D(2025, 2, 1)),
            (D(2025, 2, 1), None), (D(2020, 1, 1), D(2020, 2, 1)), (D(2027, 1, 1), D(2027, 2, 1)), (D(2024, 2, 29), D(2025, 2, 28)),
            (D(2026, 12, 31), D(2026, 12, 31))]
    return spark.createDataFrame(rows, "a date, b date")


def rows(df):
    return sorted(map(str, df.collect()))


def test_dates(spark, holidays, spans):
    calendar = business_day_calendar(date_dimension(spark, START, END), holidays)
    want = with_business_days(spans, "a", "b", calendar, START, END, "n").select("a", "b", "n", age_in_years(F.col("a"), F.col("b")).alias("y"))
    got = spark.sql("SELECT a, b, business_days_between(a, b) AS n, age_in_years(a, b) AS y FROM {spans}", spans=spans)
    assert rows(got) == rows(want)
    got = spark.sql("SELECT a, b, full_date FROM {spans}, LATERAL dates_between(a, b)", spans=spans)
    assert rows(got) == rows(expand_date_range(spans, "a", "b"))


@pytest.mark.parametrize("delimiter", [",", ".", "|", "\\E"])
def test_lists(spark, holidays, delimiter):
    texts = [" a ", "", "b.c", " ", "d|e", "f,g"]
    lists = spark.createDataFrame([(delimiter.join(texts),), ("",), (None,)], "items string")
    got = spark.sql("SELECT ordinal, value FROM {lists}, LATERAL list_items(items, :d)", args={"d": delimiter}, lists=lists)
    assert rows(got) == rows(split_to_rows(lists, "items", delimiter))
