"""The calendar and text functions under names that SQL text can call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.functions.dates import business_day_calendar, date_dimension

_AGE = """
CREATE OR REPLACE TEMPORARY FUNCTION age_in_years(birth DATE, as_of DATE) RETURNS INT
RETURN year(as_of) - year(birth)
     - CASE WHEN add_months(birth, 12 * (year(as_of) - year(birth))) > as_of THEN 1 ELSE 0 END
"""

_DATES = """
CREATE OR REPLACE TEMPORARY FUNCTION dates_between(first DATE, last DATE) RETURNS TABLE (full_date DATE)
RETURN SELECT explode(sequence(first, greatest(first, last)))
"""

_ITEMS = r"""
CREATE OR REPLACE TEMPORARY FUNCTION list_items(list STRING, delimiter STRING) RETURNS TABLE (ordinal INT, value STRING)
RETURN SELECT pos + 1, item FROM (
  SELECT posexplode(filter(transform(
    split(list, concat(r'\Q', replace(delimiter, r'\E', r'\E\\E\Q'), r'\E'), -1), x -> trim(x)), x -> x <> '')) AS (pos, item))
"""


def register_functions(spark: SparkSession, holidays: DataFrame, start, end) -> None:
    """Make four functions callable in this session's SQL.

    ``business_days_between(first, last)`` counts working days, both ends
    included, within the calendar from ``start`` to ``end``; 0 for null or
    reversed bounds. ``age_in_years(birth, as_of)`` gives whole years.
    ``dates_between(first, last)`` and ``list_items(list, delimiter)`` are
    tables, to be called with LATERAL. All agree with the functions for
    DataFrames. Holidays are those known at the time of the call.
    """
    calendar = business_day_calendar(date_dimension(spark, start, end), holidays)
    # One number for each day of the calendar, whose bounds are fixed.
    days = calendar.orderBy("full_date").collect()
    before = [r["working_before"] for r in days] + [days[-1]["working_before"] + int(days[-1]["is_working"])]
    day = lambda bound: f"datediff({bound}, DATE'{days[0]['full_date']}')"
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION business_days_between(first DATE, last DATE) RETURNS INT
RETURN coalesce(greatest(0,
  get(array({", ".join(map(str, before))}), greatest(0, least({len(days)}, {day("last")} + 1)))
  - get(array({", ".join(map(str, before))}), greatest(0, least({len(days)}, {day("first")})))), 0)
* CASE WHEN first IS NULL OR last IS NULL THEN 0 ELSE 1 END
""")
    for function in (_AGE, _DATES, _ITEMS):
        spark.sql(function)
