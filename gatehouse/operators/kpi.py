"""Attendance and receivables KPIs and the two reporting views.

Date bounds are inclusive. Percentages are exact decimals rounded half up to
two places, 0 when the denominator is 0. Aggregation happens before joins
wherever a join would otherwise multiply fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.numeric import percent

MONEY_SUM = "decimal(28,2)"
# Aging buckets by days past due, in report order.
AGING_BUCKETS = ["0-30", "31-60", "61-90", "90+"]


def _in_range(col: str, start, end):
    return F.col(col).between(F.lit(start), F.lit(end))


def working_days(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar days that are Monday to Friday and not a holiday date, public or not."""
    hol = holidays.select(F.col("holiday_date").alias("full_date")).distinct()
    return calendar.filter(F.col("is_business_day")).join(F.broadcast(hol), "full_date", "left_anti")


def absenteeism(daily: DataFrame, users: DataFrame, calendar: DataFrame, holidays: DataFrame, start, end) -> DataFrame:
    """Headline absenteeism over ``start``..``end``: one row.

    ``expected_records`` is working days times users active now;
    ``absent_records`` counts every absent row in range, weekends, holidays
    and inactive users included, so the rate can pass 100. The three counts
    come from one global aggregation over a union, without joins.
    """
    wd = working_days(calendar.filter(_in_range("full_date", start, end)), holidays).select(F.lit("w").alias("_k"))
    active = users.filter(F.col("is_active")).select(F.lit("u").alias("_k"))
    absent = daily.filter(_in_range("attendance_date", start, end) & (F.col("status") == "absent")).select(
        F.lit("a").alias("_k")
    )
    counts = wd.unionByName(active).unionByName(absent).agg(
        F.count_if(F.col("_k") == "w").cast("int").alias("working_days"),
        F.count_if(F.col("_k") == "u").alias("active_users"),
        F.count_if(F.col("_k") == "a").alias("absent_records"),
    )
    return counts.select(
        F.lit(start).alias("from_date"),
        F.lit(end).alias("to_date"),
        "working_days",
        "active_users",
        (F.col("working_days") * F.col("active_users")).cast("long").alias("expected_records"),
        "absent_records",
    ).withColumn("absenteeism_pct", percent(F.col("absent_records"), F.col("expected_records")))


def monthly_absenteeism(daily: DataFrame, active_users: int, months: DataFrame, calendar: DataFrame,
                        holidays: DataFrame) -> DataFrame:
    """The headline absenteeism row for every month of ``months``, in one job."""
    first, last = F.min("month_start"), F.max("month_end")
    bounds = months.agg(first.alias("lo"), last.alias("hi")).first()
    wd = working_days(calendar.filter(_in_range("full_date", bounds["lo"], bounds["hi"])), holidays).groupBy(
        F.trunc("full_date", "month").alias("month_start")
    ).agg(F.count(F.lit(1)).cast("int").alias("working_days"))
    absent = (
        daily.filter(_in_range("attendance_date", bounds["lo"], bounds["hi"]) & (F.col("status") == "absent"))
        .groupBy(F.trunc("attendance_date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("absent_records"))
    )
    j = months.join(F.broadcast(wd), "month_start", "left").join(absent, "month_start", "left")
    wdc = F.coalesce(F.col("working_days"), F.lit(0)).cast("int")
    expected = (wdc * F.lit(active_users)).cast("long")
    return j.select(
        F.col("month_start").alias("from_date"),
        F.col("month_end").alias("to_date"),
        wdc.alias("working_days"),
        F.lit(active_users).cast("long").alias("active_users"),
        expected.alias("expected_records"),
        F.coalesce(F.col("absent_records"), F.lit(0)).cast("long").alias("absent_records"),
    ).withColumn("absenteeism_pct", percent(F.col("absent_records"), F.col("expected_records")))


def absenteeism_by_program(daily: DataFrame, users: DataFrame, programs: DataFrame, start, end) -> DataFrame:
    """Absenteeism per program for active users, highest first, ties by code.

    A user without daily rows in range still adds one joined row, as a left
    join does. Daily rows are reduced to one row per user before the join.
    """
    per_user = (
        daily.filter(_in_range("attendance_date", start, end))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("status") == "absent").alias("_absent"))
    )
    u = users.filter(F.col("is_active")).select("user_id", "program_id").join(
        programs.select("program_id", "program_code", "program_name"), "program_id"
    )
    j = u.join(per_user, "user_id", "left")
    agg = j.groupBy("program_code", "program_name").agg(
        F.countDistinct("user_id").alias("users_in_program"),
        F.sum(F.coalesce(F.col("_absent"), F.lit(0))).cast("long").alias("absences"),
        F.sum(F.greatest(F.coalesce(F.col("_rows"), F.lit(0)), F.lit(1))).cast("long").alias("_joined"),
    )
    out = agg.withColumn("absenteeism_pct", percent(F.col("absences"), F.col("_joined"))).drop("_joined")
    return out.orderBy(F.col("absenteeism_pct").desc(), F.col("program_code").asc())


def _collection_measures(invoices: DataFrame):
    return [
        F.sum("amount").cast(MONEY_SUM).alias("invoiced"),
        F.sum(F.col("amount") - F.col("balance")).cast(MONEY_SUM).alias("collected"),
        F.sum("balance").cast(MONEY_SUM).alias("outstanding_balance"),
    ]


def _collection_pct():
    return percent(F.col("collected"), F.col("invoiced"))


def collection_rate(invoices: DataFrame, start, end) -> DataFrame:
    """Collection headline for invoices dated in range; NULL measures when there are none.

    Status and payments are ignored, so cancelled invoices count.
    """
    agg = invoices.filter(_in_range("invoice_date", start, end)).agg(*_collection_measures(invoices))
    return agg.select(
        F.lit(start).alias("from_date"), F.lit(end).alias("to_date"), "invoiced", "collected", "outstanding_balance"
    ).withColumn("collection_pct", _collection_pct())


def monthly_collection_rate(invoices: DataFrame, months: DataFrame) -> DataFrame:
    """The collection headline for every month of ``months``."""
    bounds = months.agg(F.min("month_start").alias("lo"), F.max("month_end").alias("hi")).first()
    per_month = (
        invoices.filter(_in_range("invoice_date", bounds["lo"], bounds["hi"]))
        .groupBy(F.trunc("invoice_date", "month").alias("month_start"))
        .agg(*_collection_measures(invoices))
    )
    j = months.join(per_month, "month_start", "left")
    return j.select(
        F.col("month_start").alias("from_date"),
        F.col("month_end").alias("to_date"),
        "invoiced",
        "collected",
        "outstanding_balance",
    ).withColumn("collection_pct", _collection_pct())


def _aging_bucket(as_of: Column) -> Column:
    days = F.datediff(as_of, F.col("due_date"))
    return (
        F.when(days <= 30, F.lit(AGING_BUCKETS[0]))
        .when(days <= 60, F.lit(AGING_BUCKETS[1]))
        .when(days <= 90, F.lit(AGING_BUCKETS[2]))
        .otherwise(F.lit(AGING_BUCKETS[3]))
    )


def receivables_at(invoices: DataFrame, payments: DataFrame, dates: list[dt.date], date_col: str = "month_end") -> DataFrame:
    """Aging buckets as they stood at the end of each of a few ``dates``.

    Invoices keep only today's balance, so the payments made after a date are
    added back. They are summed per invoice for all dates at once before the
    join. Buckets without an open invoice are absent.
    """
    later = [F.sum(F.when(F.col("paid_at") >= F.lit(d + dt.timedelta(days=1)), F.col("amount"))) for d in dates]
    paid = payments.groupBy("invoice_id").agg(F.array(*later).alias("_paid_later"))
    moments = F.array(*[
        F.struct(F.lit(d).alias("date"), F.coalesce(F.get("_paid_later", F.lit(i)), F.lit(0)).alias("paid_later"))
        for i, d in enumerate(dates)
    ])
    rows = invoices.select("invoice_id", "invoice_date", "due_date", "balance").join(paid, "invoice_id", "left")
    rows = rows.withColumn("_at", F.explode(moments)).withColumn("_owed", F.col("balance") + F.col("_at.paid_later"))
    still_open = rows.filter((F.col("invoice_date") <= F.col("_at.date")) & (F.col("_owed") > 0))
    return still_open.groupBy(F.col("_at.date").alias(date_col), _aging_bucket(F.col("_at.date")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("_owed").cast(MONEY_SUM).alias("outstanding")
    )


def aging_buckets(invoices: DataFrame, as_of) -> DataFrame:
    """Open invoices by days past due as of ``as_of``; empty buckets are absent."""
    bucket = _aging_bucket(F.lit(as_of))
    agg = invoices.filter(F.col("balance") > 0).groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("balance").cast(MONEY_SUM).alias("outstanding")
    )
    order = F.array_position(F.array(*[F.lit(b) for b in AGING_BUCKETS]), F.col("bucket"))
    return agg.orderBy(order)


def top_outstanding(invoices: DataFrame, users: DataFrame, programs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` programs with the largest positive balances, numbered from 1."""
    per_user = invoices.filter(F.col("balance") > 0).groupBy("user_id").agg(F.sum("balance").alias("_bal"))
    j = per_user.join(users.select("user_id", "program_id"), "user_id").join(
        programs.select("program_id", "program_code", "program_name"), "program_id"
    )
    agg = j.groupBy("program_code", "program_name").agg(F.sum("_bal").cast(MONEY_SUM).alias("outstanding"))
    top = agg.orderBy(F.col("outstanding").desc(), F.col("program_code").asc()).limit(n)
    w = Window.orderBy(F.col("outstanding").desc(), F.col("program_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "program_code", "program_name", "outstanding")


def attendance_daily_view(daily: DataFrame, users: DataFrame, programs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily attendance flattened with user, program and calendar attributes.

    Days outside the calendar and rows of unknown users drop out; the program
    is optional.
    """
    cal = calendar.select(F.col("full_date").alias("attendance_date"), "day_name", "is_weekend")
    u = users.select("user_id", "external_ref", "full_name", "role", "program_id")
    p = programs.select("program_id", "program_code", "program_name")
    j = daily.join(u, "user_id").join(F.broadcast(cal), "attendance_date").join(p, "program_id", "left")
    return j.select(
        "attendance_date", "day_name", "is_weekend", "user_id", "external_ref", "full_name", "role",
        "program_code", "program_name", "first_in", "last_out", "duration_minutes", "status",
    )


def finance_summary(invoices: DataFrame, users: DataFrame, programs: DataFrame, as_of) -> DataFrame:
    """One finance line per user; invoices are summed per user before the join.

    A user without invoices has NULL measures and an age of 0; the age is
    negative before the due date.
    """
    open_ = F.col("balance") > 0
    per_user = invoices.groupBy("user_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("invoiced"),
        F.sum(F.col("amount") - F.col("balance")).cast(MONEY_SUM).alias("collected"),
        F.sum("balance").cast(MONEY_SUM).alias("outstanding"),
        F.count_if(open_).alias("open_invoice_count"),
        F.min(F.when(open_, F.col("due_date"))).alias("oldest_open_due_date"),
    )
    u = users.select("user_id", "external_ref", "full_name", "role", "program_id")
    p = programs.select("program_id", "program_code", "program_name")
    j = u.join(per_user, "user_id", "left").join(p, "program_id", "left")
    age = F.coalesce(F.datediff(F.lit(as_of), F.col("oldest_open_due_date")), F.lit(0)).cast("int")
    return j.select(
        "user_id", "external_ref", "full_name", "role", "program_code", "program_name", "invoiced", "collected",
        "outstanding", "open_invoice_count", "oldest_open_due_date", age.alias("oldest_open_age_days"),
    )


def payment_reconciliation(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices whose collected amount differs from the sum of their payments."""
    paid = payments.groupBy("invoice_id").agg(F.sum("amount").alias("_paid"))
    j = invoices.select("invoice_id", "status", "amount", "balance").join(paid, "invoice_id", "left")
    paid_total = F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY_SUM)
    diff = ((F.col("amount") - F.col("balance")) - paid_total).cast(MONEY_SUM)
    return j.select(
        "invoice_id", "status", "amount", "balance", paid_total.alias("paid_total"), diff.alias("difference")
    ).filter(F.col("difference") != 0)


def daily_status_counts(daily: DataFrame) -> DataFrame:
    """Per day: closed rows and how many are present, late, half-day and absent."""
    st = F.col("status")
    return daily.groupBy("attendance_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(st == "present").alias("present"),
        F.count_if(st == "late").alias("late"),
        F.count_if(st == "half-day").alias("half_day"),
        F.count_if(st == "absent").alias("absent"),
    )


def collection_rate_by_program(invoices: DataFrame, users: DataFrame, programs: DataFrame, start, end) -> DataFrame:
    """The collection headline per program for invoices dated in range.

    Invoices are summed per user before the joins; invoices of users missing
    from the user table, or without a known program, fall in the group with
    a NULL program code.
    """
    per_user = invoices.filter(_in_range("invoice_date", start, end)).groupBy("user_id").agg(
        F.sum("amount").alias("_a"), F.sum(F.col("amount") - F.col("balance")).alias("_c"), F.sum("balance").alias("_b")
    )
    j = per_user.join(users.select("user_id", "program_id"), "user_id", "left").join(
        programs.select("program_id", "program_code"), "program_id", "left"
    )
    agg = j.groupBy("program_code").agg(
        F.sum("_a").cast(MONEY_SUM).alias("invoiced"),
        F.sum("_c").cast(MONEY_SUM).alias("collected"),
        F.sum("_b").cast(MONEY_SUM).alias("outstanding_balance"),
    )
    return agg.withColumn("collection_pct", _collection_pct())


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def account_statements(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Every invoice and payment of a user in date order with the balance owed after it.

    Payments count with reversed sign for the user of their invoice; those
    without an invoice are left out. If an invoice id repeats, its payments go to
    the smallest user id. The balance runs over day totals first and then within a
    day, so a user with very many entries is spread by date. Entries with equal
    date, type and id share one balance.
    """
    owners = invoices.groupBy("invoice_id").agg(F.min("user_id").alias("user_id"))
    entries = invoices.select(
        "user_id", F.lit("invoice").alias("entry_type"), F.col("invoice_id").alias("entry_id"),
        F.col("invoice_date").alias("entry_date"), "amount",
    ).unionByName(
        payments.join(owners, "invoice_id").select(
            "user_id", F.lit("payment").alias("entry_type"), F.col("payment_id").alias("entry_id"),
            F.to_date("paid_at").alias("entry_date"), (-F.col("amount")).cast("decimal(18,2)").alias("amount"),
        )
    )
    earlier = Window.partitionBy("user_id").orderBy("entry_date").rowsBetween(Window.unboundedPreceding, -1)
    days = entries.groupBy("user_id", "entry_date").agg(F.sum("amount").alias("_day"))
    opening = days.select(
        F.col("user_id").alias("_user"), F.col("entry_date").alias("_date"), F.sum("_day").over(earlier).alias("_opening")
    )
    so_far = F.sum("amount").over(Window.partitionBy("user_id", "entry_date").orderBy("entry_type", "entry_id"))
    same_day = F.col("user_id").eqNullSafe(F.col("_user")) & F.col("entry_date").eqNullSafe(F.col("_date"))
    zero = F.lit(0).cast(MONEY_SUM)
    balance = F.coalesce("_opening", zero) + F.coalesce(so_far, zero)
    return entries.join(opening, same_day).select(
        "user_id", "entry_type", "entry_id", "entry_date", "amount", balance.cast(MONEY_SUM).alias("balance_after")
    )
