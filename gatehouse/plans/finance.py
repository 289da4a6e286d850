"""Receivables jobs: collection headline, aging, top programs, per-user lines, reconciliation, overdue invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.functions.dates import month_calendar
from gatehouse.functions.sql import register_functions
from gatehouse.operators import kpi
from gatehouse.plans.common import AS_OF, CALENDAR_END, CALENDAR_START, SPAN_END, SPAN_START, table

#: Users can repeat in a raw extract; the earliest joining date then counts.
OVERDUE_INVOICES = """
SELECT i.invoice_id, i.user_id, i.due_date, i.balance,
       business_days_between(date_add(i.due_date, 1), :as_of) AS business_days_overdue,
       age_in_years(u.joined_on, :as_of) AS tenure_years
FROM {invoices} i
LEFT JOIN (SELECT user_id, min(joined_on) AS joined_on FROM {users} GROUP BY user_id) u ON u.user_id = i.user_id
WHERE i.balance > 0 AND i.due_date < :as_of
"""


def collection_rate_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collection headline for invoices dated in the academic year."""
    return kpi.collection_rate(table(spark, base_dir, "fact_invoice"), SPAN_START, SPAN_END)


def monthly_collection_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection headline for every month of the academic year."""
    months = month_calendar(spark, SPAN_START, SPAN_END)
    return kpi.monthly_collection_rate(table(spark, base_dir, "fact_invoice"), months)


def invoice_aging_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open receivables by days past due at the reporting date."""
    return kpi.aging_buckets(table(spark, base_dir, "fact_invoice"), AS_OF)


def top_outstanding_programs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten programs with the largest open balances."""
    return kpi.top_outstanding(
        table(spark, base_dir, "fact_invoice"), table(spark, base_dir, "dim_user"), table(spark, base_dir, "dim_program"), 10
    )


def finance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One finance line per user at the reporting date."""
    return kpi.finance_summary(
        table(spark, base_dir, "fact_invoice"), table(spark, base_dir, "dim_user"), table(spark, base_dir, "dim_program"), AS_OF
    )


def invoice_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices whose collected amount differs from their recorded payments."""
    return kpi.payment_reconciliation(table(spark, base_dir, "fact_invoice"), table(spark, base_dir, "fact_payment"))


def collection_rate_by_program(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collection figures per program for invoices dated in the academic year."""
    return kpi.collection_rate_by_program(
        table(spark, base_dir, "fact_invoice"), table(spark, base_dir, "dim_user"), table(spark, base_dir, "dim_program"),
        SPAN_START, SPAN_END,
    )


def account_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement of account per user: invoices and payments with the running balance."""
    return kpi.account_statements(table(spark, base_dir, "fact_invoice"), table(spark, base_dir, "fact_payment"))


def receivables_at_month_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open receivables by days past due, as they stood at each month end of the academic year."""
    # Twelve rows, one a month.
    ends = [r["month_end"] for r in month_calendar(spark, SPAN_START, SPAN_END).orderBy("month_end").collect()]
    return kpi.receivables_at(table(spark, base_dir, "fact_invoice"), table(spark, base_dir, "fact_payment"), ends)


def overdue_invoice_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overdue invoices with business days overdue and the debtor's years on the rolls, written in SQL."""
    register_functions(spark, table(spark, base_dir, "holiday"), CALENDAR_START, CALENDAR_END)
    return spark.sql(
        OVERDUE_INVOICES, args={"as_of": AS_OF},
        invoices=table(spark, base_dir, "fact_invoice"), users=table(spark, base_dir, "dim_user"),
    )
