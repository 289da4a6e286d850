"""Data-quality jobs: duplicates, orphans and declared-rule checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.quality import Rules, check_constraints, find_duplicates, find_orphans, load_checked, reference_summary
from gatehouse.plans.common import table
from gatehouse.plans.history import parse_snapshot_feed
from gatehouse.workspace import Workspace

#: Every reference between the tables: child and its column, parent and its key.
REFERENCES = [
    ("dim_user", "program_id", "dim_program", "program_id"),
    ("fact_invoice", "user_id", "dim_user", "user_id"),
    ("fact_payment", "invoice_id", "fact_invoice", "invoice_id"),
    ("punch_raw", "user_external_ref", "dim_user", "external_ref"),
    ("snapshot_feed", "external_ref", "dim_user", "external_ref"),
    ("snapshot_feed", "program_code", "dim_program", "program_code"),
]


def duplicate_user_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses shared by more than one user, compared exactly."""
    return find_duplicates(table(spark, base_dir, "dim_user"), "email")


def duplicate_user_emails_caseless(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses shared by more than one user, ignoring case and trailing spaces."""
    users = table(spark, base_dir, "dim_user").select(F.rtrim(F.lower(F.col("email"))).alias("email_key"))
    return find_duplicates(users, "email_key")


def duplicate_staged_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Punch events staged more than once, raw values compared exactly."""
    return find_duplicates(table(spark, base_dir, "punch_raw"), "user_external_ref, punch_at, device_id, direction")


def orphan_user_programs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Program ids on users that match no program."""
    return find_orphans(table(spark, base_dir, "dim_user"), "program_id", table(spark, base_dir, "dim_program"), "program_id")


def orphan_invoice_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """User ids on invoices that match no current user."""
    return find_orphans(table(spark, base_dir, "fact_invoice"), "user_id", table(spark, base_dir, "dim_user"), "user_id")


def orphan_payment_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice ids on payments that match no invoice."""
    return find_orphans(table(spark, base_dir, "fact_payment"), "invoice_id", table(spark, base_dir, "fact_invoice"), "invoice_id")


def orphan_staged_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card references in staged punches that match no user."""
    return find_orphans(table(spark, base_dir, "punch_raw"), "user_external_ref", table(spark, base_dir, "dim_user"), "external_ref")


def _user_rules(programs: DataFrame) -> Rules:
    return Rules(
        not_null=["user_id", "external_ref", "full_name", "role", "joined_on", "is_active", "created_at", "updated_at"],
        max_length={"external_ref": 64, "full_name": 200, "role": 20, "email": 200, "phone": 20},
        primary_key=["user_id"],
        unique=[["external_ref"]],
        foreign_keys={"program_id": (programs, "program_id")},
    )


def check_user_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule breaches of the user table."""
    return check_constraints(table(spark, base_dir, "dim_user"), _user_rules(table(spark, base_dir, "dim_program")))


def _invoice_rules(users: DataFrame) -> Rules:
    return Rules(
        not_null=["invoice_id", "user_id", "invoice_no", "invoice_date", "due_date", "amount", "balance", "status",
                  "created_at", "updated_at"],
        max_length={"invoice_no": 40, "status": 20},
        checks={"amount_non_negative": F.col("amount") >= 0},
        primary_key=["invoice_id"],
        unique=[["invoice_no"]],
        foreign_keys={"user_id": (users, "user_id")},
    )


def check_invoice_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule breaches of the invoice table."""
    return check_constraints(table(spark, base_dir, "fact_invoice"), _invoice_rules(table(spark, base_dir, "dim_user")))


def _payment_rules(invoices: DataFrame) -> Rules:
    return Rules(
        not_null=["payment_id", "invoice_id", "paid_at", "amount", "method", "created_at"],
        max_length={"method": 20, "reference_no": 80},
        checks={"amount_positive": F.col("amount") > 0},
        primary_key=["payment_id"],
        foreign_keys={"invoice_id": (invoices, "invoice_id")},
    )


def check_payment_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule breaches of the payment table."""
    return check_constraints(table(spark, base_dir, "fact_payment"), _payment_rules(table(spark, base_dir, "fact_invoice")))


def check_staged_punch_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule breaches of the staging table before an import."""
    rules = Rules(
        not_null=["stg_id", "batch_id", "user_external_ref", "punch_at", "device_id", "direction", "loaded_at"],
        max_length={"batch_id": 64, "user_external_ref": 64, "device_id": 64, "direction": 10},
        primary_key=["stg_id"],
    )
    return check_constraints(table(spark, base_dir, "punch_raw"), rules)


def check_referential_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and values without a parent for every reference between the tables, exactly and ignoring spelling."""
    children = lambda name: parse_snapshot_feed(spark, base_dir) if name == "snapshot_feed" else table(spark, base_dir, name)
    rows = [
        reference_summary(children(child), fk, table(spark, base_dir, parent), pk).select(F.lit(f"{child}.{fk}").alias("reference"), "*")
        for child, fk, parent, pk in REFERENCES
    ]
    return reduce(DataFrame.union, rows)


def load_checked_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store users, invoices and payments that keep every rule; list the rejected rows with all rules they break.

    A reference counts only if the row it names was accepted: a rejected user
    takes their invoices along, and a rejected invoice its payments.
    """
    ws = Workspace(spark)
    parents, rejected = table(spark, base_dir, "dim_program"), []
    for name, key, rules in [
        ("dim_user", "user_id", _user_rules), ("fact_invoice", "invoice_id", _invoice_rules), ("fact_payment", "payment_id", _payment_rules)
    ]:
        rows = table(spark, base_dir, name)
        parents, kept_aside = load_checked(rows, rules(parents), ws.table(name), ws.table(f"{name}_quarantine"))
        rejected.append(kept_aside.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "broken_rules"))
    return reduce(DataFrame.union, rejected)
