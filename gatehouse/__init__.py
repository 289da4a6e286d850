"""Campus data-warehouse jobs on Spark.

Idempotent batch imports of gate punches with a run log, the daily attendance
close, Type 2 student history with late arrivals and point-in-time joins,
row-level change audits, attendance and receivables KPIs, data-quality checks,
calendar functions and Parquet layout upkeep. Every job is a composition of
DataFrame operations, so Catalyst plans and Spark executes all of the work.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]
