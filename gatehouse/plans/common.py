"""Parameters and shared steps of the warehouse jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import ingest
from gatehouse.schemas import FACT_PUNCH
from gatehouse.sources.tables import read_table
from gatehouse.workspace import Workspace

# The academic year the attendance jobs report on.
SPAN_START = dt.date(2025, 8, 1)
SPAN_END = dt.date(2026, 7, 31)
# The calendar of the date dimension.
CALENDAR_START = dt.date(2025, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)
# Reporting date of the receivables jobs.
AS_OF = dt.date(2026, 7, 31)
# Clock stamped on rows written by a job run; kept out of checked outputs.
RUN_CLOCK = dt.datetime(2026, 8, 1, 2, 0, 0)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


@dataclass
class ImportedFacts:
    ws: Workspace
    run: ingest.ImportRun

    def facts(self) -> DataFrame:
        return self.ws.spark.read.schema(FACT_PUNCH).parquet(self.run.facts_path)


def import_all(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> ImportedFacts:
    """Import every staged upload into a fresh fact table, seeding the run log."""
    ws = ws or Workspace(spark)
    log_path, facts_path = ws.table("import_log"), ws.table("fact_punch")
    ingest.seed_run_log(spark, table(spark, base_dir, "import_log"), log_path)
    run = ingest.run_import(
        spark,
        table(spark, base_dir, "punch_raw"),
        table(spark, base_dir, "dim_user"),
        facts_path,
        log_path,
        RUN_CLOCK,
    )
    return ImportedFacts(ws, run)
