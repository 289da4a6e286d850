"""Punches that an import left out and that can still be saved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import ingest
from gatehouse.operators.joins import sent_if_few
from gatehouse.schemas import FACT_PUNCH
from gatehouse.workspace import Workspace, checkpointed, read_or_empty

RECOVERY_OPERATION = "RECOVER_ATTENDANCE"


def recoverable_events(staged: DataFrame, users: DataFrame, facts: DataFrame, completed: DataFrame | None = None) -> DataFrame:
    """Events of the staged rows that no fact has, with the upload that staged them first and the ``cause``.

    A card that names no user exactly is taken for the only user's whose card
    equals it but for case and trailing spaces. The cause is ``failed_upload`` if
    a row names the card exactly, else ``card_spelling``. Uploads in ``completed``
    (column batch_id) have a fact for each row that names its card exactly;
    such rows are not looked up again.
    """
    folded = lambda c: F.rtrim(F.lower(c))
    screened = ingest.screen_staged(staged, users).filter(F.col("direction_norm").isin(*ingest.VALID_DIRECTIONS))
    cards = users.filter(F.col("external_ref").isNotNull()).groupBy(folded(F.col("external_ref")).alias("_card"))
    only = cards.agg(F.count(F.lit(1)).alias("_n"), F.first("user_id").alias("_near")).filter("_n = 1").drop("_n")
    mistyped = screened.filter(F.col("user_id").isNull()).withColumn("_card", folded(F.col("user_external_ref"))).join(only, "_card")
    columns = ["punch_at", "device_id", F.col("direction_norm").alias("direction"), "batch_id", "stg_id"]
    exact = screened.filter(F.col("user_id").isNotNull())
    if completed is not None:
        exact = exact.join(sent_if_few(completed.select("batch_id").distinct()), "batch_id", "left_anti")
    rows = exact.select("user_id", *columns, F.lit(True).alias("exact")).union(
        mistyped.select(F.col("_near").alias("user_id"), *columns, F.lit(False))
    )
    events = rows.groupBy(*ingest.EVENT_KEY).agg(F.min_by("batch_id", "stg_id").alias("batch_id"), F.max("exact").alias("exact"))
    cause = F.when(F.col("exact"), F.lit("failed_upload")).otherwise(F.lit("card_spelling")).alias("cause")
    events = checkpointed(events)
    # Few events are sent to the facts, rather than all facts to the events.
    held = facts.select(*ingest.EVENT_KEY).join(sent_if_few(events.select(*ingest.EVENT_KEY)), ingest.EVENT_KEY, "left_semi")
    return events.join(held, ingest.EVENT_KEY, "left_anti").select(*ingest.EVENT_KEY, "batch_id", cause)


def recover_punches(
    spark: SparkSession, staged: DataFrame, users: DataFrame, facts_path: str, log_path: str, now: dt.datetime,
    completed: DataFrame | None = None,
) -> DataFrame:
    """Append the recoverable events of ``staged`` to the facts, log the recovery, and return them.

    They are written aside first, so what is stored, counted and returned is
    the same. A recovery that a stop ended can run again: events stored by
    then are facts.
    """
    run = ingest.start_run(spark, log_path, f"RECOVERY-{now:%Y%m%d%H%M%S}", RECOVERY_OPERATION, now)
    path = Workspace(spark).table("recovered")
    recoverable_events(staged, users, read_or_empty(spark, facts_path, FACT_PUNCH), completed).write.parquet(path)
    found = spark.read.parquet(path)
    ingest.write_facts(
        found.select(
            *ingest.EVENT_KEY, "batch_id", ingest.punch_hash(*(F.col(c) for c in ingest.EVENT_KEY)).alias("row_hash"),
            F.lit(now).cast("timestamp_ntz").alias("ingested_at"), F.to_date("punch_at").alias("punch_date"),
        ),
        facts_path,
    )
    ingest.finish_run(spark, log_path, run, ingest.COMPLETED, now, rows_affected=found.count())
    return found
