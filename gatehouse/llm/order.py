"""Positions of rows within their group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.workspace import Workspace


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position`` (from 0) and ``size``, the rows of the group, by ``order`` with nulls first.

    Rows are sorted over all tasks together, so that one group may span many of
    them; what a task holds of a group then starts where the tasks before it
    end. Rows equal in ``order`` are numbered in any order. ``group`` must not
    be null. The sorted rows are written first: later steps read the same
    order again, also when an executor is lost.
    """
    path = Workspace(df.sparkSession).table("sorted")
    # The last key lets rows that are alike in all others lie in several tasks.
    keys = [F.col(group), *(F.col(c).asc_nulls_first() for c in order), F.col("_tie")]
    spread = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    spread.drop("_tie").withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    # Each task's rows have a range of 2**33 numbers of their own.
    rows = df.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_row", 33))
    runs = rows.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tasks = Window.partitionBy(group)
    runs = runs.select(
        group, "_task", "_first", F.sum("_n").over(tasks).alias("size"),
        (F.sum("_n").over(tasks.orderBy("_task")) - F.col("_n")).alias("_before"),
    )
    placed = rows.join(runs, [group, "_task"])
    return placed.select(*df.columns, (F.col("_row") - F.col("_first") + F.col("_before")).alias("position"), "size")
