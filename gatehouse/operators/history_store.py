"""The student history kept in buckets of students, so a merge rewrites only what it touches.

Each merge is a version. It writes the buckets of the students in its calls to
a folder of its own and leaves all other files alone; a log names the buckets
of each version. The history is, for every bucket, what the latest version
that wrote it holds. A version that runs again starts from the ones before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import history
from gatehouse.schemas import STUDENT_HISTORY
from gatehouse.workspace import checkpointed, read_or_empty

#: Buckets of a new history; a merge reads and writes at most as many as it has students.
BUCKETS = 256
VERSIONS = "version long, buckets array<int>, highest_sk long, last_feed_id long, calls long"


def _bucket(ref: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(ref), F.lit(buckets)).cast("int")


def _versions(spark: SparkSession, root: str, before: int | None) -> DataFrame:
    versions = read_or_empty(spark, f"{root}/versions", spark.createDataFrame([], VERSIONS).schema)
    return versions if before is None else versions.filter(F.col("version") < before)


def read_history(spark: SparkSession, root: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The history below ``root``, as of before a version if one is given; of some ``buckets`` only, if named."""
    latest = _versions(spark, root, before).select("version", F.explode("buckets").alias("bucket"))
    latest = latest.groupBy("bucket").agg(F.max("version").alias("version"))
    if buckets is not None:
        latest = latest.filter(F.col("bucket").isin(buckets))
    # A row for each bucket at most. One that lost all its students has no folder, but merges never delete any.
    paths = [f"{root}/history/version={r.version}/bucket={r.bucket}" for r in latest.collect()]
    return spark.read.schema(STUDENT_HISTORY).parquet(*paths) if paths else history.empty_history(spark)


def merge_version(
    spark: SparkSession, root: str, version: int, feed: DataFrame, mode: str = history.CONTIGUOUS, buckets: int = BUCKETS
) -> DataFrame:
    """Apply the calls in ``feed`` to the history before ``version``; returns the outcome of each call.

    Only students named in the calls are merged anew. ``buckets`` must stay the
    same over the life of a history.
    """
    calls = history.parse_calls(feed)
    named = history.snapshot_rows(calls).select(F.col("external_ref").alias("_ref")).distinct()
    named = checkpointed(named.withColumn("_bucket", _bucket(F.col("_ref"), buckets)))
    touched = sorted(r[0] for r in named.select("_bucket").distinct().collect())
    stored = read_history(spark, root, version, touched)
    same = F.col("external_ref").eqNullSafe(F.col("_ref"))
    highest = _versions(spark, root, version).agg(F.coalesce(F.max("highest_sk"), F.lit(0)).alias("student_sk"))
    merged, outcomes = history.merge_history(spark, calls, stored.join(named, same, "left_semi"), mode, keys=highest)
    rows = merged.unionByName(stored.join(named, same, "left_anti").select(*merged.columns))
    path = f"{root}/history/version={version}"
    if touched:
        rows = rows.withColumn("bucket", _bucket(F.col("external_ref"), buckets))
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        written = spark.read.parquet(path)
        held = written.agg(F.max("student_sk").alias("sk"), F.collect_set("bucket").alias("buckets"))
    else:
        held = highest.select(F.col("student_sk").alias("sk"), F.array().cast("array<int>").alias("buckets"))
    outcomes = checkpointed(outcomes)
    last = outcomes.agg(F.max("feed_id").alias("last"), F.count(F.lit(1)).alias("calls"))
    # Both sides are a single row.
    held.crossJoin(last).crossJoin(highest).select(
        F.lit(version).cast("long").alias("version"), "buckets", F.greatest("sk", "student_sk").alias("highest_sk"),
        F.col("last").cast("long").alias("last_feed_id"), F.col("calls").cast("long"),
    ).write.mode("append").parquet(f"{root}/versions")
    return outcomes
