"""The student history merge applied to snapshot calls as they arrive.

Each micro-batch is a version of the history store: it merges its calls, in
``feed_id`` order, into the versions before it and rewrites only the buckets
of the students they name. A replayed micro-batch therefore gives the same
result; failed calls are quarantined with each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import history
from gatehouse.operators.history_store import merge_version
from gatehouse.schemas import SNAPSHOT_FEED


def run_history_stream(
    spark: SparkSession, feed_path: str, root: str, checkpoint_path: str, mode: str = history.CONTIGUOUS,
    files_per_trigger: int = 1,
) -> None:
    """Consume the snapshot calls now in ``feed_path``, advancing the history below ``root``."""
    feed = spark.readStream.schema(SNAPSHOT_FEED).option("maxFilesPerTrigger", files_per_trigger).parquet(feed_path)

    def apply(batch: DataFrame, epoch: int) -> None:
        outcomes = merge_version(spark, root, epoch, batch, mode)
        failed = outcomes.filter(F.col("outcome") == "failed").select("feed_id", "reason")
        batch.join(failed, "feed_id").write.mode("overwrite").parquet(f"{root}/quarantine/epoch={epoch}")

    query = (
        feed.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
