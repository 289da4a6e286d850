"""Daily first IN, last OUT and status kept current while punch facts stream in.

A streaming aggregation per (user, day) without a watermark, so late facts
revise earlier days and are never dropped. Each micro-batch's updated rows
are written under the batch's epoch, overwriting that epoch on a replay;
the current table is the latest epoch's row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.attendance import DAILY_COLUMNS, classify_days
from gatehouse.schemas import FACT_PUNCH

# Keeps a large keyed state off the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_daily_status_stream(
    spark: SparkSession, facts_path: str, changes_path: str, checkpoint_path: str, files_per_trigger: int = 64
) -> None:
    """Consume every fact file now in ``facts_path``, updating the daily status changelog."""
    _use_rocksdb(spark)
    facts = spark.readStream.schema(FACT_PUNCH).option("maxFilesPerTrigger", files_per_trigger).parquet(facts_path)
    agg = facts.groupBy("user_id", F.to_date("punch_at").alias("attendance_date")).agg(
        F.min(F.when(F.col("direction") == "IN", F.col("punch_at"))).alias("first_in"),
        F.max(F.when(F.col("direction") == "OUT", F.col("punch_at"))).alias("last_out"),
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(
            f"{changes_path}/epoch={epoch}"
        )

    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_daily_status(spark: SparkSession, changes_path: str) -> DataFrame:
    """The latest row per (user, day) of the changelog, with minutes and status."""
    rows = spark.read.parquet(changes_path)
    latest = rows.groupBy("user_id", "attendance_date").agg(
        F.max_by(F.struct("first_in", "last_out"), "epoch").alias("_r")
    )
    days = latest.select("user_id", "attendance_date", "_r.first_in", "_r.last_out")
    return classify_days(days).select(*DAILY_COLUMNS)
