"""Surrogate keys without a single-task bottleneck."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fewest hash buckets that number rows in parallel; more follow the shuffle partitions.
KEY_BUCKETS = 256


def assign_keys(new: DataFrame, existing: DataFrame, id_col: str, order_by: list[str],
                buckets: int | None = None, defaults: dict | None = None) -> DataFrame:
    """Give ``new`` rows unique ids above the maximum of ``existing[id_col]``.

    Rows are spread over hash buckets of their ``order_by`` columns; each
    bucket numbers its rows (a window per bucket, run in parallel), and a
    bucket's offset is the running total of the smaller buckets' counts, a
    window over ``buckets`` rows. Ids are dense above the maximum and do not
    change when the job is retried, since buckets and order come from the
    row's own values. ``defaults`` fills column defaults. By default there
    are as many buckets as shuffle partitions (at least ``KEY_BUCKETS``),
    so each bucket's window stays near one partition's size.
    """
    if buckets is None:
        buckets = max(KEY_BUCKETS, int(new.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_base")).first()["_base"]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_by]), F.lit(buckets)).alias("_bucket")
    b = new.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_bucket", "_offset")
    rn = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))
    keyed = (
        b.withColumn("_rn", rn)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.lit(base) + F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )
    for c, v in (defaults or {}).items():
        keyed = keyed.withColumn(c, F.coalesce(F.col(c), F.lit(v)) if c in keyed.columns else F.lit(v))
    return keyed
