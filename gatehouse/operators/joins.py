"""A lookup join that survives a key holding a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lookup tables of up to so many rows (keys and one or two short columns) are sent to every task.
FEW_ROWS = 2_000_000


def sent_if_few(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast if it has few rows, so that a join leaves the other side where it is."""
    return F.broadcast(df) if df.count() <= FEW_ROWS else df


def hot_keys(counts: DataFrame, key: str, count_col: str, partitions: int) -> DataFrame:
    """Keys holding more rows than an average partition of the whole.

    There can be at most ``partitions`` such keys, so the result is safe to
    broadcast whatever the data size.
    """
    total = counts.agg(F.sum(count_col).alias("t")).first()["t"] or 0
    limit = max(1, total // max(1, partitions))
    return counts.filter(F.col(count_col) > limit).select(key)


def lookup_join(
    df: DataFrame,
    key: str,
    lookup: DataFrame,
    hot: DataFrame,
    how: str = "left",
    partitions: int = 200,
) -> DataFrame:
    """Join ``lookup``'s columns onto ``df`` by ``key``, splitting hot keys off.

    Rows of the ``hot`` keys take their lookup rows from a broadcast of the
    hot part of ``lookup``; they carry a non-zero salt, so in the ordinary
    join on (key, salt) they match nothing and spread over the partitions.
    All other rows take the ordinary join, which adaptive execution turns
    into a broadcast when ``lookup`` is small. ``how`` is ``left`` or
    ``inner``.
    """
    value_cols = [c for c in lookup.columns if c != key]
    hot_flag = hot.select(key).distinct().withColumn("_hot", F.lit(True))
    hot_side = lookup.join(F.broadcast(hot_flag.select(key)), key, "left_semi").select(
        key, *[F.col(c).alias(f"_h_{c}") for c in value_cols], F.lit(True).alias("_h_found")
    )
    marked = df.join(F.broadcast(hot_flag), key, "left").join(F.broadcast(hot_side), key, "left")
    salt = F.when(F.col("_hot"), F.lit(1) + F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(partitions)))
    marked = marked.withColumn("_salt", F.coalesce(salt, F.lit(0)))
    cold_side = lookup.withColumn("_salt", F.lit(0)).withColumn("_c_found", F.lit(True))
    joined = marked.join(cold_side, [key, "_salt"], "left")
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_hot"), F.col(f"_h_{c}")).otherwise(F.col(c)).alias(c) for c in value_cols],
        F.coalesce(F.col("_h_found"), F.col("_c_found"), F.lit(False)).alias("_found"),
    )
    if how == "inner":
        out = out.filter(F.col("_found"))
    elif how != "left":
        raise ValueError(f"unsupported join type {how}")
    return out.drop("_found")
