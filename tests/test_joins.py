"""The skew-safe lookup join equals a plain join, hot keys included."""

from __future__ import annotations

from pyspark.sql import functions as F

from gatehouse.operators.joins import hot_keys, lookup_join


def test_lookup_join_equals_plain_join(spark):
    rows = [(i, "HOT" if i % 3 else f"K{i % 7}") for i in range(300)] + [(999, "NONE"), (1000, None)]
    df = spark.createDataFrame(rows, "id long, k string")
    lookup = spark.createDataFrame([("HOT", 1), ("K0", 2), ("K3", 3), ("K3", 4), ("COLD", 5)], "k string, v long")
    counts = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    hot = hot_keys(counts, "k", "n", 8)
    assert [r.k for r in hot.collect()] == ["HOT"]
    for how in ("left", "inner"):
        got = sorted(map(tuple, lookup_join(df, "k", lookup, hot, how, 8).collect()), key=repr)
        want = sorted(map(tuple, df.join(lookup, "k", how).select("id", "k", "v").collect()), key=repr)
        assert got == want
