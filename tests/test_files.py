"""Upload files, layout health, compaction and surrogate keys on data written here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import keys


def write_text(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("overwrite").text(path)


def test_surrogate_keys_are_unique_and_above_the_maximum(spark):
    new = spark.range(0, 5000).select((F.col("id") * 7).alias("a"), (F.col("id") % 3).alias("b"))
    existing = spark.createDataFrame([(41,)], "k long")
    ids = keys.assign_keys(new, existing, "k", ["a", "b"], buckets=16)
    stats = ids.agg(F.min("k"), F.max("k"), F.countDistinct("k"), F.count(F.lit(1))).first()
    assert tuple(stats) == (42, 5041, 5000, 5000)
    again = keys.assign_keys(new, existing, "k", ["a", "b"], buckets=16)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, ids.collect()))
