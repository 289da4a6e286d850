"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame) -> DataFrame:
    """Hang every neighbour larger than a node, then every smaller one, onto its smallest neighbour."""
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = (
        both.join(least, "u").filter("v > u").select(F.col("m").alias("lo"), F.col("v").alias("hi")).distinct()
    )
    least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
    hung = larger.join(least, "hi").select(F.col("m").alias("lo"), F.col("lo").alias("hi")).filter("lo < hi")
    return hung.union(least.select(F.col("m").alias("lo"), "hi")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that itself hangs on none."""
    ends = links.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("lo", F.lit(0), F.lit(1))
    )
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not ends.agg(F.max(F.col("up") + F.col("down") > 1)).first()[0]


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node of its component.

    ``edges`` pairs two long columns, ``a`` and ``b``. Nodes without an edge to
    another node are left out; so are edges with a null end. Each round is a
    constant number of joins over at most as many rows as there are edges, and
    the number of rounds grows with the logarithm of the component size.
    """
    links = edges.filter(F.col(a) != F.col(b)).select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
    links = links.distinct().checkpoint()
    while not _settled(links):
        links = _stars(links).checkpoint()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        links.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    )
