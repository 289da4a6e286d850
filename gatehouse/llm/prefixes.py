"""The prefix tree of conversations: which openings they share, and what sharing saves.

Sums over subtrees are rolled up by bands of ``BAND`` depths. A node is sent
only to its ancestors within its band. The roots of the bands then form a tree
of their own that is ``BAND`` times lower and is rolled up in the same way; its
finished totals go once more through the band above each root. Both the copies
of a node and the number of steps stay small, however long a conversation is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.order import numbered
from gatehouse.operators.joins import hot_keys, lookup_join
from gatehouse.workspace import Workspace

#: Depths that a node is sent up in one step.
BAND = 8
#: Turns of one conversation whose running hash one task makes.
STRETCH = BAND**4


def _running(hashes: DataFrame) -> DataFrame:
    """Add ``key`` to turns: the hash of all turns of the conversation up to this one.

    Each turn is hashed with its depth, so the exclusive or of these hashes
    stands for the sequence. Long conversations are hashed in stretches.
    """
    turns = hashes.withColumn("stretch", F.floor((F.col("depth") - 1) / STRETCH))
    order = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    for c in "ab":
        turns = turns.withColumn(f"run_{c}", F.bit_xor(c).over(order))
    long = turns.filter(f"size > {STRETCH}").groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    long = long.select("conv_id", "stretch", *(F.bit_xor(c).over(before).alias(f"before_{c}") for c in "ab"))
    turns = turns.join(long, ["conv_id", "stretch"], "left")
    whole = {c: F.col(f"run_{c}").bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in "ab"}
    parent = {c: whole[c].bitwiseXOR(F.col(c)) for c in "ab"}
    return turns.select(
        "conv_id", "depth", "chars", "last", _key(F.col("depth"), whole["a"], whole["b"]).alias("key"),
        _key(F.col("depth") - 1, parent["a"], parent["b"]).alias("parent"),
    )


def _key(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), a.alias("a"), b.alias("b"))


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and depth from 0: the ``key`` of its first turns, and whether it is the ``last``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    light = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), text, role).alias("y"),
        F.length(text).cast("long").alias("chars"),
    )
    placed = numbered(light, "conv_id", ["turn", "x", "y"]).withColumn("depth", F.col("position") + 1)
    hashes = placed.select(
        "conv_id", "depth", "size", "chars", (F.col("depth") == F.col("size")).alias("last"),
        F.xxhash64("depth", "x", "y").alias("a"), F.xxhash64("y", "x", "depth").alias("b"),
    )
    spoken = placed.filter("depth = 1").select("conv_id")
    silent = conversations.select(F.col("conv_id").cast("long")).dropna().distinct().join(spoken, "conv_id", "left_anti")
    roots = spoken.withColumn("last", F.lit(False)).union(silent.withColumn("last", F.lit(True)))
    zero = F.lit(0).cast("long")
    return _running(hashes).union(
        roots.select("conv_id", zero, zero, "last", _key(zero, zero, zero), F.lit(None).cast("struct<depth: long, a: long, b: long>"))
    )


def _rolled_up(prefixes: DataFrame, own: DataFrame, stride: int, deepest: int, work: Workspace) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over the whole subtree of each node in ``own``.

    The nodes lie at depths divisible by ``stride``, the tree's step here. A band's
    root also ends the band above it: by that second place its total climbs on.
    """
    height = stride * BAND
    steps = prefixes.filter(F.col("depth") % stride == 0)
    band = F.floor(F.col("depth") / height)
    ends = (F.col("depth") % height == 0) & (F.col("depth") > 0)
    steps = steps.withColumn("band", F.explode(F.when(ends, F.array(band, band - 1)).otherwise(F.array(band))))
    above = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    paths = steps.select("key", (F.col("band") < band).alias("climbs"), F.collect_list("key").over(above).alias("path"))
    # All conversations that share a node share the path to it.
    paths = paths.groupBy("key", "climbs").agg(F.first("path").alias("path"))
    total = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    within = paths.filter("NOT climbs").join(own, "key").select(
        F.explode(F.concat(F.array("key"), "path")).alias("key"), "leaves", "saved"
    )
    name = f"within_{stride}"
    within.groupBy("key").agg(*total).write.parquet(work.table(name))
    within = work.spark.read.parquet(work.table(name))
    if deepest < height:
        return within
    tops = _rolled_up(prefixes, within.filter(F.col("key.depth") % height == 0), height, deepest, work)
    below = paths.filter("climbs").join(tops, "key").select(F.explode("path").alias("key"), "leaves", "saved")
    return within.union(below).groupBy("key").agg(*total)


def _ends(prefixes: DataFrame) -> DataFrame:
    """For each node with conversations that end there, a digest of their ids, ascending and joined by commas.

    The lists are sorted and written out piece by piece; one pass then hashes
    a node's pieces in order, as this digest can only be made in one go.
    """
    pieces = prefixes.filter("last").groupBy("key", F.floor(F.col("conv_id") / 65536).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")  # at most 65536 ids
    )

    def hashed(batches):
        import hashlib

        import pyarrow as pa

        node, state = None, None
        for batch in batches:
            keys, ids, done = batch["key"], batch["ids"].to_pylist(), []
            for k, key in enumerate(keys.to_pylist()):
                if key == node:
                    state.update(b"," + ids[k].encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids[k].encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], keys.type), pa.array([d for _, d in done])], ["key", "ends"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], keys.type), pa.array([state.hexdigest()])], ["key", "ends"])

    schema = "key struct<depth: long, a: long, b: long>, ends string"
    return pieces.repartition("key").sortWithinPartitions("key", "piece").mapInArrow(hashed, schema)


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts are empty. Turns are in order of ``turn``, nulls first, equal ones in a
    fixed order of their content. ``conversations`` lists every ``conv_id``, also
    of those without turns; rows without an id are left out, and other columns
    ignored. A node of depth d stands for d first turns, from the empty opening
    at depth 0 on; without conversations there is none. Columns:

    - ``conv_id``, the smallest conversation that starts so, and ``depth``: the node's key
    - ``parent_conv_id``: the same of the opening one turn shorter
    - ``n_convs``: conversations that start so; ``n_children``: ways in which they go on
    - ``n_leaves``: openings from here that no conversation continues
    - ``saved_tokens``: characters that need no second copy, here and below
    - ``ends_sha256``: digest of the ids of conversations that end here, in order
    """
    spark = turns.sparkSession
    work = Workspace(spark)
    _prefixes(turns, conversations).write.parquet(work.table("prefixes"))
    prefixes = spark.read.parquet(work.table("prefixes"))
    nodes = prefixes.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("n_ends"),
        F.first("parent").alias("parent"), F.first("chars").alias("chars"),
    )
    nodes.write.parquet(work.table("nodes"))
    nodes = spark.read.parquet(work.table("nodes"))
    deepest = nodes.agg(F.max("key.depth")).first()[0] or 0
    own = nodes.select(
        "key", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    )
    totals = _rolled_up(prefixes, own, 1, deepest, work)
    children = nodes.dropna(subset="parent").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    # A parent with very many children, often the root, is looked up by broadcast.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = lookup_join(nodes, "parent", parents, hot_keys(children, "parent", "n_children", partitions), "left", partitions)
    return (
        found.join(totals, "key").join(children.withColumnRenamed("parent", "key"), "key", "left").join(_ends(prefixes), "key", "left")
        .select(
            "conv_id", F.col("key.depth").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
