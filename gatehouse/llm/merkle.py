"""Merkle manifests: one digest for a dataset, and a short proof for each of its rows.

Rows are the leaves of one binary tree per partition value (a language, say);
the roots of these trees, ordered by that value, are the leaves of a last tree,
whose root stands for the whole dataset. Only every ``BAND``-th level is stored.
Proofs regenerate the levels between from the stored nodes below them, one
aligned subtree at a time, take the siblings and drop the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.order import numbered

#: Levels from one stored level to the next; a subtree then has 256 stored nodes at most.
BAND = 8
WIDTH = 1 << BAND


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, ``-`` for a null, so no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _paired(level: Column) -> Column:
    """The nodes above a level: each the digest of two neighbours, the last one maybe of a single node."""
    parents = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int"))
    return F.transform(parents, lambda i: digest(F.get(level, i * 2), F.coalesce(F.get(level, i * 2 + 1), F.lit(""))))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Aligned subtrees over stored nodes: their lowest ``nodes``, and the ``levels`` of digests from these up to one top."""
    inner = nodes.filter(F.col("size") > 1)
    node = F.struct("position", *(c for c in nodes.columns if c not in ("tree", "position", "size")))
    subtrees = inner.groupBy("tree", "size", F.shiftright("position", BAND).alias("above")).agg(
        F.array_sort(F.collect_list(node)).alias("nodes")  # at most WIDTH nodes
    )
    top = lambda levels: F.element_at(levels, -1)
    # A tree that fits into one subtree ends at its root; others pass through every level.
    grow = lambda levels, _: F.when(
        (F.size(top(levels)) > 1) | (F.col("size") > WIDTH), F.concat(levels, F.array(_paired(top(levels))))
    ).otherwise(levels)
    return subtrees.withColumn(
        "levels", F.aggregate(F.sequence(F.lit(1), F.lit(BAND)), F.array(F.col("nodes.digest")), grow)
    )


def _write_tree(leaves: DataFrame, path: str) -> DataFrame:
    """Store every ``BAND``-th level of the trees below ``path``; returns the root of each tree."""
    spark = leaves.sparkSession
    leaves.write.parquet(f"{path}/level=0")
    level, nodes = 0, spark.read.parquet(f"{path}/level=0")
    roots = nodes.filter("size = 1").select("tree", "digest")
    while nodes.agg(F.max("size")).first()[0] not in (None, 1):
        level += BAND
        _subtrees(nodes.select("tree", "position", "size", "digest")).select(
            "tree", F.col("above").alias("position"), F.ceil(F.col("size") / WIDTH).alias("size"),
            F.element_at(F.element_at("levels", -1), 1).alias("digest"),
        ).write.parquet(f"{path}/level={level}")
        nodes = spark.read.parquet(f"{path}/level={level}")
        roots = roots.union(nodes.filter("size = 1").select("tree", "digest"))
    return roots


def write_manifest(rows: DataFrame, path: str, leaf: Column, partition: str, order: list[str], keep: list[str] | None = None) -> None:
    """Store the manifest of ``rows`` in the new folder ``path``.

    ``leaf`` is the digest of a row. Rows of one value of ``partition`` form a
    tree, ordered by ``order`` (nulls first) and then ``leaf``; null is a value
    of its own and comes first among the trees. Repeated rows are leaves each
    for themselves; no rows give a manifest without a root. The columns of
    ``order`` and ``keep`` are stored with the leaves.
    """
    # Marks keep a null apart from every text and order it first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit("-"))
    kept = F.struct(*dict.fromkeys([*order, *(keep or [])]))
    leaves = rows.select(tree.alias("tree"), leaf.alias("digest"), kept.alias("row"))
    roots = _write_tree(numbered(leaves, "tree", [*(f"row.`{c}`" for c in order), "digest"]), f"{path}/trees")
    trees = roots.select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row"))
    _write_tree(numbered(trees, "tree", ["row.tree"]), f"{path}/top").select("digest").write.parquet(f"{path}/root")


def _stored(spark: SparkSession, path: str) -> list[DataFrame]:
    """The stored levels of the trees below ``path``, from the leaves up."""
    levels = [spark.read.parquet(f"{path}/level=0")]
    size = levels[0].agg(F.max("size")).first()[0] or 1
    while size > 1:
        levels.append(spark.read.parquet(f"{path}/level={BAND * len(levels)}"))
        size = -(-size // WIDTH)
    return levels


def _tree_proofs(spark: SparkSession, path: str, roots: DataFrame) -> DataFrame:
    """The leaves of the trees below ``path`` as ``row``, ``tree`` and ``digest``, with their ``proof``.

    ``roots`` gives, for each tree, ``rest``: the proof from its root on.
    """
    bit = lambda i, k: F.call_function("shiftright", i, k)
    siblings = lambda i: F.transform(
        F.slice("levels", 1, F.size("levels") - 1),
        lambda level, k: F.struct(
            F.coalesce(F.get(level, bit(i, k).bitwiseXOR(F.lit(1))), F.lit("")).alias("sibling"),
            (bit(i, k).bitwiseAND(F.lit(1)) == 1).alias("before"),
        ),
    )
    proofs = None
    for nodes in reversed(_stored(spark, path)):
        own = [c for c in nodes.columns if c != "size"]
        found = nodes.filter("size = 1").join(roots, "tree").select(*own, F.col("rest").alias("proof"))
        if proofs is not None:
            above = proofs.select("tree", F.col("position").alias("above"), F.col("proof").alias("rest"))
            each = F.transform("nodes", lambda node, i: F.struct(node.alias("node"), F.concat(siblings(i), "rest").alias("proof")))
            lower = _subtrees(nodes).join(above, ["tree", "above"]).select("tree", F.inline(each))
            found = found.union(lower.select(*(c if c == "tree" else f"node.{c}" for c in own), "proof"))
        proofs = found
    return proofs


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Each leaf of a manifest: ``row`` (its stored columns), ``leaf``, ``subroot``, ``root`` and ``proof``.

    A proof lists, from the leaf up, each level's ``sibling`` (empty where a node
    stands alone) and whether it comes ``before`` the node.
    """
    root = spark.read.parquet(f"{path}/root").select(F.col("digest").alias("root"))
    top = spark.createDataFrame([("", [])], "tree string, rest array<struct<sibling: string, before: boolean>>")
    trees = _tree_proofs(spark, f"{path}/top", top).select(
        F.col("row.tree").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("rest")
    )
    leaves = _tree_proofs(spark, f"{path}/trees", trees.select("tree", "rest")).join(trees.select("tree", "subroot"), "tree")
    # The root is a single row.
    return leaves.crossJoin(F.broadcast(root)).select("row", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def siblings_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof."""
    return digest(F.array_join(F.transform(proof, lambda step: step["sibling"]), ""))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(
        proof, leaf,
        lambda node, step: F.when(step["before"], digest(step["sibling"], node)).otherwise(digest(node, step["sibling"])),
    )
