"""Texts with nearly the same word runs, found by adaptive multi-match prefixes.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. Order all shingles from rare to frequent: two linked sets of n
shingles share one of their first ``n - ceil(t*n) + 1``, and for any m they
share m of their first ``n - ceil(t*n) + m``. The short prefixes find the few
texts that can have a partner at all; among those, a text whose prefix meets
many others gets a longer prefix and must share correspondingly more of it
before the sets are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.components import components
from gatehouse.llm.frequency import frequency_levels, levels_of
from gatehouse.llm.words import mixed, shingle_sets
from gatehouse.workspace import Workspace

#: Shingles of the texts compared with each other at once; larger groups are split into blocks that meet pairwise.
BLOCK = 250_000


def _fingerprint(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set; the same for every text with the same shingles."""
    if not len(shingles):
        return 0
    h = np.add.reduce(mixed(shingles * np.uint64(0x9FB21C651E98DF25)))
    return int(h.astype(np.int64))


def _prefix_length(n, percent: int):
    """Shingles of which two linked sets must share one, when ordered alike."""
    return n - -(-percent * n // 100) + 1


def _first_matches(n: int, percent: int) -> int:
    """Lengthening for the search over all texts: about twice the shortest prefix."""
    return min(-(-percent * n // 100), _prefix_length(n, percent))


class _Forest:
    """Union of sets of small integers."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the given sets just as all links between them would.

    Candidates share as many shingles of their lengthened prefixes as the
    shorter lengthening of the two demands. Pairs that earlier links connect
    already are not compared.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(counts, kind="stable")
    rank = np.empty(len(counts), np.int64)
    rank[order] = np.arange(len(counts))
    frequency = counts[order]
    ranked = [np.sort(x) for x in np.split(rank[ids], np.cumsum(sizes)[:-1])]
    base = _prefix_length(sizes, percent)
    cost = np.array([np.sum(frequency[r[:b]] - 1) for r, b in zip(ranked, base, strict=True)])
    matches = np.minimum(1 + (2 * np.log2(1 + cost / 16)).astype(np.int64), sizes - base + 1)
    prefixes = [r[: b + m - 1] for r, b, m in zip(ranked, base, matches, strict=True)]
    prefixes = [p[frequency[p] > 1] for p in prefixes]
    owners = np.repeat(np.arange(len(sets)), [len(p) for p in prefixes])
    shingles = np.concatenate(prefixes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    forest, links, marked = _Forest(len(sets)), [], np.zeros(len(counts), bool)
    for i in np.argsort(cost, kind="stable")[::-1]:
        first, last = np.searchsorted(shingles, prefixes[i]), np.searchsorted(shingles, prefixes[i], "right")
        if not len(first):
            continue
        shared = np.bincount(np.concatenate([owners[a:b] for a, b in zip(first, last, strict=True)]), minlength=len(sets))
        fits = (shared >= np.minimum(matches, matches[i])) & (np.minimum(sizes, sizes[i]) * 100 >= percent * np.maximum(sizes, sizes[i]))
        fits[i] = False
        marked[ranked[i]] = True
        for j in np.flatnonzero(fits):
            if forest.root(i) != forest.root(j):
                common = int(np.count_nonzero(marked[ranked[j]]))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    forest.join(i, j)
                    links.append((int(i), int(j)))
        marked[ranked[i]] = False
    return links


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows of keys that more than one set has, each with its key's smallest set as ``leader``."""
    same = Window.partitionBy(*keys)
    led = rows.select("*", F.min("print").over(same).alias("leader"), F.max("print").over(same).alias("last"))
    return led.filter("leader < last").drop("last")


def similar_texts(
    docs: DataFrame, shingle_words: int, percent: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``class_id`` and ``component_id``.

    Words are runs of non-space bytes with A-Z lowered. ``class_id`` is the
    smallest id of the documents with the same shingle set, ``component_id``
    the smallest one reachable by links of at least ``percent`` / 100
    similarity. A text of fewer than ``shingle_words`` words counts as one
    shingle; a null text or one without words has none, links with nothing and
    keeps its own id. Repeated rows give repeated results; a repeated id
    belongs to the texts of each of its rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(_fingerprint(s), len(s)) for s in shingle_sets(batch["text"].to_pylist(), shingle_words)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([s[0] for s in sets], pa.int64()), pa.array([s[1] for s in sets], pa.int64())],
                ["id", "print", "n"],
            )

    id_type = dict(texts.dtypes)["id"]
    texts.mapInArrow(profile, f"id {id_type}, print long, n long").write.parquet(work.table("profiles"))
    profiles = spark.read.parquet(work.table("profiles"))

    levels = spark.sparkContext.broadcast(
        frequency_levels(texts.select("text"), lambda batch: shingle_sets(batch["text"].to_pylist(), shingle_words), bits=24)
    )

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            prints, sizes, heads = [], [], []
            for s in shingle_sets(batch["text"].to_pylist(), shingle_words):
                key = _fingerprint(s)
                if len(s) and key not in seen:
                    seen.add(key)
                    rarest = np.lexsort((s, levels_of(s, levels.value)))
                    heads.append(s[rarest[: _prefix_length(len(s), percent) + _first_matches(len(s), percent) - 1]].astype(np.int64))
                    prints.append(key)
                    sizes.append(len(s))
            lengths = [len(h) for h in heads]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(heads) if heads else [], pa.int64()),
                 pa.array(np.repeat(np.array(prints, np.int64), lengths)),
                 pa.array(np.repeat(np.array(sizes, np.int64), lengths))],
                ["shingle", "print", "n"],
            )

    # Linked sets differ in size by less than the threshold's factor: they lie in the same class of sizes or in neighbours.
    size_class = F.floor(F.log("n") / (1e-6 - np.log(percent / 100))).cast("int")

    def meetings(heads: DataFrame) -> DataFrame:
        """Rows whose shingle another set of about their size has too, with the smallest such set; needs no exchange."""
        rows = heads.select("*", F.explode(F.array(size_class, size_class + 1)).alias("sizes"))
        return _shared(rows, "shingle", "sizes")

    heads = texts.select("text").mapInArrow(prefix, "shingle long, print long, n long").repartition("shingle")
    heads = _shared(heads, "shingle").select("shingle", "print", "n")
    meetings(heads).select("shingle", "print", "n").distinct().write.parquet(work.table("heads"))
    met = spark.read.parquet(work.table("heads"))

    # A partner may be smaller by the threshold's factor, and then guarantees fewer matches.
    least = F.ceil(F.col("n") * percent / 100)
    least_matches = F.least(F.ceil(least * percent / 100), least - F.ceil(least * percent / 100) + 1)
    matched = met.groupBy("print", "n").agg(F.count("*").alias("met")).filter(F.col("met") >= least_matches)
    near = meetings(met.join(matched.select("print"), "print").repartition("shingle")).select("print", "leader").distinct()
    groups = components(near, "print", "leader")

    candidates = profiles.groupBy("print").agg(F.min("id").alias("id"), F.max("n").alias("n")).join(
        groups.withColumnRenamed("node", "print"), "print"
    ).checkpoint()
    size = candidates.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    chosen = candidates.join(size, "root").select("id", "print", "root", "blocks")
    # A table of fixed size tells the few texts to compare from most others before they are exchanged.
    wanted = spark.sparkContext.broadcast(
        frequency_levels(candidates.select(F.xxhash64("id").alias("h")), lambda batch: [batch["h"].to_numpy().view(np.uint64)])
    )

    @F.arrow_udf(T.BooleanType())
    def may_match(hashes: pa.Array) -> pa.Array:
        return pa.array(levels_of(hashes.to_numpy().view(np.uint64), wanted.value) > 0)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].to_pylist(), shingle_words))
            same = pa.array([_fingerprint(s) == p for s, p in zip(sets, batch["print"].to_pylist(), strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["print"], batch["root"], batch["blocks"], pa.array([s.tobytes() for s in sets], pa.binary())],
                ["print", "root", "blocks", "shingles"],
            ).filter(same)

    sets = texts.filter(may_match(F.xxhash64("id"))).join(chosen, "id").select("text", "print", "root", "blocks").mapInArrow(
        whole_sets, "print long, root long, blocks int, shingles binary"
    )
    # Small groups share a task's call; a large one becomes pairs of blocks.
    bundles = 1 + (candidates.agg(F.sum("n")).first()[0] or 0) // BLOCK
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sets.select("*", own.alias("own"), other.alias("other")).select(
        F.when(F.col("blocks") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(bundles))).alias("bundle"),
        F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
        (F.col("blocks") > 1).alias("split"), "print", "shingles",
    )

    def compare(table: pa.Table) -> pa.Table:
        found = {}
        for p, s in zip(table["print"].to_pylist(), table["shingles"].to_pylist(), strict=True):
            found.setdefault(p, np.frombuffer(s, np.uint64))
        prints = list(found)
        links = spanning_links(list(found.values()), percent)
        return pa.table({"a": pa.array([prints[i] for i, _ in links], pa.int64()), "b": pa.array([prints[j] for _, j in links], pa.int64())})

    links = dealt.groupBy("bundle", "split", "x", "y").applyInArrow(compare, "a long, b long")
    joined = components(links, "a", "b").withColumnRenamed("node", "print")
    classes = profiles.filter("n > 0").groupBy("print").agg(F.min("id").alias("class_id")).join(joined, "print", "left")
    classes = classes.select("print", "class_id", F.coalesce("root", "print").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("class_id").alias("component_id"))
    known = classes.join(smallest, "root").select("print", "class_id", "component_id")
    out = profiles.withColumn("print", F.when(F.col("n") > 0, F.col("print"))).join(known, "print", "left")
    return out.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"), F.coalesce("class_id", "id").alias("class_id"),
    )
