"""Quality of texts by gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.labelled import collect_sample
from gatehouse.llm.words import hashed_words, text_groups

#: Kinds of bytes whose shares in a text are statistics: upper and lower case, digits, line ends, other white space,
#: sentence marks, other ASCII marks, and parts of characters beyond ASCII.
_KINDS = 8
_KIND = np.array(
    [7 if c >= 128 else 3 if c == 10 else 4 if c <= 32 else 0 if chr(c).isupper() else 1 if chr(c).islower()
     else 2 if chr(c).isdigit() else 5 if chr(c) in ".,;:?'\"-()" else 6 for c in range(256)], np.uint8,
)
STATISTICS = _KINDS + 8


def text_statistics(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """For each text, its sizes, shares of kinds of bytes, and how far words, word pairs and lines repeat."""
    for a, b in text_groups(texts):
        group = [t or b"" for t in texts[a:b]]
        words, offsets = hashed_words(group)
        kinds = _KIND[np.frombuffer(b"".join(group), np.uint8)]
        ends = np.cumsum([0] + [len(t) for t in group])
        for i, text in enumerate(group):
            size, own = max(1, len(text)), words[offsets[i] : offsets[i + 1]]
            shares = np.bincount(kinds[ends[i] : ends[i + 1]], minlength=_KINDS) / size
            n = max(1, len(own))
            _, counts = np.unique(own, return_counts=True)
            pairs = np.unique(own[1:] ^ (own[:-1] >> np.uint64(1)))
            lines = text.split(b"\n")
            same_next = np.count_nonzero(own[1:] == own[:-1]) / n
            yield np.array(
                [*shares, np.log1p(len(text)), np.log1p(len(own)), size / n, len(counts) / n, len(pairs) / max(1, n - 1),
                 counts.max(initial=0) / n, same_next, len(set(lines)) / len(lines)], np.float32,
            )


@dataclass
class BoostedTrees:
    """Complete binary trees in arrays: node k of a tree has the children 2k+1 and 2k+2."""

    bias: float
    features: np.ndarray  # trees x inner nodes
    bounds: np.ndarray  # trees x inner nodes: larger values go right
    leaves: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability from 0 to 1 for each row of statistics; all rows walk a tree together."""
        total, each = np.full(len(rows), self.bias), np.arange(len(rows))
        depth = int(np.log2(self.leaves.shape[1]))
        for features, bounds, leaves in zip(self.features, self.bounds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[each, features[node]] > bounds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15,
    smoothing: float = 5.0,
) -> BoostedTrees:
    """Boost on the logistic loss; splits are sought among ``bins`` quantiles of each statistic by histograms."""
    inner, width = 2**depth - 1, rows.shape[1] if len(rows) else STATISTICS
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(labels) == 0:
        return BoostedTrees(bias, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, 2**depth)))
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(width)], axis=1)
    score, out = np.full(len(rows), bias), ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        features, bounds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            gains, cuts = np.full((width, count), -1.0), np.zeros((width, count), np.int64)
            for f in range(width):
                at = (node - first) * bins + binned[:, f]
                g = np.bincount(at, slope, count * bins).reshape(count, bins).cumsum(axis=1)
                h = np.bincount(at, curve, count * bins).reshape(count, bins).cumsum(axis=1)
                left, right = g[:, :-1] ** 2 / (h[:, :-1] + smoothing), (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + smoothing)
                gain = left + right - g[:, -1:] ** 2 / (h[:, -1:] + smoothing)
                cuts[f], gains[f] = gain.argmax(axis=1), gain.max(axis=1)
            best = gains.argmax(axis=0)
            own = first + np.arange(count)
            cut = cuts[best, np.arange(count)]
            split = gains[best, np.arange(count)] > 1e-6
            features[own], bounds[own] = best, np.where(split, edges[cut, best], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > bounds[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smoothing)
        score += leaves[leaf]
        for kept, new in zip(out, (features, bounds, leaves), strict=True):
            kept.append(new)
    return BoostedTrees(bias, *map(np.array, out))


def learn_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_texts: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> BoostedTrees:
    """Fit on at most ``max_texts`` labelled documents, chosen by a hash of their id; null labels are left out."""
    rows, marks = collect_sample(docs, labels, label_col, text_statistics, np.float32, max_texts, id_col, text_col)
    return fit_trees(np.array(rows, np.float32).reshape(-1, STATISTICS), marks)


def score_quality(docs: DataFrame, trees: BoostedTrees, text_col: str = "text") -> DataFrame:
    """Adds ``score``, 0 to 1, from statistics of the whole text; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array(list(text_statistics(texts.to_pylist())), np.float32).reshape(-1, STATISTICS)
        return pa.array(shared.value.score(rows), pa.float64())

    return docs.withColumn("score", score(F.col(text_col).cast("binary")))
