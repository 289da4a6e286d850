"""Toxicity of texts by a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the product of two terms'
vectors is the weight of their meeting in one text. So an insult beside the
mention of a group can weigh more than both alone, which a sum of weights
can't express.
"""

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

#: Terms are hashed to so many bits.
TERM_BITS = 20
#: Heads of words count as terms as well, so that inflected and compound forms are recognised.
HEADS = (4, 6, 8)
#: Letters of words; all other ASCII characters separate them.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def text_terms(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The distinct terms of each text: words and heads of longer words; a term that recurs counts as another one too."""
    for a, b in text_groups(texts):
        words, offsets = hashed_words(texts[a:b], HEADS, _LETTERS)
        for i in range(b - a):
            own = words[offsets[i] : offsets[i + 1]].astype(np.uint64) >> np.uint64(64 - TERM_BITS)
            own[:, 1:] ^= np.uint64(0x55555)
            columns = [own[:, 0], *(own[own[:, k] != own[:, k - 1], k] for k in range(1, own.shape[1]))]
            terms, counts = np.unique(np.concatenate(columns).astype(np.uint32), return_counts=True)
            yield np.concatenate([terms, terms[counts > 1] ^ np.uint32(0x2AAAA)])


@dataclass
class FactorizationMachine:
    """Score: bias, weights of the terms present, and products of their vectors pair by pair."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        """Probability from 0 to 1 that a text with these terms is toxic."""
        v = self.vectors[terms].astype(np.float64)
        pairs = 0.5 * float(np.sum(v.sum(axis=0) ** 2 - (v**2).sum(axis=0)))
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[terms].sum(dtype=np.float64) + pairs, -30, 30))))


def fit_machine(
    terms: list[np.ndarray], labels: np.ndarray, factors: int = 4, passes: int = 10, rate: float = 0.1,
    penalty: float = 1e-4, association: float = 20.0,
) -> FactorizationMachine:
    """Learn by adaptive gradient steps over small batches.

    Terms whose chi-square statistic with the label is below ``association``
    get no weight: in long texts most terms are chance companions.
    """
    rng = np.random.default_rng(7)
    size = 1 << TERM_BITS
    kept = np.zeros(0, np.int64)
    if len(terms) and 0 < labels.sum() < len(labels):
        counts = np.bincount(np.concatenate(terms), minlength=size)
        toxic = np.bincount(np.concatenate([t for t, y in zip(terms, labels, strict=True) if y]), minlength=size)
        share = labels.mean()
        excess = (toxic - counts * share) ** 2 / np.maximum(counts * share * (1 - share), 1e-9)
        kept = np.flatnonzero((excess >= association) & (toxic >= 3))
    place = np.full(size, -1)
    place[kept] = np.arange(len(kept))
    rows = [(p := place[t])[p >= 0] for t in terms]
    w, v = np.zeros(len(kept)), rng.normal(0, 0.01, (len(kept), factors))
    gw, gv, bias = np.full(len(kept), 1e-2), np.full((len(kept), factors), 1e-2), float(np.log((labels.mean() + 1e-3) / (1.001 - labels.mean()))) if len(labels) else -3.0
    for _ in range(passes):
        order = rng.permutation(len(rows))
        for k in range(0, len(order), 64):
            chosen = [i for i in order[k : k + 64] if len(rows[i])]
            if not chosen:
                continue
            flat = np.concatenate([rows[i] for i in chosen])
            starts = np.cumsum([0] + [len(rows[i]) for i in chosen])[:-1]
            lengths = np.array([len(rows[i]) for i in chosen])
            own = v[flat]
            sums = np.add.reduceat(own, starts)
            z = bias + np.add.reduceat(w[flat], starts) + 0.5 * (sums**2 - np.add.reduceat(own**2, starts)).sum(axis=1)
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[chosen]
            spread = np.repeat(error, lengths)
            used, inverse = np.unique(flat, return_inverse=True)
            step = np.bincount(inverse, spread) + penalty * len(chosen) * w[used]
            gw[used] += step**2
            w[used] -= rate * step / np.sqrt(gw[used])
            for f in range(factors):
                slope = np.bincount(inverse, spread * (np.repeat(sums[:, f], lengths) - own[:, f])) + penalty * len(chosen) * v[used, f]
                gv[used, f] += slope**2
                v[used, f] -= 0.2 * rate * slope / np.sqrt(gv[used, f])
            bias -= rate * 0.1 * float(error.mean())
    weights, vectors = np.zeros(size, np.float32), np.zeros((size, factors), np.float32)
    weights[kept], vectors[kept] = w, v
    return FactorizationMachine(bias, weights, vectors)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_texts: int = 12_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> FactorizationMachine:
    """Fit on at most ``max_texts`` labelled documents, chosen by a hash of their id; null labels are left out."""
    terms, marks = collect_sample(docs, labels, label_col, text_terms, np.uint32, max_texts, id_col, text_col)
    return fit_machine(terms, marks)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """Adds ``score``, 0 to 1, from the whole text; a null text scores as an empty one, by the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t) for t in text_terms(texts.to_pylist())], pa.float64())

    return docs.withColumn("score", score(F.col(text_col).cast("binary")))
