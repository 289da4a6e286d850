"""Training sequences of texts that belong together, packed by lexical retrieval.

Documents are dealt to index shards of bounded size as they come. In a shard,
each window starts from a seed document; a BM25 index over the shard returns
the seed's nearest unused neighbours, which fill the window one after another.
The last one is cut where the window ends, and its rest seeds the next window,
so that windows are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.memory import release_memory
from gatehouse.llm.tokens import WordEncoder
from gatehouse.llm.words import text_groups

#: Tokens of an index shard.
SHARD_TOKENS = 2_000_000
#: The usual BM25 parameters: how soon repeats of a term stop to count, and how far long documents are discounted.
REPEATS, LENGTHS = 1.2, 0.75


class LexicalIndex:
    """BM25 weights of a shard's documents by term; terms in half of the documents or more weigh nothing."""

    def __init__(self, docs: list[np.ndarray]):
        counted = [np.unique(d, return_counts=True) for d in docs]
        self.terms = [c[0] for c in counted]
        owners = np.repeat(np.arange(len(docs)), [len(t) for t in self.terms])
        terms, counts = (np.concatenate(c) for c in zip(*counted, strict=True))
        lengths = np.array([len(d) for d in docs])
        width = int(terms.max()) + 1
        holders = np.bincount(terms, minlength=width)
        rarity = np.maximum(0, np.log((len(docs) - holders + 0.5) / (holders + 0.5)))
        damp = REPEATS * (1 - LENGTHS + LENGTHS * lengths[owners] / lengths.mean())
        weights = rarity[terms] * counts * (REPEATS + 1) / (counts + damp)
        kept = weights > 0
        order = np.argsort(terms[kept], kind="stable")
        self.owners, self.weights = owners[kept][order], weights[kept][order].astype(np.float32)
        self.first = np.searchsorted(terms[kept][order], np.arange(width + 1))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document of the shard for the terms of one."""
        terms = self.terms[doc]
        a, b = self.first[terms], self.first[terms + 1]
        lengths = b - a
        at = np.repeat(a - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(self.owners[at], self.weights[at], len(self.terms))


def fill_windows(docs: list[np.ndarray], size: int, last: bool) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int]]]:
    """Windows of pieces (document, start, length), and the documents left with their starts.

    Every window has ``size`` tokens. What remains at the end is left over, or,
    if this is the ``last`` shard, dealt to windows whose lengths are powers of
    two, which need no padding.
    """
    index = LexicalIndex(docs)
    starts, lengths = np.zeros(len(docs), np.int64), np.array([len(d) for d in docs])
    free, remaining, windows, seed, scan = lengths > 0, int(lengths.sum()), [], None, 0
    while remaining >= size or (last and remaining):
        room = size if remaining >= size else 1 << (remaining.bit_length() - 1)
        remaining -= room
        if seed is None:
            while not free[scan]:
                scan += 1
            seed = scan
        window, doc, neighbours = [], seed, None
        while True:
            length = int(min(room, lengths[doc] - starts[doc]))
            window.append((doc, int(starts[doc]), length))
            starts[doc] += length
            room -= length
            free[doc] = starts[doc] < lengths[doc]
            if not room:
                break
            if neighbours is None:
                scores = np.where(free, index.scores(seed), -1.0)
                neighbours = iter(np.argsort(-scores, kind="stable").tolist())
            doc = next(neighbours)
        seed = doc if free[doc] else None
        windows.append(window)
    return windows, [(int(i), int(starts[i])) for i in np.flatnonzero(free)]


def pack_texts(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens, a power of two.

    Each document is its token ids followed by ``end_id``; a null or empty text
    is the end alone. Columns: the id, ``start`` (ids of the document before
    the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    sequence) and ``ids``, little-endian unsigned 32-bit integers. Every id
    lies in exactly one piece; repeated rows are packed each for itself. Only
    a few last sequences of each task are shorter than ``size``; their lengths
    are powers of two. ``tokenizer`` is a file that all tasks can read.
    """
    id_type = dict(docs.dtypes)[id_col]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 33
        encoder, end = WordEncoder(tokenizer), np.array([end_id], np.uint32).tobytes()
        held: list[tuple[object, np.ndarray, int]] = []  # id, ids, and how many of them are packed already
        tokens = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, tokens, sequence
            if not held:
                return
            windows, left = fill_windows([ids[done:] for _, ids, done in held], size, last)
            rows = []
            for window in windows:
                offset = 0
                for doc, start, length in window:
                    own, ids, done = held[doc]
                    rows.append((own, done + start, length, len(ids), sequence, offset, ids[done + start : done + start + length].tobytes()))
                    offset += length
                sequence += 1
            held = [(held[i][0], held[i][1], held[i][2] + start) for i, start in left]
            tokens = sum(len(ids) - done for _, ids, done in held)
            for k in range(0, len(rows), 4096):
                columns = list(zip(*rows[k : k + 4096], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], id_arrow), *(pa.array(c, pa.int64()) for c in columns[1:6]), pa.array(columns[6], pa.binary())],
                    [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

        for batch in batches:
            id_arrow, texts = batch.schema.field("id").type, batch["text"].to_pylist()
            for a, b in text_groups(texts, 1 << 22):
                for own, ids in zip(batch["id"][a:b].to_pylist(), encoder.encode(texts[a:b]), strict=True):
                    held.append((own, np.frombuffer(ids + end, np.uint32), 0))
                    tokens += len(held[-1][1])
                    if tokens >= SHARD_TOKENS:
                        yield from flush(last=False)
        yield from flush(last=True)
        encoder = batch = texts = ids = None
        held.clear()
        release_memory()

    schema = f"`{id_col}` {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(pack, schema)
