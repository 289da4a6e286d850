"""How often hashed items occur in a corpus, to within a factor, in a table of fixed size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE = 1 << 16


def levels_of(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The level of each 64-bit hash in a table made by ``frequency_levels``."""
    return levels[_cells(hashes, len(levels))]


def _cells(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _packed(counts: np.ndarray, part: int) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(counts), SLICE):
        piece = pa.compress(counts[k : k + SLICE].astype(np.uint32).tobytes(), "zstd")
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array([k // SLICE], pa.int32()), "part": pa.array([part], pa.int32()),
             "counts": pa.array([piece.to_pybytes()], pa.binary())}
        )


def _total(table: pa.Table) -> np.ndarray:
    total = np.zeros(SLICE, np.uint64)
    for piece in table["counts"].to_pylist():
        total += np.frombuffer(pa.decompress(piece, SLICE * 4, "zstd"), np.uint32)
    return np.minimum(total, 2**32 - 1)


def _added(table: pa.Table) -> pa.Table:
    packed = pa.compress(_total(table).astype(np.uint32).tobytes(), "zstd").to_pybytes()
    return pa.table({"slice": table["slice"][:1], "part": pa.array([0], pa.int32()), "counts": pa.array([packed], pa.binary())})


def _levels(table: pa.Table) -> pa.Table:
    levels = (2 * np.log2(_total(table) + 1.0)).astype(np.uint8).tobytes()
    return pa.table({"slice": table["slice"][:1], "levels": pa.array([levels], pa.binary())})


def frequency_levels(df: DataFrame, items: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = 22) -> np.ndarray:
    """One level a cell: about twice the binary logarithm of the number of items in it.

    ``items`` turns a batch of ``df`` into arrays of hashes. Every task counts
    all its rows into a table of ``2**bits`` cells; the tables are added
    up in two steps, each over at most the square root of the number of tasks.
    """
    width = max(1, math.isqrt(df.rdd.getNumPartitions()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        counts, held, size = np.zeros(1 << bits, np.int32), [], 0
        for batch in batches:
            for hashes in items(batch):
                held.append(_cells(hashes, 1 << bits))
                size += len(hashes)
                if size > 1 << 20:
                    found, n = np.unique(np.concatenate(held), return_counts=True)
                    counts[found] += n.astype(np.int32)
                    held, size = [], 0
        if held:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            counts[found] += n.astype(np.int32)
        yield from _packed(counts, TaskContext.get().partitionId() % width)

    schema = "slice int, part int, counts binary"
    tables = df.mapInArrow(count, schema)
    tables = tables.groupBy("slice", "part").applyInArrow(_added, schema)
    levels = np.zeros(1 << bits, np.uint8)
    # One byte a cell, whatever the size of the corpus.
    for row in tables.groupBy("slice").applyInArrow(_levels, "slice int, levels binary").collect():
        levels[row["slice"] * SLICE : (row["slice"] + 1) * SLICE] = np.frombuffer(row["levels"], np.uint8)
    return levels
