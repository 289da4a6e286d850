"""Shards of near equal size by histogram sort.

Splitters between the shards are found without sorting: candidate keys are
laid between the bounds known so far, every task counts the exact bytes and
rows below each, and the bounds close in until every splitter is within the
tolerance. Then the rows are exchanged once, each straight to its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.workspace import Workspace

#: Candidates laid between the bounds of a splitter in each round.
PROBES = 15
#: Rows that one task puts in order; shards of more rows are made of several ranges.
RANGE_ROWS = 1_000_000
_LOW, _HIGH = -(2**63), 2**63 - 1


def _below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows whose key is less than each of the sorted probes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(probes) + 1), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, np.minimum(batch["key"].to_numpy(), _HIGH - 1), "right")
            size += np.bincount(at, batch["size"].to_numpy(), len(size))
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict({"at": used, "size": size[used].astype(np.int64), "rows": rows[used]})

    sums = keys.mapInArrow(count, "at long, size long, rows long").groupBy("at").agg(F.sum("size"), F.sum("rows")).collect()
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for at, s, r in sums:
        size[at], rows[at] = s, r
    return size.cumsum()[:-1], rows.cumsum()[:-1]


def find_splitters(keys: DataFrame, parts: int, tolerance: float = 1e-4) -> tuple[list[int], list[int]]:
    """Keys that cut the bytes of ``keys`` (columns key, size) into equal parts, and the rows below each.

    A splitter is final when the bytes below it are within ``tolerance`` of a
    part from the exact share, or when no row lies between its bounds; then
    the nearer bound is taken.
    """
    total = keys.agg(F.sum("size"), F.count("*")).first()
    size, rows = total[0] or 0, total[1]
    wanted = [size * (i + 1) / parts for i in range(parts - 1)]
    # Of each splitter: key, bytes below and rows below, at the lower and the upper bound.
    bounds = [[(_LOW, 0, 0), (_HIGH, size, rows)] for _ in wanted]

    def open_bounds() -> list[int]:
        near = lambda i: min(abs(b[1] - wanted[i]) for b in bounds[i]) <= tolerance * size / parts
        return [i for i, (lo, hi) in enumerate(bounds) if not near(i) and hi[2] > lo[2] and hi[0] - lo[0] > 1]

    while pending := open_bounds():
        probes = np.array(sorted({
            lo[0] + (hi[0] - lo[0]) * (j + 1) // (PROBES + 1) for i in pending for lo, hi in [bounds[i]] for j in range(PROBES)
        }), np.int64)
        below, before = _below(keys, probes)
        for i in pending:
            known = [*bounds[i], *((int(p), int(s), int(r)) for p, s, r in zip(probes, below, before, strict=True))]
            bounds[i] = [max(b for b in known if b[1] <= wanted[i]), min(b for b in known if b[1] > wanted[i])]
    chosen = sorted(min(b, key=lambda x: abs(x[1] - w)) for b, w in zip(bounds, wanted, strict=True))
    return [c[0] for c in chosen], [c[2] for c in chosen]


def shard_by_size(rows: DataFrame, key_col: str, size_col: str, shards: int) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps, in key order).

    ``key_col`` is a non-null long by which rows are dealt in ranges, so equal
    and neighbouring keys lie together; ``size_col`` a non-null long. Rows of
    one key share a shard: use keys that differ where groups may be large.
    All columns are kept; an empty table gives no rows.
    """
    work = Workspace(rows.sparkSession)
    rows.select(F.col(key_col).alias("key"), F.col(size_col).alias("size")).write.parquet(work.table("keys"))
    keys = rows.sparkSession.read.parquet(work.table("keys"))
    ranges = -(-keys.count() // (shards * RANGE_ROWS)) or 1
    splitters, before = find_splitters(keys, shards * ranges)
    cuts, starts = np.array(splitters, np.int64), np.array([0, *before])
    starts = starts - np.repeat(starts[::ranges], ranges)

    @F.arrow_udf(T.IntegerType())
    def range_of(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, np.minimum(key.to_numpy(), _HIGH - 1), "right"), pa.int32())

    @F.arrow_udf(T.LongType())
    def start_of(number: pa.Array) -> pa.Array:
        return pa.array(starts[number.to_numpy()], pa.int64())

    order = Window.partitionBy("_range").orderBy(key_col, *[c for c in rows.columns if c != key_col])
    placed = rows.withColumn("_range", range_of(key_col)).withColumn("_start", start_of("_range"))
    placed = placed.withColumn("slot", F.col("_start") + F.row_number().over(order) - 1)
    return placed.withColumn("shard", F.floor(F.col("_range") / ranges).cast("int")).drop("_range", "_start")
