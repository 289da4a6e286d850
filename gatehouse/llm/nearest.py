"""Exact top-k search by inner product, dimension block by dimension block.

Vectors lie in columns. A query's products are summed over a few dimensions
at a time; after each block, a candidate whose sum can't reach the k-th best
score any more is left out, since the rest adds at most the product of both
vectors' remaining lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Dimensions summed between two looks at the bounds.
DIMENSIONS = 8
#: Vectors, and queries, handled together.
ROWS = 4096
_PACKED = "dims int, ids binary, columns binary"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one length as a block: their ids, and their components column by column."""
    for batch in batches:
        lengths = np.array([len(v) for v in batch["vector"]], np.int64)
        for dims in np.unique(lengths[lengths > 0]):
            own = batch.filter(pa.array(lengths == dims))
            rows = own["vector"].flatten().to_numpy().reshape(-1, dims)
            ids = own["id"].to_numpy()
            for k in range(0, len(ids), ROWS):
                yield pa.RecordBatch.from_pydict(
                    {"dims": pa.array([dims], pa.int32()), "ids": [ids[k : k + ROWS].tobytes()], "columns": [rows[k : k + ROWS].T.tobytes()]}
                )


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of different ids; ties go to the smaller id."""
    order = np.lexsort((ids, -scores))
    first = np.sort(np.unique(ids[order], return_index=True)[1])[:k]
    return scores[order[first]], ids[order[first]]


def _remaining(columns: np.ndarray) -> np.ndarray:
    """For each block of dimensions, the length of what comes after it; a row per block."""
    squares = np.add.reduceat(columns.astype(np.float64) ** 2, np.arange(0, len(columns), DIMENSIONS), axis=0)
    return np.sqrt(np.maximum(squares[::-1].cumsum(axis=0)[::-1] - squares, 0))


def search_block(
    query: np.ndarray, query_id: int, rest: np.ndarray, columns: np.ndarray, ids: np.ndarray, rests: np.ndarray,
    best: tuple[np.ndarray, np.ndarray], k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block of vectors into the best scores of one query."""
    alive = np.flatnonzero(ids != query_id)
    sums = np.zeros(len(alive), np.int64)
    for b, d in enumerate(range(0, len(query), DIMENSIONS)):
        block = columns[d : d + DIMENSIONS]
        sums += query[d : d + DIMENSIONS] @ (block if len(alive) == len(ids) else block[:, alive])
        reach = rest[b] * rests[b, alive] * (1 + 1e-9) + 1
        # The k-th best of what is certain is a bound as well as the best of earlier blocks.
        floor = best[0][-1] if len(best[0]) == k else -np.inf
        kept = sums + reach >= floor
        alive, sums = alive[kept], sums[kept]
    return _best(np.concatenate([best[0], sums]), np.concatenate([best[1], ids[alive]]), k)


def nearest(vectors: DataFrame, is_query: Column, k: int, scale: float = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)`` first. Null vectors and those with
    null or non-finite components, or a null id, take no part; vectors of
    another length than the query's aren't compared with it. Repeated rows of
    an id count once, with their best score.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    columns = (F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
    blocks = rows.select(*columns).mapInArrow(_packed, _PACKED)
    queries = rows.filter(is_query).select(*columns).mapInArrow(_packed, _PACKED).select(
        F.monotonically_increasing_id().alias("block"), "dims", F.col("ids").alias("query_ids"), F.col("columns").alias("queries")
    ).checkpoint()
    # Every block of vectors meets every block of queries; copies of the queries spread that work over the tasks.
    spread = vectors.sparkSession.sparkContext.defaultParallelism * 4
    numbers = queries.select("block", "dims")  # one row for thousands of queries
    met = blocks.join(F.broadcast(numbers), "dims").withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(spread)))
    copies = queries.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))))
    pairs = met.join(copies.drop("dims"), ["block", "slot"]).select("block", "dims", "ids", "columns", "query_ids", "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, own, found = None, None, []

        def results() -> Iterator[pa.RecordBatch]:
            if own is not None and len(own):
                scores, ids = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
                yield pa.RecordBatch.from_pydict({"query_id": np.repeat(own, [len(f[0]) for f in found]), "vec_id": ids, "score": scores})

        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    yield from results()
                    block, own = row["block"], np.frombuffer(row["query_ids"], np.int64)
                    queries = np.frombuffer(row["queries"], np.int64).reshape(row["dims"], -1)
                    rest, found = _remaining(queries), [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own)
                ids = np.frombuffer(row["ids"], np.int64)
                columns = np.frombuffer(row["columns"], np.int64).reshape(row["dims"], -1)
                rests = _remaining(columns)
                for q, query_id in enumerate(own):
                    found[q] = search_block(queries[:, q], query_id, rest[:, q], columns, ids, rests, found[q], k)
        yield from results()

    scores = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    scores = scores.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    # At most k rows of each task meet here for a query.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rows = scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return rows.select("query_id", "rank", "vec_id", "score")
