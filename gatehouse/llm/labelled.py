"""Bounded samples of labelled documents, as features, for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, features: Callable[[list[bytes | None]], Iterator[np.ndarray]],
    dtype: type, max_texts: int, id_col: str, text_col: str,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of at most ``max_texts`` labelled documents, the ones whose ids hash lowest.

    ``features`` runs in the tasks over whole texts; only its arrays, of
    ``dtype``, travel to the driver. An id with several rows counts by one.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    marked = marked.groupBy("id").agg(F.max("label").alias("label"))
    # At most max_texts rows: safe to send to every task.
    chosen = F.broadcast(marked.orderBy(F.xxhash64("id"), "id").limit(max_texts))

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.astype(dtype).tobytes() for f in features(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(found, pa.binary())], ["id", "label", "features"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(chosen, "id")
    rows = rows.mapInArrow(arrays, f"id {dict(docs.dtypes)[id_col]}, label double, features binary")
    table = rows.orderBy(F.xxhash64("id"), "id").limit(max_texts).toArrow()
    return [np.frombuffer(f, dtype) for f in table["features"].to_pylist()], table["label"].to_numpy()
