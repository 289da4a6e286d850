"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage takes all rows that the one before kept. Its result is written as
Parquet to the shared folder and read again, so a lost executor costs at most
the stage that runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.contamination import contaminated_texts
from gatehouse.llm.packing import pack_texts
from gatehouse.llm.credentials import mask_secrets
from gatehouse.llm.similar import similar_texts
from gatehouse.llm.toxicity import learn_toxicity, score_toxicity
from gatehouse.workspace import Workspace

#: Documents that score as high or higher are left out as toxic.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out toxic documents, judged by a model learned from the labelled ones."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    scored = score_toxicity(_carried(docs), learn_toxicity(docs, labels))
    return scored.filter(F.col("score") < TOXIC).select("document.*")


def _carried(docs: DataFrame) -> DataFrame:
    """The texts, with the whole rows beside them in one column, so that no other name can clash."""
    return docs.select("text", F.struct("*").alias("document"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Carried documents with a ``key`` of id and text, as ids can repeat or be null; null ids come last."""
    key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), F.col("document.doc_id").alias("doc"), F.xxhash64("text").alias("hash"))
    return _carried(docs).withColumn("key", key)


def _leave_out(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose key isn't in ``dropped``.

    The keys are written first: Spark then knows their size before it plans the
    join, and exchanges the texts only if the keys are too many to broadcast.
    """
    spark = docs.sparkSession
    path = Workspace(spark).table("dropped")
    dropped.select("key").distinct().write.parquet(path)
    return _keyed(docs).join(spark.read.parquet(path), "key", "left_anti").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group that shares 80 % of its five-word runs."""
    path = Workspace(spark).table("groups")
    similar_texts(_keyed(docs), shingle_words=5, percent=80, id_col="key").write.parquet(path)
    groups = spark.read.parquet(path)
    copies = groups.filter(F.col("component_id") != F.col("key")).select("key")
    # Rows alike in id and text share a key: all are left out, then one comes back.
    repeated_path = Workspace(spark).table("repeated")
    first = groups.filter((F.col("component_id") == F.col("key")) & (F.col("n_shingles") > 0))
    first.groupBy("key").count().filter("count > 1").select("key").write.parquet(repeated_path)
    repeated = spark.read.parquet(repeated_path)
    one_each = _keyed(docs).join(repeated, "key", "left_semi").dropDuplicates(["key"]).select("document.*")
    return _leave_out(docs, copies.union(repeated)).union(one_each)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _leave_out(docs, contaminated_texts(_keyed(docs), benchmark, id_col="key"))


def mask_document_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts; the count of characters follows."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of 4096 ids, related documents together."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_document_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``base_dir``."""
    work = Workspace(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work.table(name.replace(" ", "_"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
