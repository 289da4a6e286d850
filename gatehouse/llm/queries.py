"""The operators of this package applied to whole tables, with production parameters.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document, page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.contamination import contaminated_texts
from gatehouse.llm.nearest import nearest
from gatehouse.llm.packing import pack_texts
from gatehouse.llm.pieces import decode_pieces, encode_pieces
from gatehouse.llm.quality import learn_quality, score_quality
from gatehouse.llm.credentials import secret_findings, span_list
from gatehouse.llm.sharding import shard_by_size
from gatehouse.llm.similar import similar_texts
from gatehouse.llm.toxicity import learn_toxicity, score_toxicity
from gatehouse.llm.warc import normalise_archives, read_archives, write_archives
from gatehouse.workspace import Workspace


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id; the last one for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(folds - 1))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of the spans of known shape, and all spans."""
    found = _table(spark, base_dir, "documents").select("doc_id", secret_findings("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")
    base = F.filter("found", lambda f: f["kind"] != "named")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"),
        count("named").alias("n_named"),
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by 90 % shared three-word runs."""
    return similar_texts(_table(spark, base_dir, "documents"), shingle_words=3, percent=90)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the documents is held out from learning."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = _fold(3) == 1
    labels = _table(spark, base_dir, "labels").filter(~held_out)
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page as its record in normalised WARC archives tells it."""
    work = Workspace(spark)
    write_archives(_table(spark, base_dir, "pages"), work.table("streams"))
    normalise_archives(spark, work.table("streams"), work.table("archives"))
    records = read_archives(spark, work.table("archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one, by exact inner product."""
    return nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document; a fifth of the documents is held out from learning."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    labels = _table(spark, base_dir, "labels").filter(~held_out)
    scored = score_quality(docs, learn_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents in 24 shards of near equal bytes, copies of a text side by side."""
    text = F.coalesce("text", F.lit(""))
    # Half of the key comes from the text, half from the id: copies are neighbours, and a large group of them can still be cut.
    key = F.xxhash64(text).bitwiseAND(F.lit(-(2**32))).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(2**32 - 1)))
    size = (F.octet_length(text) + 8).cast("long")
    rows = _table(spark, base_dir, "documents").withColumns({"_size": size, "_key": key})
    return shard_by_size(rows, "_key", "_size", shards=24).select(
        "doc_id", F.col("_size").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents contain, also with other numbers, names or units."""
    return contaminated_texts(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_texts(_table(spark, base_dir, "documents"), vocabulary, end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's piece ids, the bytes they stand for, and the text they spell, as digests."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(_table(spark, base_dir, "documents"), vocabulary)
    encoded = encoded.withColumn("spans", F.sha2(F.concat("begins", "ends"), 256)).drop("begins", "ends")
    return decode_pieces(encoded, vocabulary, keep=["doc_id", "spans"]).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"), F.col("spans").alias("spans_sha256"),
    )
