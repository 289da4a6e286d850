"""Archives, search, shards and packing against plain versions, on small rows built here; all pages are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gatehouse.llm.nearest import nearest
from gatehouse.llm.packing import pack_texts
from gatehouse.llm.sharding import shard_by_size
from gatehouse.llm.warc import normalise_archives, read_archives, write_archives
from gatehouse.workspace import Workspace


def test_archives_give_every_page_back(spark):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(3, "http://a/", page), (1, "http://b/\nx", page), (2, None, None), (4, "u", ""), (5, "u", "tiny"), (6, "u", "tiny"), (7, "u", "z" * 3_000_000), (1, "http://b/\nx", page)]
    ws = Workspace(spark)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    write_archives(pages, ws.table("streams"))
    archives = normalise_archives(spark, ws.table("streams"), ws.table("archives"))
    assert archives.agg(F.sum("records")).first()[0] == len(rows)
    got = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0, bytes(r.payload or b"")) for r in read_archives(spark, ws.table("archives")).collect())
    data = lambda t: (t or "").encode()
    want = sorted((i, len(data(t)), hashlib.sha256(data(t)).hexdigest(), "revisit" if i == 3 else "response", 1 if i == 3 else 0, b"" if i == 3 else data(t)) for i, _, t in rows)
    assert got == want


def test_nearest_equals_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = {i: [float(x) for x in rng.integers(-2, 3, 20) / 4] for i in range(300)}
    rows = [*vectors.items(), (5, vectors[5]), (1000, None), (1001, [None] * 20), (1002, [float("nan")] * 20), (1003, [0.5, 0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest(df, F.col("vec_id") % 50 == 0, k=7).collect()}
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors.items()}
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        assert [got[q, k + 1] for k in range(7)] == [(i, -s) for s, i in best]
    assert len(got) == 42 and nearest(df.limit(0), F.lit(True), k=3).count() == 0


def test_shards_are_near_equal_and_slots_have_no_gaps(spark):
    rng = random.Random(2)
    rows = [(i, 7 if i % 3 == 0 else rng.randrange(-(2**63), 2**63), rng.randrange(8, 200)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text_key long, size long")
    # A third of the rows share a key's upper half.
    df = df.withColumn("key", F.when(F.col("text_key") == 7, F.xxhash64("doc_id").bitwiseAND(F.lit(2**32 - 1))).otherwise(F.col("text_key")))
    shards = defaultdict(list)
    for r in shard_by_size(df, "key", "size", 8).collect():
        shards[r.shard].append(r)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 400
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert shard_by_size(df.limit(0), "key", "size", 8).count() == 0


def test_packed_pieces_hold_every_id_once_without_padding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [None, "", "It's Á naïve!! x—y, don't 12,5km K <|endoftext|> ok", "　a b İI ΣΣ. l'eau… ½² áb", "the same text again " * 300]
    rows = list(enumerate([*odd, *(f"story {i % 7} of the {i} rivers, " * (i % 50) for i in range(200))])) + [(1, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    pieces, sequences = defaultdict(list), defaultdict(int)
    for r in pack_texts(df.coalesce(2), path, end_id=2, size=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id] += r.length
        assert len(r.ids) == 4 * r.length
    vocabulary = Tokenizer.from_file(path)
    for i, text in rows:
        want = [*vocabulary.encode(text or "", add_special_tokens=False).ids, 2] * (2 if i == 1 else 1)
        assert np.frombuffer(b"".join(bytes(p.ids) for p in sorted(pieces[i], key=lambda p: p.start)), np.uint32).tolist() == want
    assert all(n & (n - 1) == 0 and n <= 256 for n in sequences.values())
    assert pack_texts(df.limit(0), path, end_id=2).count() == 0


def test_shards_hold_whole_documents(spark, tmp_path, monkeypatch):
    from gatehouse.llm import queries

    spark.createDataFrame([(1, "web", "one text"), (2, "web", None)], "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    placed = []
    monkeypatch.setattr(queries, "shard_by_size", lambda *a, **b: placed.append(shard_by_size(*a, **b)) or placed[-1])
    rows = {r.doc_id: r for r in queries.sharded_documents(spark, str(tmp_path)).collect()}
    assert {r.doc_id: (r.source, r.text) for r in placed[0].collect()} == {1: ("web", "one text"), 2: ("web", None)}
    assert rows[1]["size"] == 16 and rows[2]["size"] == 8 and rows[2].text_crc32 == 0
