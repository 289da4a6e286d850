"""Prefix trees, pieces and manifests against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import struct
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from gatehouse.llm import merkle, order, pieces, prefixes
from gatehouse.workspace import Workspace

TURNS = "conv_id long, turn long, role string, text string, key string, depth int"


def plain_tree(turns, conversations):
    """Every opening of every conversation, counted one by one."""
    told = {c: [] for c in conversations if c is not None}
    for c, turn, role, text in turns:
        if c is not None:
            told.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in told.items():
        path = tuple(t[2:] for t in sorted(own))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    kids = defaultdict(list)
    for path in members:
        if path:
            kids[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        below = kids[path]
        leaves[path] = sum(leaves[k] for k in below) or 1
        saved[path] = sum(saved[k] for k in below) + ((len(members[path]) - 1) * len(path[-1][1]) if path else 0)
        ids = ",".join(map(str, sorted(ends[path])))
        rows.append((
            min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
            leaves[path], saved[path], hashlib.sha256(ids.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("band", [2, 8])
def test_prefix_tree_equals_a_count_of_all_openings(spark, monkeypatch, band):
    """With bands of 2 depths, trees of 40 turns take several levels of bands, and hashes several stretches."""
    monkeypatch.setattr(prefixes, "BAND", band)
    monkeypatch.setattr(prefixes, "STRETCH", band**3)
    rng = random.Random(3)
    turns = [(c, t, rng.choice("ab"), rng.choice(["x", "yé"])) for c in range(-3, 60) for t in range(rng.choice([1, 3, 9]))]
    turns += [(100 + k, t, "a", "long") for k in range(3) for t in range(40 - 9 * k)]
    turns += [(7, None, None, None), (None, 1, "a", "x"), (200, 1, None, "x" * 100_000), (70_000, 1, None, "x" * 100_000)]
    ids = [*{t[0] for t in turns}, 300, 301, 300]
    rows = spark.createDataFrame([(*t, "k", 1) for t in turns], TURNS)
    conversations = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    got = sorted((tuple(r) for r in prefixes.prefix_tree(rows, conversations).collect()), key=repr)
    assert got == plain_tree(turns, ids)
    assert prefixes.prefix_tree(rows.limit(0), conversations.limit(0)).count() == 0


def test_numbers_have_no_gaps_in_groups_that_span_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("g"), (F.col("id") % 7).alias("k"))
    got = defaultdict(list)
    for r in order.numbered(rows, "g", ["k"]).collect():
        got[r.g].append((r.position, r.k, r["size"]))
    assert len(got) == 3334
    hot = sorted(got["hot"])
    assert [p for p, _, _ in hot] == list(range(1667)) and [k for _, k, _ in hot] == sorted(k for _, k, _ in hot)


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def renormalised(path: str, rule: str, options: dict) -> str:
    """A copy of the vocabulary that normalises by another rule."""
    with open(vocabulary_file(), "rb") as f:
        parts = b"".join(raw for number, _, raw in pieces._fields(f.read()) if number != 3)
    spec = SentencePieceNormalizer(rule_name=rule, **options).serialized_normalizer_spec()
    size, n = b"", len(spec)
    while n > 127:
        size, n = size + bytes([n & 127 | 128]), n >> 7
    with open(path, "wb") as f:
        f.write(parts + b"\x1a" + size + bytes([n]) + spec)
    return path


@pytest.mark.parametrize(("rule", "options"), [
    (None, {}), ("nmt_nfkc", {}), ("nfkc_cf", {"remove_extra_whitespaces": False}), ("nmt_nfkc", {"add_dummy_prefix": False}),
])
def test_pieces_and_their_bytes_equal_the_library(tmp_path, rule, options):
    path = renormalised(str(tmp_path / "own.model"), rule, options) if rule else vocabulary_file()
    library, encoder, rng = SentencePieceProcessor(model_file=path), pieces.PieceEncoder(path), random.Random(5)
    letters = " 　 \t\n▁aAeé́̈ßﬁ①ｶﾞΣ😀क़İ\x00\x01中the of and "
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(14))) for _ in range(5000)]
    for text in [*texts, "", "  ", " a ", "a  b  ", "word " * 20_000]:
        want = library.encode(text, return_type="proto").pieces
        ids, begins, ends = (struct.unpack(f"<{len(x) // 4}I", x) for x in encoder.encode(text.encode()))
        assert ids == tuple(p.id for p in want), text
        assert (begins, ends) == (tuple(p.begin for p in want), tuple(p.end for p in want)), text


def test_encoded_texts_decode_to_themselves(spark):
    texts = [None, "", "  two  spaces ", "É😀\x00\t\r\n", "tea " * 200_000, "tea", "tea"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = pieces.encode_pieces(docs, vocabulary_file())
    got = {r.doc_id: r for r in pieces.decode_pieces(encoded, vocabulary_file(), keep=["doc_id", "ends"]).collect()}
    assert {k: r.text for k, r in got.items()} == {k: t or "" for k, t in enumerate(texts)}
    assert bytes(got[0]["ids"]) == struct.pack("<2I", 1, 2)
    assert all(struct.unpack("<I", bytes(r.ends)[-4:])[0] == len((texts[k] or "").encode()) for k, r in got.items())
    assert pieces.encode_pieces(docs.limit(0), vocabulary_file()).count() == 0


@pytest.mark.parametrize("rows", [0, 1, 700])
def test_manifest_proves_every_row(spark, rows):
    """One language holds most rows, so its tree has more than one stored level."""
    made = [(k if k % 50 else None, None if k % 40 == 0 else "de" if k % 9 == 0 else "en", "=") for k in range(rows)]
    docs = spark.createDataFrame(made, "doc_id long, lang string, digest string")
    path = Workspace(spark).table("manifest")
    merkle.write_manifest(docs, path, merkle.row_digest(F.col("doc_id"), F.col("lang")), "lang", ["doc_id"], ["digest"])
    proofs = merkle.read_proofs(spark, path)
    got = proofs.withColumn("ok", merkle.folded(F.col("leaf"), F.col("proof")) == F.col("root")).withColumn(
        "forged", merkle.folded(F.sha2(F.lit("x").cast("binary"), 256), F.col("proof")) == F.col("root")
    ).collect()
    assert len(got) == rows and all(r.ok and not r.forged for r in got)

    def joined(*parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def top(nodes):
        while len(nodes) > 1:
            nodes = [joined(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
        return nodes[0]

    def value(v):
        return "-" if v is None else f"{len(str(v))}:{v}"

    trees = defaultdict(list)
    for i, lang, _ in made:
        trees[lang or ""].append((i is not None, i or 0, joined(value(i), value(lang))))
    roots = {lang: top([leaf for *_, leaf in sorted(own)]) for lang, own in trees.items()}
    assert {r.root for r in got} == ({top([roots[k] for k in sorted(roots)])} if rows else set())
    assert {r.subroot for r in got} == set(roots.values())
