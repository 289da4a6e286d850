"""SentencePiece ids of texts, each with the bytes of the source that it stands for.

A model first normalises a text: the longest prefix found in its compiled
character map is replaced, again and again, and spaces become visible marks.
Done here, this keeps for every normalised byte where it came from, so that
each piece can be traced to bytes of the original text. The vocabulary then
splits the normalised text as it is.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gatehouse.llm.words import text_groups

MARK = "▁".encode()
REPLACEMENT = "�".encode()
#: Characters of ASCII with another one behind them.
_PLAIN = re.compile(rb"[!-~]+(?=[ -~]|$)")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Number, value and raw bytes of each field of a serialized protocol buffer."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        start = at
        tag = number()
        if tag & 7 == 0:
            value = number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            value = message[at : at + size]
            at += size
        yield tag >> 3, value, message[start:at]


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings, and their replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    def _child(self, node: int, byte: int) -> int | None:
        """Where the children of the child for ``byte`` start, if there is one."""
        unit = self.units[node ^ byte]
        return (node ^ byte) if unit & 0x800000FF == byte else None

    def _base(self, at: int) -> int:
        unit = self.units[at]
        return at ^ ((unit >> 10) << ((unit & 512) >> 6))

    def longest(self, text: bytes, start: int) -> tuple[bytes | None, int]:
        """Replacement and length of the longest key that ``text`` has at ``start``."""
        if not self.units:
            return None, 0
        found, length, node = None, 0, self._base(0)
        for at in range(start, len(text)):
            child = self._child(node, text[at])
            if child is None:
                break
            node = self._base(child)
            if self.units[child] & 256:
                found, length = self.units[node] & 0x7FFFFFFF, at + 1 - start
        return self._text(found), length

    def leaves_plain(self) -> bool:
        """Whether no key begins with two printable ASCII characters or is a single one."""
        if not self.units:
            return True
        printable = range(32, 127)
        for child in filter(None, (self._child(self._base(0), a) for a in printable)):
            if self.units[child] & 256 or any(self._child(self._base(child), b) is not None for b in printable):
                return False
        return True

    def _text(self, offset: int | None) -> bytes | None:
        return None if offset is None else self.texts[offset : self.texts.index(b"\0", offset)]


class Normaliser:
    """Normalises UTF-8 text as a model demands and keeps the source of each byte."""

    def __init__(self, spec: bytes):
        values = {k: v for k, v, _ in _fields(spec)}
        self.map = CharacterMap(values.get(2, b""))
        self.dummy, self.squeeze, escape = (bool(values.get(k, 1)) for k in (3, 4, 5))
        self.space = MARK if escape else b" "
        self.plain = self.map.leaves_plain()

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the source position of each of its bytes and of its end."""
        if not text:
            return b"", np.zeros(1, np.uint32)
        if self.map.units or self.squeeze or not _valid(text):
            return self._stepwise(text)
        # Only spaces change: all bytes at once. Bytes within a character have its start as their source.
        codes = np.frombuffer((b" " if self.dummy else b"") + text, np.uint8)
        starts = np.maximum.accumulate(np.where(codes & 0xC0 == 0x80, 0, np.arange(len(codes))))
        source = np.repeat(starts, np.where(codes == 32, len(self.space), 1))
        source = np.append(source, len(codes)) - self.dummy
        return codes.tobytes().replace(b" ", self.space), np.maximum(source, 0).astype(np.uint32)

    def _stepwise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        out, source, at = bytearray(), [], 0
        started, after_space = not self.squeeze, self.squeeze
        if started and self.dummy:
            out += self.space
            source += [0] * len(self.space)
        while at < len(text):
            word = self.plain and started and _PLAIN.match(text, at)
            if word:
                out += word[0]
                source += range(at, word.end())
                at, after_space = word.end(), False
                continue
            new, length = self.map.longest(text, at)
            if not length:
                length = _character(text, at)
                new, length = (text[at : at + length], length) if length else (REPLACEMENT, 1)
            if not started and new != b" ":  # spaces at the start are dropped before one may be put there
                started = True
                if self.dummy:
                    out += self.space
                    source += [at] * len(self.space)
            if started:
                new = new.lstrip(b" ") if after_space else new
                after_space = self.squeeze and (new.endswith(b" ") if new else after_space)
                shown = new.replace(b" ", self.space)
                out += shown
                source += [at] * len(shown)
            at += length
        source.append(at)
        while self.squeeze and out.endswith(self.space):
            del out[-len(self.space) :]
        return bytes(out), np.array(source[: len(out) + 1], np.uint32)


def _valid(text: bytes) -> bool:
    try:
        text.decode()
    except UnicodeDecodeError:
        return False
    return True


def _character(text: bytes, at: int) -> int:
    """Bytes of the UTF-8 character at ``at``; 0 if it isn't one."""
    lead = text[at]
    length = 1 if lead < 128 else 2 if lead < 224 else 3 if lead < 240 else 4
    try:
        text[at : at + length].decode()
    except UnicodeDecodeError:
        return 0
    return length


class PieceEncoder:
    """Encodes texts by a SentencePiece model file."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as f:
            model = f.read()
        parts = list(_fields(model))
        trainer = {k: v for field, value, _ in parts if field == 2 for k, v, _ in _fields(value)}
        kinds = {next((v for k, v, _ in _fields(value) if k == 3), 1) for field, value, _ in parts if field == 1}
        if trainer.get(24) or 4 in kinds or 6 not in kinds:
            raise ValueError("the model must spell unknown characters in bytes, put spaces before words and have no pieces of the user's")
        self.normalise = Normaliser(next((value for field, value, _ in parts if field == 3), b""))
        # The vocabulary gets normalised text, which it must take as it is.
        plain = b"\x0a\x08identity\x18\x00\x20\x00" + (b"" if self.normalise.space == MARK else b"\x28\x00")
        bare = b"".join(raw for field, _, raw in parts if field != 3) + b"\x1a" + bytes([len(plain)]) + plain
        self.pieces = SentencePieceProcessor(model_proto=bare)
        vocabulary = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.lengths = np.array([1 if self.pieces.is_byte(i) else len(p.encode()) for i, p in enumerate(vocabulary)])

    def encode(self, text: bytes) -> tuple[bytes, bytes, bytes]:
        """The ids of a text, and where the source of each begins and ends, all as little-endian 32-bit integers."""
        normal, source = self.normalise(text)
        ids = self.pieces.encode_as_numpy(normal.decode())
        bounds = source[np.append(0, np.cumsum(self.lengths[ids]))]
        return ids.astype("<u4").tobytes(), bounds[:-1].tobytes(), bounds[1:].tobytes()


def _in_groups(batches: Iterator[pa.RecordBatch], column: str, each: Callable[[list[bytes]], dict]) -> Iterator[pa.RecordBatch]:
    """Batches with the columns added that ``each`` makes of the values in ``column``, a few megabytes at a time."""
    for batch in batches:
        values = [v or b"" for v in batch[column].to_pylist()]
        for a, b in text_groups(values, 1 << 22):
            kept = {c: batch[c][a:b] for c in batch.schema.names if c != column}
            yield pa.RecordBatch.from_pydict(kept | each(values[a:b]))


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's ids by a SentencePiece model, between its begin and end ids, and their places in the text.

    Columns: the id; ``ids``; ``begins`` and ``ends``, the bytes of the text that
    each id stands for. The last three hold little-endian unsigned 32-bit
    integers. Ids are those of the library's own encoder. Characters spelled
    out in bytes belong to the last of these ids. A null text counts as empty
    and has the two outer ids alone; repeated rows are encoded each for itself.
    ``model_file`` must be readable by all tasks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_file)
        outer = [np.array([i], np.uint32).tobytes() for i in (encoder.pieces.bos_id(), encoder.pieces.eos_id())]

        def group(texts: list[bytes]) -> dict:
            ids, begins, ends = [], [], []
            for text, (own, begin, end) in zip(texts, map(encoder.encode, texts), strict=True):
                first, last = bytes(4), len(text).to_bytes(4, "little")
                ids.append(outer[0] + own + outer[1])
                begins.append(first + begin + last)
                ends.append(first + end + last)
            return {"ids": pa.array(ids, pa.binary()), "begins": pa.array(begins, pa.binary()), "ends": pa.array(ends, pa.binary())}

        yield from _in_groups(batches, "text", group)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    out = rows.mapInArrow(encode, f"id {dict(docs.dtypes)[id_col]}, ids binary, begins binary, ends binary")
    return out.withColumnRenamed("id", id_col) if id_col != "id" else out


def decode_pieces(rows: DataFrame, model_file: str, ids_col: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Each row's ``ids`` and the ``text`` that they spell; null ids count as none.

    ``keep`` names other columns to carry along (``doc_id`` unless told otherwise).
    """
    keep = ["doc_id"] if keep is None else keep

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_file=model_file)

        def group(values: list[bytes]) -> dict:
            texts = [pieces.decode(np.frombuffer(v, np.int32)) for v in values]
            return {"ids": pa.array(values, pa.binary()), "text": pa.array(texts, pa.string())}

        yield from _in_groups(batches, "packed", group)

    row = F.struct(*keep).alias("row")
    out = rows.select(row, F.col(ids_col).alias("packed")).mapInArrow(
        decode, f"row {rows.select(row).schema['row'].dataType.simpleString()}, ids binary, text string"
    )
    return out.select(*(F.col("row")[c].alias(c) for c in keep), "ids", "text")
