"""WARC archives of web pages: written, normalised to one gzip member a record, and read by offset.

An archive compressed as one gzip stream can only be read from its start.
Normalising inflates it once, writes every record as a gzip member of its own
and an index of their offsets beside it, after which any record can be read
alone.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import os
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.workspace import Workspace

#: Payloads of fewer bytes are always stored in full.
LEAST_REVISIT = 100
_ID = "urn:page:"


def _file(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The store that a path lies in, and the path there."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return pa.fs.LocalFileSystem(), parts.path
    return pa.fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write each page as a WARC record, one gzip stream a task, into ``folder``.

    The payload is the page in UTF-8, empty for a null. Of the pages with equal
    payloads of at least ``LEAST_REVISIT`` bytes, the one with the smallest id
    becomes a response record; the others become revisits of it without a
    payload. Repeated rows of that smallest id are responses too.
    """
    work = Workspace(pages.sparkSession)
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col).cast("string"), r"[\s\p{Cntrl}]+", "%20").alias("url"),
        payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha2(payload.cast("binary"), 256).alias("digest"),
    )
    repeated = rows.filter(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    repeated.filter("first < last").select("digest", "first").write.parquet(work.table("repeated"))
    # Read back, so that the plan knows its size and sends it to the pages where it is small.
    rows = rows.join(pages.sparkSession.read.parquet(work.table("repeated")), "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Date: {now}\r\nWARC-Record-ID: <{_ID}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), "url"), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), "digest",
        F.when(revisit, F.concat(
            F.lit(f"\r\nWARC-Refers-To: <{_ID}"), F.col("first").cast("string"),
            F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block, F.lit("\r\n\r"),
    )
    # The writer ends each row by a line feed, the last byte of a record.
    rows.select(record).write.options(compression="gzip", lineSep="\n", **{"zlib.compress.level": "BEST_SPEED"}).text(folder)


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """Headers in lower case, head and block of the next record; None at the end."""
    head = []
    while (line := stream.readline()) not in (b"\r\n", b""):
        head.append(line)
    if not head:
        return None
    fields = dict(line.decode("utf-8", "replace").rstrip("\r\n").split(": ", 1) for line in head[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    block = stream.read(int(fields["content-length"]))
    stream.read(4)
    return fields, b"".join(head), block


def normalise_archives(spark: SparkSession, source: str, target: str, level: int = 5) -> DataFrame:
    """Rewrite the gzip archives of ``source`` into ``target``, one member a record, each with an index.

    Each archive is streamed by one task, which holds one record at a time and
    gives its files their names when they are complete; a repeated task writes
    the same files. Returns a row per archive: ``archive``, ``records``, ``bytes``.
    """
    archives = spark.read.format("binaryFile").load(source).select("path")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            own, there = _file(path)
            store, folder = _file(target)
            store.create_dir(folder, recursive=True)
            name = os.path.basename(there).split(".")[0]
            final, part = f"{folder}/{name}.warc.gz", f"{folder}/_{name}.{os.urandom(8).hex()}"
            offset, index = 0, []
            with own.open_input_stream(there, compression=None) as packed, store.open_output_stream(f"{part}.gz", compression=None) as out:
                stream = gzip.GzipFile(fileobj=packed)
                while record := read_record(stream):
                    fields, head, block = record
                    deflate = zlib.compressobj(level, zlib.DEFLATED, 31)
                    member = deflate.compress(b"".join((head, b"\r\n", block, b"\r\n\r\n"))) + deflate.flush()
                    out.write(member)
                    index.append({"archive": final, "offset": offset, "length": len(member), "record_id": fields["warc-record-id"]})
                    offset += len(member)
            with store.open_output_stream(f"{part}.index", compression=None) as out:
                for entry in index:
                    out.write(json.dumps(entry).encode() + b"\n")
            store.move(f"{part}.gz", final)
            store.move(f"{part}.index", f"{folder}/{name}.index.json")
            yield pa.RecordBatch.from_pydict({"archive": [final], "records": [len(index)], "bytes": [offset]})

    done = archives.repartition(max(1, archives.count())).mapInArrow(rewrite, "archive string, records long, bytes long")
    done.write.parquet(f"{target}/_archives")
    return spark.read.parquet(f"{target}/_archives")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of normalised archives, read member by member by its offset.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (SHA-256 in hex) and ``payload``,
    which is null for revisits; their size and digest are those of the page
    they stand for.
    """
    entries = spark.read.schema("archive string, offset long, length long").json(f"{folder}/*.index.json")
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    root = folder.split("://")[0] + "://" if "://" in folder else ""

    def number(field: str | None) -> int | None:
        digits = (field or "").strip("<>").removeprefix(_ID)
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, rows, held = None, [], 0
        for batch in batches:
            for entry in batch.to_pylist():
                if entry["archive"] != archive:
                    archive = entry["archive"]
                    store, path = _file(archive if not root or root == "file://" else root + archive)
                    file = store.open_input_file(path)
                file.seek(entry["offset"])
                record = io.BytesIO(zlib.decompress(file.read(entry["length"]), 31))
                fields, _, block = read_record(record)
                http, _, payload = block.partition(b"\r\n\r\n")
                full = fields["warc-type"] == "response"
                size = len(payload) if full else int(http.rpartition(b"Content-Length: ")[2])
                digest = hashlib.sha256(payload).hexdigest() if full else fields["warc-payload-digest"].partition(":")[2]
                rows.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                             number(fields.get("warc-refers-to")), size, digest, payload if full else None))
                held += len(payload)
                if held > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return entries.mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )
