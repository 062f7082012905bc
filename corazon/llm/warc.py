"""WARC archives: writing page records, and making monolithic archives seekable.

A WARC compressed as one gzip stream can only be read from its start. The normaliser inflates such
a stream once, rewrites every record as a gzip member of its own, and writes a sidecar index with
each record's offset and length. Any record can then be read alone, and the archive stays a valid
``.warc.gz``.

Reading and writing the monolithic stream is left to Spark's text source, which inflates record by
record with bounded memory on any file system. The line separator is the end of a record when
writing and the start of the next one when reading.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corazon.llm.workspace import written

VERSION = b"WARC/1."
#: Joins pages without an id; one that has this very id has its own payload to tell it apart.
NO_ID = -(1 << 63)
RECORD_END = b"\r\n\r\n"
#: Bytes of records handed back from a task at once.
BATCH_BYTES = 16 << 20


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _base32(payload: Column) -> Column:
    """The same digest as a column: 160 bits are 32 letters of 5 bits."""
    alphabet, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", F.sha1(payload)
    # Ten hex digits are 40 bits, which is eight letters.
    blocks = [F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 10).cast("long") for i in range(4)]
    place = [F.shiftright(block, 35 - 5 * k).bitwiseAND(F.lit(31)).cast("int") + 1 for block in blocks for k in range(8)]
    return F.concat(*[F.substring(F.lit(alphabet), p, F.lit(1)) for p in place])


def page_records(pages: DataFrame, smallest_revisit: int = 0) -> DataFrame:
    """WARC records of ``pages`` (``page_id, url, html``) as text, one per page.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one with the largest
    ``page_id`` is a ``response`` record; the others become ``revisit`` records without a body that
    refer to it. NULL html is an empty payload. A page without an id is called ``null`` and never referred
    to. Rows that repeat an id with another payload are records of their own.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), body.alias("html"), F.octet_length(body).alias("size"), F.sha1(body.cast("binary")).alias("sha1"))
    copies = pages.where(F.col("size") >= smallest_revisit).select("page_id", "sha1")
    newest = copies.groupBy("sha1").agg(F.max("page_id").alias("original"), F.count("*").alias("rows")).where("rows > 1 AND original IS NOT NULL")
    # Written first, so that the join has two plain inputs and a payload of very many pages can be split.
    newest = written(newest.drop("rows"), "newest-copies")
    revisits = copies.join(newest, "sha1").where("NOT (page_id <=> original)").distinct()
    revisits = revisits.select(F.coalesce("page_id", F.lit(NO_ID)).alias("__id"), F.col("sha1").alias("__sha1"), "original")
    pages = pages.join(revisits, (F.coalesce("page_id", F.lit(NO_ID)) == F.col("__id")) & (F.col("sha1") == F.col("__sha1")), "left")
    again = F.col("original").isNotNull()
    # A line break in a URL would end its header line.
    uri = F.regexp_replace("url", r"[\r\n]+", "")
    headers = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("null")),
        F.lit(">\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), _base32(F.col("html").cast("binary")),
        F.lit("\r\nWARC-Payload-Length: "), F.col("size").cast("string"),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Length: "), F.when(again, "0").otherwise(F.col("size").cast("string")), F.lit("\r\n\r\n"),
    )
    return pages.select(F.concat(headers, F.when(again, "").otherwise(F.col("html"))).alias("record"))


def write_monolithic(records: DataFrame, folder: str) -> None:
    """Write text records as ``.gz`` archives, each one gzip stream."""
    records.write.text(folder, compression="gzip", lineSep=RECORD_END.decode())


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields of a record by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def _whole_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[str, bytes]]:
    """Records of archives cut before every ``WARC/1.``, joined again where a record held that text."""
    archive, record, length = None, bytearray(), None
    for path, piece in pieces:
        if path != archive:
            archive, record, length = path, bytearray(), None
        if not record and not piece.strip():
            continue  # what stands before the first record
        record += VERSION + piece
        if length is None:
            head = record.find(RECORD_END)
            if head < 0:
                continue
            length = head + len(RECORD_END) + int(parse_headers(bytes(record[:head])).get("content-length") or 0)
        if len(record) >= length:
            yield archive, bytes(record[:length])  # what follows is the separator
            record, length = bytearray(), None


class _MemberWriter:
    """Writes one seekable archive and its index under names that appear only when complete."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str):
        self.store, self.final = store, f"{folder}/{name}"
        self.partial = f"{folder}/_partial-{uuid.uuid4().hex}"
        self.data = store.open_output_stream(f"{self.partial}.warc.gz", compression=None)
        self.index = store.open_output_stream(f"{self.partial}.index.jsonl", compression=None)
        self.at = self.records = 0

    def add(self, record: bytes) -> None:
        member = gzip.compress(record + RECORD_END, 6, mtime=0)
        self.data.write(member)
        name = parse_headers(record.partition(RECORD_END)[0]).get("warc-record-id", "")
        self.index.write(json.dumps({"record_id": name, "offset": self.at, "length": len(member)}).encode() + b"\n")
        self.at += len(member)
        self.records += 1

    def close(self) -> None:
        for stream, end in ((self.data, ".warc.gz"), (self.index, ".index.jsonl")):
            stream.close()
            self.store.move(self.partial + end, self.final + end)


def archive_name(path: str) -> str:
    """File name of an archive without its extensions; Spark gives paths percent-encoded."""
    return re.sub(r"(\.warc|\.txt)?\.gz$", "", unquote(path.rpartition("/")[2]))


def normalise(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite every monolithic ``.gz`` archive in folder ``source`` into folder ``target``.

    Each archive gives ``<name>.warc.gz`` with one gzip member per record and ``<name>.index.jsonl``
    with each record's id, offset and length. A repeated task replaces its own files with equal
    ones. Returns the number of records. A record must fit in memory; an archive need not.
    """
    store, root = fs.FileSystem.from_uri(target)
    store.create_dir(root, recursive=True)
    path = F.col("_metadata.file_path").alias("path")
    pieces = spark.read.text(source, lineSep=VERSION.decode()).select(path, F.col("value").cast("binary").alias("piece"))

    def rewritten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        disk, folder = fs.FileSystem.from_uri(target)
        writer, archive = None, None
        for path, record in _whole_records((p, bytes(x)) for batch in batches for p, x in zip(batch["path"], batch["piece"])):
            if path != archive:
                if writer:
                    writer.close()
                    yield pd.DataFrame({"records": [writer.records]})
                archive, writer = path, _MemberWriter(disk, folder, archive_name(path))
            writer.add(record)
        if writer:
            writer.close()
            yield pd.DataFrame({"records": [writer.records]})

    return pieces.mapInPandas(rewritten, "records long").agg(F.sum("records")).first()[0] or 0


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of seekable archives, each read alone at the offset its index gives.

    ``archive, record_id, record_type, refers_to, payload_digest, payload_length, payload``. The payload of a revisit is
    empty: its bytes are in the record it refers to.
    """
    index = spark.read.schema("record_id string, offset long, length long").json(folder, pathGlobFilter="*.index.jsonl")
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    index = index.select(F.regexp_extract(name, r"^(.*)\.index\.jsonl$", 1).alias("archive"), "offset", "length")
    schema = "archive string, record_id string, record_type string, refers_to string, payload_digest string, payload_length long, payload binary"

    def fetched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for archive, members in batch.groupby("archive", sort=False):
                rows, held = [], 0
                with store.open_input_file(f"{root}/{archive}.warc.gz") as data:
                    for offset, length in zip(members["offset"], members["length"]):
                        data.seek(offset)
                        head, _, body = gzip.decompress(data.read(length)).partition(RECORD_END)
                        fields = parse_headers(head)
                        payload = body[: int(fields["content-length"])]
                        digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields.get("warc-payload-length")
                        if fields.get("warc-type") != "revisit":
                            digest, size = payload_digest(payload), len(payload)
                        rows.append((archive, fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"), digest, int(size or 0), payload))
                        held += len(payload)
                        if held >= BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    columns = [part.split()[0] for part in schema.split(", ")]
    return index.mapInPandas(fetched, schema)
