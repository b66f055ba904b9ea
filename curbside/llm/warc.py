"""WARC archives as a Spark data source, for writing and selective reading.

``spark.read.format("warc").load(folder)`` plans one partition per archive
file.  Each record is a gzip member of its own that states its length (the
``sl`` extra field), so the reader decompresses a record's headers, tests the
pushed filters on them, and jumps over records and payloads nobody asked for.
Archives without that field are read too, only without jumps.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from curbside.llm.tables import read_table
from curbside.session import job_dir

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Columns that are record headers; ``payload_bytes`` is an extension header.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Bytes"}
#: A new file begins after this many compressed bytes, so no read task gets a larger one.
FILE_BYTES = 256 << 20
MANIFEST = "_records.json"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def gzip_member(data: bytes, level: int = 3) -> bytes:
    """``data`` as one gzip member that states its own length."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = 24 + len(body) + 8
    return (b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(data) & 0xFFFFFFFF)
            + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def encode_record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit has no payload of its own."""
    block = b"" if row["record_type"] == "revisit" else HTTP + (row["payload"] or b"")
    lines = ["WARC/1.1", f"WARC-Date: {date}", f"Content-Length: {len(block)}"]
    for column, name in HEADERS.items():
        value = row[column]
        if value is not None:
            value = f"<{value}>" if column in ("record_id", "refers_to") else f"sha1:{value}" if column == "payload_digest" else value
            lines.append(f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A"))
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    else:
        lines.append("Content-Type: application/http; msgtype=response")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode_headers(head: bytes) -> dict:
    """The record's headers as columns, with the block's length under ``length``."""
    found = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    row = {column: found.get(name) for column, name in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        row[column] = row[column] and row[column].strip("<>")
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
    row["payload_bytes"] = row["payload_bytes"] and int(row["payload_bytes"])
    return row | {"length": int(found.get("Content-Length", 0))}


def read_records(stream, wanted: dict[str, set], payload: bool) -> Iterator[dict]:
    """Records of an open archive whose headers have the ``wanted`` values."""
    size, at = stream.size(), 0
    while at < size:
        stream.seek(at)
        start = stream.read(min(4096, size - at))
        known = start[:4] == b"\x1f\x8b\x08\x04" and start[12:14] == b"sl"
        unpack = zlib.decompressobj(31)
        text, fed = unpack.decompress(start), len(start)

        def more() -> bytes:
            nonlocal fed
            part = stream.read(1 << 16)
            fed += len(part)
            if not part:
                raise ValueError(f"archive ends within the record at byte {at}")
            return unpack.decompress(part)

        while b"\r\n\r\n" not in text:
            text += more()
        head, _, rest = text.partition(b"\r\n\r\n")
        row = decode_headers(head)
        keep = all(row[column] in values for column, values in wanted.items())
        parts, use = [rest], keep and payload and row["record_type"] != "revisit"
        if use or not known:
            while not unpack.eof:
                parts.append(more())
        at += struct.unpack("<I", start[16:20])[0] if known else fed - len(unpack.unused_data)
        if keep:
            block = b"".join(parts)[:row.pop("length")] if use else b""
            http = block.startswith(b"HTTP/")
            yield row | {"payload": (block.partition(b"\r\n\r\n")[2] if http else block) if use else None}


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                column = f.attribute[0]
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        system, root = _open(self.path)
        listed = system.get_file_info(f"{root}/{MANIFEST}")
        if listed.type == fs.FileType.File:
            with system.open_input_stream(listed.path) as stream:
                names = [f"{root}/{name}" for name in json.loads(stream.read())]
        else:
            files = system.get_file_info(fs.FileSelector(root, recursive=True))
            names = sorted(f.path for f in files if f.is_file and f.path.endswith(".warc.gz"))
        return [ArchiveFile(name) for name in names]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                            for name, kind in (c.split() for c in SCHEMA.split(", "))])
        rows, held = [], 0
        with _open(self.path)[0].open_input_file(partition.path) as stream:
            for row in read_records(stream, self.wanted, self.payload):
                rows.append(row)
                held += len(row["payload"] or b"") + 200
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own; only those of tasks that count enter the manifest."""

    def __init__(self, options: dict):
        self.path, self.date = options["path"], options.get("date", "1970-01-01T00:00:00Z")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        names, stream = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if stream is None:
                    names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    stream = system.open_output_stream(f"{root}/{names[-1]}", compression=None)
                stream.write(gzip_member(encode_record(batch.slice(i, 1).to_pylist()[0], self.date)))
                if stream.tell() > FILE_BYTES:
                    stream.close()
                    stream = None
        if stream is not None:
            stream.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{MANIFEST}") as stream:
            stream.write(json.dumps([name for m in messages if m for name in m.names]).encode())


class WarcDataSource(DataSource):
    """Format ``warc``.  Options: ``payload`` (false leaves payloads null and unread) and ``date`` for writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 1000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC records below the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest ``page_id`` is stored as a response and the others as
    revisits of it.  A null ``html`` is an empty payload, a null ``url`` gives
    no target header.  Other columns are ignored; ``page_id`` must be distinct.
    An empty table gives an archive without records.
    """
    pages.sparkSession.dataSource.register(WarcDataSource)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").alias("target_uri"), payload.alias("payload"),
                        F.sha1(payload).alias("payload_digest"), F.length(payload).cast("long").alias("payload_bytes"))
    stored_once = (rows.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest")
                   .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.col("original") != F.col("page_id")  # null for payloads that occur once
    record_id = F.lit("urn:page:")
    (rows.join(stored_once, "payload_digest", "left")
     .withColumn("original", F.when(F.col("payload_bytes") >= min_revisit_bytes, F.col("original")))
     .select(F.concat(record_id, F.col("page_id")).alias("record_id"),
             F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
             F.when(revisit, F.concat(record_id, F.col("original"))).alias("refers_to"), "payload_digest", "payload_bytes",
             F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives below ``path``, with columns as in :data:`SCHEMA`.

    Filters that compare header columns with constants are applied while
    reading.  Revisits, and all records without ``payload``, have a null payload.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All ``pages`` written to WARC archives and read back: what each record holds or refers to."""
    path = job_dir(spark, "warc")
    write_warc(read_table(spark, root, "pages"), path)
    number = lambda column: F.regexp_extract(column, "[0-9-]+$", 0).cast("long")
    responses = (read_warc(spark, path).where("record_type = 'response'")
                 .withColumns({"payload_bytes": F.length("payload").cast("long"), "payload_digest": F.sha1("payload")}))
    revisits = read_warc(spark, path, payload=False).where("record_type = 'revisit'")
    return responses.union(revisits).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
