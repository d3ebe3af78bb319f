"""Write pages to WARC archives and read such archives back.

Each record is a gzip member of its own. A payload that another record holds already is not
stored again: a revisit record names that one. The reader goes through an archive once, in
small steps, finds each record's end from its stated length, and checks the payload's digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.llm import text
from aulamart.session import checkpoint_root, cut_lineage
from aulamart.sources.tables import table_path

#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 1 << 30
STEP_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("record_id string, uri string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, "
          "intact boolean, payload binary")


def mark_revisits(pages: DataFrame, key: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``digest`` (SHA-1 of ``payload``, in hex) and ``original``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the largest ``key`` is
    stored; ``original`` holds that key for the others and is null for all that are stored.
    Rows that share the largest key are all stored. A row without a key may refer to another,
    but no row refers to it.
    """
    pages = pages.withColumn("digest", F.sha1("payload"))
    repeated = (pages.where(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("same"))
                .agg(F.max(key).alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null").drop("n"))
    joined = pages.drop("original").join(cut_lineage(repeated, "payloads"), F.col("digest") == F.col("same"), "left").drop("same")
    return joined.withColumn("original", F.when(~F.col(key).eqNullSafe(F.col("original")), F.col("original")))


def _member(row: dict, date: str) -> bytes:
    """One compressed record."""
    revisit = row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(row["payload"])
    block = http if revisit else http + row["payload"]
    uri = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in row["uri"] or "")
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date,
        "WARC-Target-URI": uri, "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        **({"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": PROFILE} if revisit else {}),
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write records to archives in ``folder``; one row ``(archive, records)`` for each.

    ``records`` has ``record_id``, ``uri``, ``payload``, its ``digest`` in hex and ``refers_to``,
    the id of the record that holds the same payload, or null. ``folder`` is a URI or path that
    all executors reach. Only archives of tasks that succeeded are listed, so what a lost or
    repeated task left behind is never read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path)
        name, out, n = "", None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    if out is None:
                        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(_member(row, date))
                    n += 1
                    if out.tell() >= archive_bytes:
                        out.close()
                        out = None
                        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [n]})

    needed = records.select("record_id", "uri", "payload", "digest", "refers_to")
    return cut_lineage(needed.mapInArrow(write, "archive string, records bigint"), "archives")


class Member:
    """The bytes of one gzip member, decompressed step by step as they are asked for."""

    def __init__(self, source: BinaryIO, begun: bytes):
        self.source, self.packed, self.plain, self.unpack = source, begun, b"", zlib.decompressobj(31)

    def _more(self) -> bool:
        """Decompress one step; false at the member's end."""
        if self.unpack.eof:
            return False
        self.packed = self.packed or self.source.read(STEP_BYTES)
        if not self.packed:
            raise ValueError("the archive ends inside a record")
        self.plain += self.unpack.decompress(self.packed, STEP_BYTES)
        self.packed = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
        return True

    def line(self) -> bytes:
        """The next line without its end."""
        while b"\r\n" not in self.plain:
            if not self._more():
                raise ValueError("a record ends inside its header")
        line, self.plain = self.plain.split(b"\r\n", 1)
        return line

    def take(self, n: int) -> Iterator[bytes]:
        """The next n bytes in steps."""
        while n:
            if not self.plain and not self._more():
                raise ValueError("a record is shorter than it says")
            part, self.plain = self.plain[:n], self.plain[n:]
            n -= len(part)
            yield part

    def close(self) -> bytes:
        """Check that only the closing line ends are left; what was read of the next member."""
        while self._more():
            pass
        if self.plain != b"\r\n\r\n":
            raise ValueError("a record is longer than it says")
        return self.packed


def _fields(member: Member) -> dict[str, str]:
    lines = iter(member.line, b"")
    return {name.strip().lower(): value.strip() for name, _, value in (line.decode("utf-8", "replace").partition(":") for line in lines)}


def read_records(source: BinaryIO, with_payload: bool = True) -> Iterator[dict]:
    """The records of an archive in order.

    ``intact`` tells whether a stored payload has its stated digest. The length of a revisit's
    payload comes from its HTTP header. A record whose framing is broken raises ``ValueError``.
    """
    rest = source.read(STEP_BYTES)
    while rest:
        member = Member(source, rest)
        head = _fields(member)
        left, digest, size, parts = int(head["content-length"]), hashlib.sha1(), 0, []
        http = {}
        if head.get("content-type", "").startswith("application/http"):
            line, http_bytes = member.line(), 0
            while line:
                name, _, value = line.partition(b":")
                http[name.strip().lower()] = value.strip()
                http_bytes += len(line) + 2
                line = member.line()
            left -= http_bytes + 2
        for part in member.take(left):
            digest.update(part)
            size += len(part)
            if with_payload:
                parts.append(part)
        rest = member.close() or source.read(STEP_BYTES)
        revisit, stated = head["warc-type"] == "revisit", head.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {
            "record_id": head["warc-record-id"].strip("<>"), "uri": head.get("warc-target-uri"), "record_type": head["warc-type"],
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "payload_bytes": int(http.get(b"content-length", 0)) if revisit else size, "payload_digest": stated,
            "intact": revisit or base64.b32encode(digest.digest()).decode() == stated,
            "payload": b"".join(parts) if with_payload and not revisit else None,
        }


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives whose URIs are in column ``archive``, one task per archive."""
    names = [field.split()[0] for field in RECORD.split(", ")]
    schema = pa.schema(list(zip(names, [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_(), pa.binary()])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (name for batch in batches for name in batch.column(0).to_pylist()):
            store, path = FileSystem.from_uri(archive)
            with store.open_input_stream(path, compression=None) as source:
                rows, held = [], 0
                for record in read_records(source, with_payload):
                    rows.append(record)
                    held += 256 + len(record["payload"] or b"")
                    if held >= text.SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and list the records that the archives hold.

    A null page has an empty payload. Damaged payloads would fail the query.
    """
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    name = lambda key: F.concat(F.lit("urn:page:"), key.cast("string"))
    records = mark_revisits(pages, "page_id").select(
        F.coalesce(name(F.col("page_id")), F.lit("urn:page:")).alias("record_id"), F.col("url").alias("uri"), "payload", "digest",
        name(F.col("original")).alias("refers_to"))
    archives = write_archives(records, f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}", "2025-01-01T00:00:00Z")
    key = lambda column: F.expr(f"try_cast(substring({column}, 10) as bigint)")
    found = read_archives(archives, with_payload=False)
    return found.select(key("record_id").alias("page_id"), "payload_bytes",
                        F.when(F.col("intact"), F.col("payload_digest")).otherwise(F.raise_error(F.lit("a payload is damaged"))).alias("payload_digest"),
                        "record_type", key("refers_to").alias("refers_to"), "uri")
