"""Archives written and read back, and damaged ones."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from aulamart.llm import warc

SCHEMA = "page_id long, url string, html string"


def _want(rows):
    largest = {}
    for key, _, html in rows:
        if key is not None:
            largest[html or ""] = max(key, largest.get(html or "", key))
    for key, _, html in rows:
        data = (html or "").encode()
        refers = largest.get(html or "")
        refers = None if refers == key else refers
        yield (key, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if refers is None else "revisit", refers)


def test_pages_round_trip(spark, tmp_path, odd_texts):
    rows = [(i, f"http://a.org/{i}", t) for i, t in enumerate([*odd_texts, *odd_texts, "\r\n\r\nWARC/1.1\r\n", "x" * 300_000])]
    rows += [(3, "http://a.org/same id", "...!"), (50, None, "x"), (None, "http://a.org/é\r\nX: y", "x"), (None, "", "alone")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    found = warc.archive_pages(spark, str(tmp_path)).collect()
    order = lambda row: str(row)
    assert sorted((tuple(r)[:5] for r in found), key=order) == sorted(_want(rows), key=order)


def test_payloads_and_small_archives(spark, tmp_path):
    pages = spark.createDataFrame([(i, bytes([i]) * (i % 5) * 40_000) for i in range(30)], "id long, payload binary")
    records = warc.mark_revisits(pages, "id", least_bytes=1).select(
        F.col("id").cast("string").alias("record_id"), F.lit("u").alias("uri"), "payload", "digest", F.col("original").cast("string").alias("refers_to"))
    archives = warc.write_archives(records.coalesce(1), f"{tmp_path}/out", "2025-01-01T00:00:00Z", archive_bytes=1000)
    assert archives.count() > 3 and archives.agg(F.sum("records")).first()[0] == 30
    found = warc.read_archives(archives).collect()
    assert {int(r.record_id): bytes(r.payload) for r in found} == {r.id: bytes(r.payload) for r in pages.collect()}
    assert all(r.intact and r.record_type == "response" for r in found)


def _archive(payload=b"body", digest=None, length=None):
    """A record made up for the test, with a wrong digest or length if given."""
    digest = digest or base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <a:b>\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {length or len(payload)}\r\n\r\n"
    return gzip.compress(head.encode() + payload + b"\r\n\r\n")


def test_damaged_archives():
    read = lambda data: list(warc.read_records(io.BytesIO(data)))
    good = _archive()
    assert [r["intact"] for r in read(good + _archive(digest="A" * 32) + good)] == [True, False, True]
    assert read(b"") == []
    for data in (good[:-12], _archive(length=2), _archive(length=40)):
        with pytest.raises(ValueError):
            read(data)
