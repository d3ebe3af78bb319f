"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by a pattern, and each piece is encoded by itself. A minimal perfect
hash finds pieces that are tokens as a whole. Any other piece is a linked list of bytes whose
neighbours are joined in the order of their ranks, which a heap keeps.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from aulamart.llm import text
from aulamart.sources.tables import table_path

#: How texts are cut into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a task remembers, after which it starts anew.
REMEMBERED = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """A place from 0 to n - 1 for each of n different 64-bit hashes, without collisions.

    Hashes are dealt into buckets, and each bucket tries numbers until one sends its hashes to
    free places. Buckets with one hash come last and name a free place outright.
    """

    def __init__(self, hashes: np.ndarray):
        self.size, buckets = len(hashes), len(hashes) // 2 + 1
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order, counts = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)
        ends = np.cumsum(counts)
        self.tries, taken = np.zeros(buckets, np.int64), np.zeros(self.size, bool)
        for b in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts > 1)]:
            own, tried, places = hashes[order[ends[b] - counts[b]:ends[b]]], 0, None
            while places is None:
                some = self._places(own, np.arange(tried, tried + 32, dtype=np.uint64)[:, None])
                for i in np.flatnonzero(~taken[some].any(axis=1)).tolist():
                    if len(set(some[i].tolist())) == len(own):
                        places, self.tries[b] = some[i], tried + i
                        break
                tried += 32
            taken[places] = True
        single = counts == 1
        self.tries[single] = -1 - np.flatnonzero(~taken)[:single.sum()]

    def _places(self, hashes: np.ndarray, tried: np.ndarray) -> np.ndarray:
        return (text.mix(hashes + tried * _STEP) % np.uint64(self.size)).astype(np.int64)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash would be; a hash that was not given gets some place too."""
        tries = self.tries[(hashes % np.uint64(len(self.tries))).astype(np.int64)]
        return np.where(tries < 0, -1 - tries, self._places(hashes, np.maximum(tries, 0).astype(np.uint64)))


def hash_pieces(pieces: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each non-empty piece."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    return text.run_hashes(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(lengths) - lengths)


class Vocabulary:
    """Tokens by rank, found whole through a perfect hash or joined from bytes."""

    def __init__(self, tokens: dict[bytes, int]):
        self.ranks = tokens
        self.hash = PerfectHash(hash_pieces(list(tokens)))
        self.at = [b""] * len(tokens)
        for token, place in zip(tokens, self.hash.places(hash_pieces(list(tokens))).tolist()):
            self.at[place] = token

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read a file of base64 tokens with their ranks; if not given, ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of each piece."""
        places = self.hash.places(hash_pieces(pieces)).tolist() if pieces else []
        return [(self.ranks[piece],) if self.at[place] == piece else self.join_bytes(piece) for piece, place in zip(pieces, places)]

    def join_bytes(self, piece: bytes) -> tuple[int, ...]:
        """Join neighbours, the lowest rank and then the leftmost first, until none is a token."""
        ranks, n = self.ranks, len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n))   # a part runs from i to after[i]
        heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i:i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = after[start]
            if not 0 < middle < n or after[middle] != end:
                continue                                            # one of the two was joined already
            after[start], after[middle], before[end] = end, 0, start
            if end < n and (pair := piece[start:after[end]]) in ranks:
                heapq.heappush(heap, (ranks[pair], start, after[end]))
            if (left := before[start]) >= 0 and (pair := piece[left:end]) in ranks:
                heapq.heappush(heap, (ranks[pair], left, end))
        ids, start = [], 0
        while start < n:
            ids.append(ranks[piece[start:after[start]]])
            start = after[start]
        return tuple(ids)


def _encoder(shared):
    """A function from texts to their token ids."""
    cut, known = regex.compile(PATTERN).findall, {}

    def encode(part: text.Texts) -> list[pa.Array]:
        data = part.data.tobytes()
        pieces = [cut(data[a:b].decode()) for a, b in zip(part.bounds[:-1], part.bounds[1:])]
        if len(known) > REMEMBERED:
            known.clear()
        new = list(dict.fromkeys(chain.from_iterable(pieces)).keys() - known.keys())
        known.update(zip(new, shared.value.encode([piece.encode() for piece in new])))
        ids = [np.fromiter(chain.from_iterable(map(known.__getitem__, own)), np.int32) for own in pieces]
        return [text.lists(np.concatenate(ids), np.array([len(own) for own in ids]), pa.int32())]

    return encode


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document with ``tokens``, the ids of its whole ``text``.

    Null and empty texts have no tokens. No text is read as a special token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return text.with_columns(docs, "text", keep, _encoder(shared), "tokens array<int>")


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``tokens`` stand for; null is empty."""
    by_id = [b""] * (max(vocabulary.ranks.values(), default=-1) + 1)
    for token, rank in vocabulary.ranks.items():
        by_id[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(by_id), np.uint8), np.array([*map(len, by_id)])))
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, lengths = shared.value
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            for tokens in range(0, batch.num_rows, 256):
                rows = batch.slice(tokens, 256)
                decoded = [b"" if ids is None else _bytes(ids, data, starts, lengths) for ids in _id_arrays(rows.column("tokens"))]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(decoded, pa.binary())], [*rows.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def _id_arrays(column: pa.ListArray) -> list[np.ndarray | None]:
    values, bounds = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] if valid else None for a, b, valid in zip(bounds[:-1], bounds[1:], column.is_valid().to_pylist())]


def _bytes(ids: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> bytes:
    counts = lengths[ids]
    return data[np.arange(counts.sum()) + np.repeat(starts[ids] - np.cumsum(counts) + counts, counts)].tobytes()


def round_trip(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document with a file of ranks and decode it again; digests of the ids and of the bytes."""
    tokens = Vocabulary.read(vocabulary)
    encoded = encode_texts(spark.read.parquet(table_path(root, "documents")), tokens, ["doc_id"])
    return decode_tokens(encoded, tokens).select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
