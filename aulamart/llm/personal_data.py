"""Find personal data: e-mail and network addresses, card, phone, bank and social-security numbers, logins in URLs.

One automaton finds every place that hints at personal data: an at-sign, a scheme, a plus, a
digit, or a word such as "IBAN". From each hint a small parser reads to both sides and checks
what it has, so text without hints is passed once and costs no more.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.llm import text
from aulamart.sources.tables import table_path

#: Kinds of personal data, in the order in which finds at the same place are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "login")

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_DIGITS = frozenset("0123456789")
_MAILBOX = frozenset(_LETTERS + "0123456789._%+-")
_SCHEME = frozenset(_LETTERS + "0123456789+.-")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?i:iban)[ :.#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_SSN = re.compile(r"(?i:ssn|social security number)[ :.#]{0,3}((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9])")
_LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")

#: What a parser returns: the span it read, and whether that is personal data.
Found = tuple[int, int, bool] | None


def _back(whole: str, at: int, least: int, allowed: frozenset) -> int:
    """Where the run of allowed characters that ends before ``at`` begins, not before ``least``."""
    while at > least and whole[at - 1] in allowed:
        at -= 1
    return at


def _digits(span: str) -> str:
    return "".join(filter(_DIGITS.__contains__, span))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [*map(int, reversed(digits))]
    return (sum(values[::2]) + sum(2 * value - 9 * (value > 4) for value in values[1::2])) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Whether the check digits of a bank account number are right."""
    return int("".join(str(int(sign, 36)) for sign in iban[4:] + iban[:4])) % 97 == 1


def _email(whole: str, at: int, least: int) -> Found:
    start = _back(whole, at, least, _MAILBOX)
    found = start < at and _DOMAIN.match(whole, at)
    return (start, found.end(), True) if found else None


def _ip(whole: str, at: int, least: int) -> Found:
    found = _IP.match(whole, _back(whole, at, least, _DIGITS))
    valid = found and all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in found.group().split("."))
    return (*found.span(), bool(valid)) if found else None


def _card(whole: str, at: int, least: int) -> Found:
    found = _CARD.match(whole, at)
    if not found:
        return None
    digits = _digits(found.group()) if found.end() - at >= 14 else ""
    return (*found.span(), 14 <= len(digits) <= 19 and passes_luhn(digits))


def _phone(whole: str, at: int, least: int) -> Found:
    found = _PHONE.match(whole, at)
    return (*found.span(), 10 <= len(_digits(found.group())) <= 15) if found else None


def _iban(whole: str, at: int, least: int) -> Found:
    found = _IBAN.match(whole, at)
    if not found:
        return None
    start, number = found.start(1), found.group(1)
    while " " in number and not passes_mod97(number.replace(" ", "")):
        number = number.rpartition(" ")[0]                         # words in capitals may follow
    return start, start + len(number), len(number) >= 15 and passes_mod97(number.replace(" ", ""))


def _ssn(whole: str, at: int, least: int) -> Found:
    found = _SSN.match(whole, at)
    return (*found.span(1), True) if found else None


def _login(whole: str, at: int, least: int) -> Found:
    found = _back(whole, at, least, _SCHEME) < at and _LOGIN.match(whole, at)
    return (*found.span(1), True) if found else None


#: Hints and the kinds whose parsers start there. A number of a network address follows a full stop.
_HINTS: list[tuple[list[str], str, Callable[[str, int, int], Found]]] = [
    (["@"], "email", _email),
    ([f".{digit}" for digit in "0123456789"], "ip", _ip),
    ([*"0123456789"], "card", _card),
    (["+"], "phone", _phone),
    (["IBAN", "Iban", "iban"], "iban", _iban),
    (["SSN", "Ssn", "ssn", "Social Security Number", "Social security number", "social security number"], "ssn", _ssn),
    (["://"], "login", _login),
]


def _automaton() -> ahocorasick.Automaton:
    hints = ahocorasick.Automaton()
    for words, kind, parse in _HINTS:
        for word in words:
            hints.add_word(word, (len(word) - 1, KINDS.index(kind), parse))
    hints.make_automaton()
    return hints


def _finder():
    """A function from texts to the spans of personal data in them."""
    hints, names = _automaton(), np.array(KINDS, object)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(part: text.Texts) -> list[pa.Array]:
        data, counts, spans = part.data.tobytes(), [], []
        for first, last in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist()):
            whole, own, ends = data[first:last].decode("utf-8", "replace"), [], [0] * len(KINDS)
            for at, (before, kind, parse) in hints.iter(whole):
                at -= before
                if at >= ends[kind] and (found := parse(whole, at, ends[kind])):
                    start, ends[kind], valid = found
                    if valid:
                        own.append((start, kind, ends[kind]))
            own.sort()
            counts.append(len(own))
            spans += own
        start, kind, end = np.array(spans, np.int64).reshape(-1, 3).T
        found = pa.StructArray.from_arrays([pa.array(names[kind], pa.string()), pa.array(start), pa.array(end)], fields=list(span))
        return [text.lists(found, np.array(counts, np.int64), span)]

    return find


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document with ``spans``, the personal data in its whole ``text``.

    A span has a ``kind`` of ``KINDS``, and ``start`` and ``end`` in characters, the end excluded.
    Spans are in order of start, then of kind; those of one kind never overlap, those of different
    kinds may. Null and empty texts have none. Repeated documents are searched one by one.
    """
    return text.with_columns(docs, "text", keep, _finder(), "spans array<struct<kind:string,start:bigint,end:bigint>>")


def mask_personal_data(found: DataFrame) -> DataFrame:
    """Documents with ``text`` and ``spans``, each span in the text replaced by its kind in brackets.

    Of overlapping spans the one that starts first is named, and the rest of the others goes too.
    """
    start = F.aggregate(
        "spans", F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at")),
        lambda so_far, span: F.struct(
            F.when(span.start >= so_far["at"], F.concat(so_far["done"], F.substring(F.col("text"), (so_far["at"] + 1).cast("int"), (span.start - so_far["at"]).cast("int")),
                                                     F.lit("["), span.kind, F.lit("]"))).otherwise(so_far["done"]).alias("done"),
            F.greatest(so_far["at"], span.end).alias("at")))
    rest = F.substring(F.col("text"), (F.col("masking.at") + 1).cast("int"), F.length("text"))
    return found.withColumn("masking", start).withColumn("text", F.concat("masking.done", rest)).drop("masking")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many addresses, cards and phones it has, a digest of these, and all spans as text."""
    found = find_personal_data(spark.read.parquet(table_path(root, "documents")), ["doc_id"])
    counted = KINDS[:4]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, counted),
                        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(*counted))), 256).alias("base_sha256"), listed("spans").alias("spans"))
