"""Personal data against whole-text patterns. All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from aulamart.llm import personal_data as pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, span):
    digits = [int(d) for d in re.findall("[0-9]", span)]
    if kind == "ip":
        return all(int(part) <= 255 for part in span.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _want(text):
    return sorted((m.start(), i, kind, m.end()) for i, (kind, pattern) in enumerate(PATTERNS.items())
                  for m in re.finditer(pattern, text or "") if _valid(kind, m.group()))


def _texts():
    pick = random.Random(3)
    parts = ["a@b.co", "@", ".", "+", "-", " ", "é", "1", "23", "256", "4111 1111 1111 1111", "x.y", "10.0.0.1", "+34 (91) 555-0100", "(", "漢", "0"]
    return ["".join(pick.choices(parts, k=pick.randrange(1, 14))) for _ in range(1500)]


def test_base_kinds(spark, odd_texts):
    texts = [*odd_texts, *_texts(), "1" * 30_000, "1.2.3.4.5.6.7.8", "a@b.c@d.e.@f.g", "+1 2", "4111-1111-1111-1111 7"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, texts[8], None), (8, texts[8], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = pii.find_personal_data(docs, ["doc_id", "text", "spans"]).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [(s.start, s.kind, s.end) for s in row.spans] == [(start, kind, end) for start, _, kind, end in _want(row.text)]
    assert {s.kind for row in found for s in row.spans} == set(PATTERNS)


def test_cued_kinds_and_masks(spark):
    cases = [
        ("Pay to IBAN: GB82 WEST 1234 5698 7654 32 PLEASE", "Pay to IBAN: [iban] PLEASE"),
        ("IBAN GB82WEST12345698765433", "IBAN GB82WEST12345698765433"),
        ("ñ ssn 123-45-6789, ssn 000-45-6789", "ñ ssn [ssn], ssn 000-45-6789"),
        ("see ftp://ann:secret@host/x and http://host:80/@x", "see ftp://[login]@host/x and http://host:80/@x"),
        ("mail ann@x.org", "mail [email]"),
        ("+4111111111111111", "+[card]"),
        ("none", "none"), ("", ""), (None, None),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    masked = pii.mask_personal_data(pii.find_personal_data(docs, ["doc_id", "text"])).collect()
    assert {row.doc_id: row.text for row in masked} == {i: want for i, (_, want) in enumerate(cases)}


def test_no_rows(spark):
    assert pii.find_personal_data(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
