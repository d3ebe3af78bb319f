"""People found through shared e-mails and phones, against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from aulamart.plans import people
from aulamart.sources.tables import read_raw


def test_people_match_plain_search(spark, sf001):
    held = defaultdict(set)
    for table, source, email, phone in (("crm_leads", "lead", "email", "mobile"), ("crm_contacts", "contact", "email", "phone"),
                                        ("sis_students", "student", "student_email", "student_phone")):
        for row in read_raw(spark, sf001, table).collect():
            values = held[f"{source}:{f'{row.tenant}{row.student_id}' if source == 'student' else row.id}"]
            mail, digits = (row[email] or "").strip(" ").lower(), "".join(c for c in row[phone] or "" if c in "0123456789")
            values |= ({mail} if "@" in mail else set()) | ({digits[-9:]} if len(digits) >= 9 else set())
    root = {record: record for record in held}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    owner = {}
    for record in sorted(held):
        for value in held[record]:
            a, b = sorted((find(record), find(owner.setdefault(value, record))))
            root[b] = a
    size = Counter(find(record) for record in held)
    want = {(*record.split(":", 1), find(record), size[find(record)]) for record in held}
    found = people.link_people(spark, sf001).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert max(size.values()) > 2
