"""Opt-outs found in all systems, and marketing copies without these people's contact details, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from aulamart.plans import opt_outs, people
from aulamart.session import scratch_path
from aulamart.sources.tables import read_raw

TABLES = ("crm_leads", "crm_contacts", "sis_students", "crm_deals")
DETAILS = {"crm_leads": ("email", "mobile"), "crm_contacts": ("email", "phone"), "sis_students": ("student_email", "student_phone"),
           "crm_deals": ("contact_email", "contact_phone")}


def _record(table, row):
    return {"crm_leads": lambda: f"lead:{row.id}", "crm_contacts": lambda: f"contact:{row.id}",
            "sis_students": lambda: f"student:{row.tenant}{row.student_id}"}[table]()


def _values(email, phone):
    mail, digits = (email or "").strip(" ").lower(), "".join(c for c in phone or "" if c in "0123456789")
    return mail if "@" in mail else None, digits[-9:] if len(digits) >= 9 else None


def test_everyone_who_opted_out_is_masked_and_nobody_else(spark, sf001):
    base = scratch_path(spark, "test-marketing")
    found = {(r.source, r.record_id): (r.person_id, r.opted_out_on, r.rows_masked)
             for r in opt_outs.suppress_opt_outs(spark, sf001, base).collect()}
    rows = {table: read_raw(spark, sf001, table).collect() for table in TABLES}
    person = {f"{r.source}:{r.record_id}": r.person_id for r in people.link_people(spark, sf001).collect()}

    since = defaultdict(list)
    for r in rows["crm_leads"]:
        if (r.motivos_de_perdida or "").lower().startswith("nv lista robinson"):
            since[person[f"lead:{r.id}"]].append(r.extract_date)
    for r in rows["crm_deals"]:
        if (r.motivo_perdida or "").lower().startswith("nv lista robinson"):
            for record in (f"contact:{r.contact and r.contact.id}", f"lead:{r.id_lead}"):
                if record in person:
                    since[person[record]].append(r.extract_date)
    size = Counter(_record(table, r) for table in TABLES[:3] for r in rows[table])
    want = {tuple(record.split(":", 1)): (p, min(since[p]), size[record]) for record, p in person.items() if p in since}
    assert found == want and any(n > 1 for _, _, n in want.values())

    gone = {":".join(record) for record in want}
    theirs = {v for table in TABLES[:3] for r in rows[table] if _record(table, r) in gone for v in _values(*(r[d] for d in DETAILS[table]))} - {None}
    for table in TABLES:
        expected = []
        for r in rows[table]:
            values = r.asDict()
            email, phone = DETAILS[table]
            if table == "crm_deals":
                hit = f"contact:{r.contact and r.contact.id}" in gone or f"lead:{r.id_lead}" in gone
                mail, digits = _values(r[email], r[phone])
                masked = (hit or mail in theirs, hit or digits in theirs)
            else:
                masked = (_record(table, r) in gone,) * 2
            expected.append(repr({**values, email: None if masked[0] else r[email], phone: None if masked[1] else r[phone]}))
        copy = [repr(r.asDict()) for r in read_raw(spark, base, table).collect()]
        assert Counter(copy) == Counter(expected)
        if gone & {_record(table, r) for r in rows[table] if table != "crm_deals"} or table == "crm_deals":
            assert Counter(copy) != Counter(repr(r.asDict()) for r in rows[table])


def test_an_opt_out_reaches_the_students_records_of_a_person(spark):
    # made-up people: lead 1, contact 7 and student S13 are one person, lead 2 is another
    linked = spark.createDataFrame([("lead", "1", "contact:7"), ("contact", "7", "contact:7"), ("student", "S13", "contact:7"), ("lead", "2", "lead:2")],
                                   "source string, record_id string, person_id string")
    leads = spark.sql("select '2' id, 'Caro' motivos_de_perdida, date'2024-01-01' extract_date")
    deals = spark.sql("""select named_struct('id', id) contact, lead id_lead, reason motivo_perdida, day extract_date from values
        ('7', null, 'nv LISTA robinson 2024', date'2024-03-01'), ('7', '9', 'NV Lista Robinson', date'2024-02-01'),
        ('7', '2', 'Otra: NV Lista Robinson', date'2024-01-01'), (null, null, 'NV Lista Robinson', date'2023-01-01') as t(id, lead, reason, day)""")
    gone = opt_outs.opted_out_records(linked, opt_outs.opt_out_dates(leads, deals))
    assert {(r.record, str(r.opted_out_on)) for r in gone.collect()} == {(x, "2024-02-01") for x in ("lead:1", "contact:7", "student:S13")}
    students = spark.sql("select * from values ('S1', 3L, 'a@x.example', '600'), ('S1', 4L, 'b@x.example', null) as t(tenant, student_id, student_email, student_phone)")
    table = people.PERSONAL_TABLES["sis_students"]
    masked = opt_outs.mask_records(students, table.record(), table.email, table.phone, gone)
    assert sorted(map(tuple, masked.collect())) == [("S1", 3, None, None), ("S1", 4, "b@x.example", None)]
