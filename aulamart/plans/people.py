"""Find the records of one person across the CRM and the student-information system."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.operators.graph import connected_components
from aulamart.operators.matching import similar_texts
from aulamart.plans.sis import load_sis_students
from aulamart.session import cut_lineage
from aulamart.sources.tables import read_raw

#: Last digits of a phone number that tell it from others, whatever its country code looks like.
PHONE_DIGITS = 9


def email_value(email: Column) -> Column:
    """An e-mail address in lower case; NULL if it isn't one."""
    email = F.lower(F.trim(email))
    return F.when(F.contains(email, F.lit("@")), email)


def phone_value(phone: Column) -> Column:
    """The last digits of a phone number; NULL if it has too few."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))


@dataclass(frozen=True)
class PersonalTable:
    """A raw table with one person per row: what its records are called, their key and their contact details."""

    source: str
    key: str
    email: str
    phone: str

    def record(self) -> Column:
        return F.concat(F.lit(f"{self.source}:"), F.expr(self.key))

    def contact_values(self) -> Column:
        """What may tie two records together: the e-mail and the phone."""
        return F.array_compact(F.array(email_value(F.col(self.email)), phone_value(F.col(self.phone))))


PERSONAL_TABLES = {
    "crm_leads": PersonalTable("lead", "id", "email", "mobile"),
    "crm_contacts": PersonalTable("contact", "id", "email", "phone"),
    "sis_students": PersonalTable("student", "tenant || cast(student_id as string)", "student_email", "student_phone"),
}


def link_records(records: DataFrame) -> DataFrame:
    """``record``, ``person_id`` and ``records`` of every record, given ``record`` and ``values`` in any number of rows.

    Records that share a value are one person, and so are records joined by a chain of such
    pairs. Each value ties its records to the least of them, so a value that very many records
    share makes one link for each.
    """
    held = records.select("record", F.explode("values").alias("value")).distinct()
    first = held.groupBy("value").agg(F.min("record").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    people = cut_lineage(connected_components(held.join(cut_lineage(first, "contacts"), "value"), "record", "first"), "people")
    sizes = people.groupBy("component").agg(F.count("*").alias("records"))
    people = people.join(cut_lineage(sizes, "person-sizes"), "component").withColumnRenamed("node", "record")
    return (records.select("record").distinct().join(people, "record", "left")
            .select("record", F.coalesce("component", "record").alias("person_id"), F.coalesce("records", F.lit(1)).cast("bigint").alias("records")))


def link_people(spark: SparkSession, root: str) -> DataFrame:
    """Each CRM lead, CRM contact and student with the person it belongs to and that person's number of records."""
    records = reduce(DataFrame.unionByName, [
        read_raw(spark, root, name).select(table.record().alias("record"), table.contact_values().alias("values")).filter("record is not null")
        for name, table in PERSONAL_TABLES.items()])
    return link_records(records).select(F.substring_index("record", ":", 1).alias("source"),
                                        F.expr("substring(record, instr(record, ':') + 1)").alias("record_id"), "person_id", "records")


def student_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of students in capitals with single spaces, and how many students bear each."""
    name = F.regexp_replace(F.upper(F.trim("full_name")), " +", " ")
    students = load_sis_students(spark, root).select(name.alias("name"), "tenant", "student_id").filter("name != ''")
    return students.groupBy("name").agg(F.countDistinct("tenant", "student_id").alias("students"))


def find_names(typed: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """The students' names that each ``typed_name`` may mean: those at most ``most`` typing errors away."""
    typed = typed.select("typed_name").distinct()
    return similar_texts(typed, names, "typed_name", "name", most).join(names, "name").select("typed_name", "name", "distance", "students")
