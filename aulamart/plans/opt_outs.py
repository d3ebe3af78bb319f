"""People who asked not to be contacted: who they are in every system, and marketing copies without their details."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.plans.people import PERSONAL_TABLES, email_value, link_people, phone_value
from aulamart.session import cut_lineage, scratch_path
from aulamart.sources.tables import read_raw, table_path

# A loss reason that begins so, in any case, says that the person is on the do-not-contact list.
OPT_OUT_REASON = "nv lista robinson"


def opt_out_dates(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Each ``record`` that some row of a lead or deal opts out, with the first date; later rows revoke nothing.

    A deal speaks for its contact and for the lead it came from.
    """
    def opting(rows: DataFrame, reason: str, *records: Column) -> DataFrame:
        return rows.filter(F.lower(reason).startswith(OPT_OUT_REASON)).select(F.explode(F.array_compact(F.array(*records))).alias("record"), "extract_date")

    rows = opting(leads, "motivos_de_perdida", F.concat(F.lit("lead:"), "id")).unionByName(
        opting(deals, "motivo_perdida", F.concat(F.lit("contact:"), "contact.id"), F.concat(F.lit("lead:"), "id_lead")))
    return rows.groupBy("record").agg(F.min("extract_date").alias("opted_out_on"))


def opted_out_records(people: DataFrame, dates: DataFrame) -> DataFrame:
    """All records of people of whom one record opted out; ``people`` is what :func:`link_people` returns."""
    people = people.withColumn("record", F.concat_ws(":", "source", "record_id"))
    persons = people.join(dates, "record").groupBy("person_id").agg(F.min("opted_out_on").alias("opted_out_on"))
    return people.join(persons, "person_id").select("record", "source", "record_id", "person_id", "opted_out_on")


def _without_details(rows: DataFrame, gone: Column, *details: str) -> DataFrame:
    return rows.withColumns({name: F.when(~gone, F.col(name)) for name in details})


def mask_records(rows: DataFrame, record: Column, email: str, phone: str, gone: DataFrame) -> DataFrame:
    """``rows`` with e-mail and phone set to null where their record is among ``gone``."""
    joined = rows.join(gone.select(F.col("record").alias("_gone")), record == F.col("_gone"), "left")
    return _without_details(joined, F.col("_gone").isNotNull(), email, phone).drop("_gone")


def mask_deals(deals: DataFrame, gone: DataFrame, values: DataFrame) -> DataFrame:
    """Deals without the contact details of people who opted out.

    The details on a deal are theirs if its contact or its lead is, and an e-mail or phone is theirs
    wherever it stands: ``values`` holds those of all their records.
    """
    masked = mask_records(deals, F.concat(F.lit("contact:"), "contact.id"), "contact_email", "contact_phone", gone)
    masked = mask_records(masked, F.concat(F.lit("lead:"), "id_lead"), "contact_email", "contact_phone", gone)
    for detail, value in (("contact_email", email_value(F.col("contact_email"))), ("contact_phone", phone_value(F.col("contact_phone")))):
        joined = masked.join(values.select(F.col("value").alias("_theirs")), value == F.col("_theirs"), "left")
        masked = _without_details(joined, F.col("_theirs").isNotNull(), detail).drop("_theirs")
    return masked


def suppress_opt_outs(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Write copies of leads, contacts, students and deals for marketing, without the details of people who opted out.

    The copies lie in ``base``, by default a new folder in the shared one, under their own names, so any job
    can take that folder as its root. Returns every record of these people with its number of masked rows.
    """
    base = base or scratch_path(spark, "marketing")
    deals = read_raw(spark, root, "crm_deals")
    dates = opt_out_dates(read_raw(spark, root, "crm_leads"), deals)
    gone = cut_lineage(opted_out_records(link_people(spark, root), dates), "opted-out")
    theirs = []
    for name, table in PERSONAL_TABLES.items():
        rows = read_raw(spark, root, name)
        mask_records(rows, table.record(), table.email, table.phone, gone).write.parquet(table_path(base, name))
        theirs.append(rows.select(table.record().alias("record"), table.contact_values().alias("values")).join(gone.select("record"), "record"))
    theirs = cut_lineage(reduce(DataFrame.unionByName, theirs), "opted-out-rows")
    values = cut_lineage(theirs.select(F.explode("values").alias("value")).distinct(), "opted-out-values")
    mask_deals(deals, gone, values).write.parquet(table_path(base, "crm_deals"))
    counts = theirs.groupBy("record").agg(F.count("*").alias("rows_masked"))
    return gone.join(counts, "record").select("source", "record_id", "person_id", "opted_out_on", "rows_masked")
