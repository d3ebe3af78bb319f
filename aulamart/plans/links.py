"""Check the links between the source systems and set rows with broken links aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.plans import crm, sis
from aulamart.session import cut_lineage, scratch_path
from aulamart.sources.tables import read_raw

# Each link: the load that holds it, the id of its rows, the column that links, the raw table and
# column it names. Ids of the student-information system count per tenant where marked.
LINKS = [
    ("deal_lead", crm.load_crm_deals, "id", "lead_id", "crm_leads", "id", False),
    ("deal_contact", crm.load_crm_deals, "id", "contact_id", "crm_contacts", "id", False),
    ("student_lead", sis.load_sis_students, "student_id", "crm_lead_id", "crm_leads", "id", False),
    ("enrollment_student", sis.load_sis_enrollments, "enroll_id", "student_id", "sis_students", "student_id", True),
    ("enrollment_program", sis.load_sis_enrollments, "enroll_id", "enroll_group_id", "sis_programs", "enroll_group_id", False),
    ("enrollment_deal", sis.load_sis_enrollments, "enroll_id", "crm_deal_id", "crm_deals", "id", False),
    ("receipt_enrollment", sis.load_sis_receipts, "receipt_id", "enroll_id", "sis_enrollments", "enroll_id", True),
    ("admission_program", sis.load_sis_admissions, "admission_id", "enroll_group_id", "sis_programs", "enroll_group_id", False),
]


def check_link(rows: DataFrame, row_id: str, link: str, targets: DataFrame, target_id: str, per_tenant: bool = False) -> DataFrame:
    """``state`` of each row's link ('unlinked', 'broken' or 'linked'), and the whole row as JSON where it is broken.

    A NULL or blank link is unlinked. Rows without a link take part in the join under a value of their
    own, so that they don't meet in one task.
    """
    def key(name: str):
        text = F.col(name).cast("string")
        return F.concat("tenant", F.lit("/"), text) if per_tenant else text

    has_link = F.coalesce(F.trim(F.col(link).cast("string")) != "", F.lit(False))
    known = targets.select(key(target_id).alias("_target")).filter("_target is not null").distinct()
    whole = F.to_json(F.struct(*rows.columns))
    spread = F.when(has_link, key(link)).otherwise(F.concat(F.lit("no link: "), F.col(row_id).cast("string")))
    state = F.when(~has_link, "unlinked").when(F.col("_target").isNull(), "broken").otherwise("linked")
    return (rows.join(known, spread == F.col("_target"), "left").withColumn("state", state)
            .select("state", F.when(F.col("state") == "broken", whole).alias("row")))


def audit_source_links(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Rows checked, without a link and with a broken link, per link between the sources.

    The rows with broken links are added to the Parquet table ``quarantine`` (by default a new one in the
    shared folder) as (link, row), the row as JSON.
    """
    checks = [check_link(load(spark, root), row_id, link, read_raw(spark, root, table), target, per_tenant)
              .select(F.lit(name).alias("link"), "state", "row") for name, load, row_id, link, table, target, per_tenant in LINKS]
    checked = cut_lineage(reduce(DataFrame.unionByName, checks), "links")
    checked.filter("state = 'broken'").select("link", "row").write.mode("append").parquet(
        quarantine or f"{scratch_path(spark, 'quarantine')}/broken_links")
    states = {name: F.count_if(F.col("state") == name).alias(name) for name in ("unlinked", "broken")}
    counts = checked.groupBy("link").agg(F.count("*").alias("checked"), *states.values())
    names = spark.createDataFrame([(link[0],) for link in LINKS], "link string")
    return names.join(counts, "link", "left").fillna(0)


# --- reference SQL (DuckDB) for testing the job above -----------------------------------

def _link_sql(name: str, rows: str, link: str, table: str, target: str, per_tenant: bool) -> str:
    tenant = " AND t.tenant = r.tenant" if per_tenant else ""
    missing = f"NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{target} = r.{link}{tenant})"
    linked = f"coalesce(trim(CAST(r.{link} AS VARCHAR)), '') <> ''"
    return (f"SELECT '{name}' AS link, count(*) AS checked, count(*) FILTER (WHERE NOT {linked}) AS unlinked, "
            f"count(*) FILTER (WHERE {linked} AND {missing}) AS broken FROM ({rows}) r")


_LATEST_ADMISSIONS = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY updated_at DESC) AS rn
                                       FROM sis_admissions) WHERE rn = 1"""
_ROWS = {crm.load_crm_deals: crm.CRM_DEALS_SQL, sis.load_sis_students: sis.STUDENTS_SQL, sis.load_sis_enrollments: sis.ENROLLMENTS_SQL,
         sis.load_sis_receipts: sis.RECEIPTS_SQL, sis.load_sis_admissions: _LATEST_ADMISSIONS}
AUDIT_SOURCE_LINKS_SQL = " UNION ALL ".join(
    _link_sql(name, _ROWS[load], link, table, target, per_tenant) for name, load, _, link, table, target, per_tenant in LINKS)
