"""Publishing the warehouse to the relational serving database.

Each ``prepare_*`` job builds exactly the rows a publish sends, so the same frame can be
inspected, counted or tested; the ``publish_*`` functions of :mod:`aulamart.sources.sinks`
write it with a caller-supplied connection factory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.operators.dimensions import UNKNOWN
from aulamart.operators.merge import drop_superseded
from aulamart.plans import budget, calls, catalog, crm, finance, reference
from aulamart.session import cut_lineage
from aulamart.sources import sinks
from aulamart.sources.tables import read_raw

# Each serving table: its builder, conflict key and what a conflict does.
DIMENSIONS: list[tuple[str, Callable[[SparkSession, str], DataFrame], list[str], str]] = [
    ("dim_fecha", catalog.date_dimension, ["date_key"], "nothing"),
    ("dim_hora", calls.time_dimension, ["time_key"], "nothing"),
    ("dim_producto", catalog.product_dim, ["product_code"], "update"),
    ("dim_programa", catalog.programme_dim, ["programme_code"], "update"),
    ("dim_estudiante", catalog.student_dim, ["student_code"], "update"),
    ("dim_sede", catalog.site_dim, ["site"], "update"),
    ("dim_modalidad", catalog.modality_dim, ["modality"], "update"),
    ("dim_vertical", catalog.vertical_dim, ["vertical"], "update"),
    ("dim_tipo_negocio", catalog.business_type_dim, ["business_type"], "update"),
    ("dim_concepto_cobro", catalog.charge_concept_dim, ["concept"], "update"),
    ("dim_estado_matricula", catalog.enrollment_status_dim, ["status_id", "status_name"], "update"),
    ("dim_etapa_venta", crm.stage_dim, ["stage"], "update"),
    ("dim_motivo_perdida", crm.loss_reason_dim, ["reason"], "update"),
    ("dim_comercial", crm.agent_dim_history, ["agent_id", "valid_from"], "update"),
    ("dim_pais", reference.country_dim, ["id"], "update"),
    ("dim_nacionalidad", reference.nationality_dim, ["id"], "update"),
]

# Each fact with its serving table and key.
FACTS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], list[str]]] = {
    "fct_matricula": (finance.enrollment_fact, ["enrollment_code"]),
    "fct_recibos": (finance.receipt_fact, ["receipt_code"]),
    "fct_llamada": (calls.call_fact, ["call_id"]),
    "fct_budget": (budget.budget_fact, ["budget_date", "scenario", "product_code"]),
}
NO_DATE = "1900-01-01"

FUNNEL_KEYS = ["tenant", "lead_id", "deal_id"]


def publish_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """What a dimension publish sends: per serving table, its key, conflict action and rows."""
    parts = [build(spark, root).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table"), F.lit(", ".join(keys)).alias("conflict_key"),
        F.lit(action).alias("on_conflict"), "rows") for table, build, keys, action in DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def send_dimensions(spark: SparkSession, root: str, connect: sinks.Connect, placeholder: str = "?") -> None:
    """Publish every dimension: upsert by key, or insert only absent keys for calendars."""
    for table, build, keys, action in DIMENSIONS:
        df = build(spark, root)
        if action == "nothing":
            sinks.publish_insert_new(df, table, keys, connect, placeholder=placeholder)
        else:
            sinks.publish_upsert(df, table, keys, connect, placeholder=placeholder)


def fact_rows(fact: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of a fact as they are sent: a missing part of the key becomes 'n/a', or 1900-01-01 in a date.

    A database takes two nulls for different keys, and would insert such a row again on every run.
    """
    missing = {"string": F.lit(UNKNOWN), "date": F.lit(NO_DATE).cast("date")}
    types = dict(fact.dtypes)
    return fact.withColumns({k: F.coalesce(k, missing[types[k]]) for k in keys if types[k] in missing})


def send_facts(spark: SparkSession, root: str, connect: sinks.Connect, placeholder: str = "?") -> None:
    """Publish enrollments, receipts, calls and budgets, each by its key; a repeated run changes nothing."""
    for table, (build, keys) in FACTS.items():
        sinks.publish_upsert(fact_rows(build(spark, root), keys), table, keys, connect, placeholder=placeholder)


def publish_accruals(spark: SparkSession, root: str) -> DataFrame:
    """The daily accrual rows an accrual publish sends (appended, or replacing the table)."""
    return finance.daily_accrual(spark, root)


def publish_funnel(spark: SparkSession, root: str) -> DataFrame:
    """What a funnel publish does: the rows to upsert and the superseded keys to delete.

    ``action`` is 'delete' for a lead or deal that may have been published alone and is in a pair now, and
    'upsert' for every other row of the lead/deal table.
    """
    rows = cut_lineage(crm.lead_deal_rows_ever(read_raw(spark, root, "crm_leads"), read_raw(spark, root, "crm_deals")), "funnel")
    current = drop_superseded(rows, "lead_id", "deal_id", scope=["tenant"])
    gone = rows.select(*FUNNEL_KEYS).subtract(current.select(*FUNNEL_KEYS)).withColumn("action", F.lit("delete"))
    return current.withColumn("action", F.lit("upsert")).unionByName(gone, allowMissingColumns=True)


def send_funnel(plan: DataFrame, table: str, connect: sinks.Connect, placeholder: str = "?") -> None:
    """Apply a funnel publish plan: delete superseded keys once, then upsert the pairs.

    A missing lead or deal id is stored as an empty text: a database takes two nulls for different
    keys, and would insert a row with one again on every run.
    """
    plan = plan.fillna("", FUNNEL_KEYS)
    sinks.delete_keys(plan.filter(F.col("action") == "delete"), table, FUNNEL_KEYS, connect, placeholder=placeholder)
    rows = plan.filter(F.col("action") == "upsert").drop("action")
    sinks.publish_upsert(rows, table, FUNNEL_KEYS, connect, placeholder=placeholder)
