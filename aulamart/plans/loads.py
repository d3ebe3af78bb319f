"""Write the built tables: change-only merges into stored tables, or full refreshes.

A stored table carries ``created_stamp`` and ``updated_stamp``. Each run builds today's
state with the table's job, merges it on the business key (a row is replaced only when a
tracked column changed, NULL-safely, and then only its updated stamp moves), reports keys
that occur twice, and switches the catalog table to the result in one step.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.operators.merge import merge, null_safe_changed
from aulamart.operators.quality import duplicate_keys
from aulamart.plans import budget, crm, finance, legacy, reference, sis
from aulamart.sources.tables import replace_table, table_exists


@dataclass(frozen=True)
class Load:
    build: Callable[[SparkSession, str], DataFrame]
    keys: tuple[str, ...]
    full_refresh: bool = False
    ignore: tuple[str, ...] = ("updated_at", "modified_time", "processdate")


LOADS: dict[str, Load] = {
    "silver_leads": Load(crm.load_crm_leads, ("id",)),
    "silver_deals": Load(crm.load_crm_deals, ("id",)),
    "silver_users": Load(crm.load_crm_users, ("id",)),
    "silver_contacts": Load(crm.load_crm_contacts, ("contact_id",)),
    "silver_students": Load(sis.load_sis_students, ("tenant", "student_id")),
    "silver_enrollments": Load(sis.load_sis_enrollments, ("tenant", "enroll_id")),
    "silver_receipts": Load(sis.load_sis_receipts, ("tenant", "receipt_id")),
    "silver_programs": Load(sis.load_sis_programs, ("enroll_group_id",)),
    "silver_legacy_deals": Load(legacy.load_legacy_deals, ("id",)),
    "silver_erp_leads": Load(legacy.load_erp_leads, ("id",)),
    "silver_countries": Load(reference.load_countries, ("id",)),
    "silver_budget": Load(budget.load_budget, ("budget_date", "scenario", "product_code"), full_refresh=True),
    "gold_enrollment_fact": Load(finance.enrollment_fact, ("enrollment_code",)),
    "gold_receipt_fact": Load(finance.receipt_fact, ("receipt_code",)),
    "gold_accrual": Load(finance.daily_accrual, ("enrollment_code", "charge_type", "accrual_date"), full_refresh=True),
}


def merged_state(current: DataFrame, batch: DataFrame, keys: tuple[str, ...], as_of: Column,
                 ignore: tuple[str, ...] = ()) -> DataFrame:
    """New stored state: change-only upsert of ``batch`` with created/updated stamps."""
    tracked = [c for c in batch.columns if c not in keys and c not in ignore]
    src = batch.withColumn("created_stamp", as_of).withColumn("updated_stamp", as_of)
    return merge(current, src, list(keys), update_when=null_safe_changed(tracked),
                 created_col="created_stamp", updated_col="updated_stamp", as_of=as_of)


def run_load(spark: SparkSession, root: str, name: str, base_path: str, as_of: str) -> DataFrame:
    """Build, merge (or fully refresh) and switch one stored table; returns its repeated keys."""
    spec = LOADS[name]
    batch = spec.build(spark, root)
    stamp = F.lit(as_of).cast("date")
    if spec.full_refresh or not table_exists(spark, name):
        state = batch.withColumn("created_stamp", stamp).withColumn("updated_stamp", stamp)
        if spec.full_refresh:
            state = batch
    else:
        state = merged_state(spark.table(name), batch, spec.keys, stamp, spec.ignore)
    replace_table(spark, state, name, f"{base_path.rstrip('/')}/{name}")
    return duplicate_keys(spark.table(name), list(spec.keys))
