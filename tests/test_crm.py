"""CRM jobs against reference SQL, and the agent history against a brute-force replay."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from aulamart.plans import crm
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (crm.load_crm_leads, crm.CRM_LEADS_SQL),
    (crm.load_crm_deals, crm.CRM_DEALS_SQL),
    (crm.reconcile_leads_deals, crm.RECONCILE_LEADS_DEALS_SQL),
    (crm.reconcile_any_links, crm.RECONCILE_ANY_LINKS_SQL),
    (crm.lead_deal_table, crm.LEAD_DEAL_TABLE_SQL),
    (crm.lead_kpis, crm.LEAD_KPIS_SQL),
    (crm.funnel_monthly_summary, crm.FUNNEL_MONTHLY_SUMMARY_SQL),
    (crm.sale_status_dim, crm.SALE_STATUS_DIM_SQL),
    (crm.loss_reason_dim, crm.LOSS_REASON_DIM_SQL),
    (crm.stage_dim, crm.STAGE_DIM_SQL),
    (crm.utm_dims, crm.UTM_DIMS_SQL),
    (crm.campaign_hierarchy, crm.CAMPAIGN_HIERARCHY_SQL),
    (crm.load_crm_contacts, crm.CRM_CONTACTS_SQL),
    (crm.load_crm_users, crm.CRM_USERS_SQL),
    (crm.profile_lead_values, crm.PROFILE_LEAD_VALUES_SQL),
])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def _replay(rows):
    """Brute-force type-2 replay: apply each extract in date order to an in-memory table."""
    open_version, versions = {}, []
    for r in sorted(rows, key=lambda r: (r["extract_date"], r["id"])):
        norm = r["team"].strip().upper() if r["team"] is not None else None
        cur = open_version.get(r["id"])
        if cur is None:
            v = {"agent_id": r["id"], "name": r["full_name"], "email": r["email"], "team": r["team"],
                 "site": r["site"], "active": 1, "valid_from": r["extract_date"], "valid_to": None}
            versions.append(v)
            open_version[r["id"]] = v
            continue
        cur_norm = cur["team"].strip().upper() if cur["team"] is not None else None
        if norm is not None and cur_norm is not None and norm != cur_norm:
            import datetime as dt
            cur["valid_to"] = r["extract_date"] - dt.timedelta(days=1)
            cur["active"] = 0
            v = {"agent_id": r["id"], "name": r["full_name"], "email": r["email"], "team": r["team"],
                 "site": r["site"], "active": 1, "valid_from": r["extract_date"], "valid_to": None}
            versions.append(v)
            open_version[r["id"]] = v
    return versions


def test_agent_history_equals_brute_force_replay(spark, sf001):
    from aulamart.sources.tables import read_raw
    rows = [r.asDict() for r in read_raw(spark, sf001, "crm_users").collect()]
    want = sorted((tuple(v.values()) for v in _replay(rows)), key=str)
    got_df = crm.agent_dim_history(spark, sf001).filter(F.col("agent_id") != "n/a")
    got = sorted((tuple(r) for r in got_df.select("agent_id", "name", "email", "team", "site", "active",
                                                  "valid_from", "valid_to").collect()), key=str)
    assert got == want
    hist = crm.agent_dim_history(spark, sf001)
    assert hist.filter(F.col("agent_id") == "n/a").count() == 1
    open_per_agent = hist.filter(F.col("active") == 1).groupBy("agent_id").count()
    assert open_per_agent.filter(F.col("count") != 1).count() == 0


def test_reconcile_any_worked_example(spark):
    from aulamart.operators.joins import reconcile_any
    # Made-up leads and deals: L1 and D1 point at each other; L2 links to D2 only from the
    # lead side; D3 has a blank link; L3 matches nothing.
    leads = spark.createDataFrame([("L1", "D1"), ("L2", "D2"), ("L3", "")], "lead_id string, deal_id string")
    deals = spark.createDataFrame([("D1", "L1"), ("D2", ""), ("D3", " ")], "deal_id_ string, lead_id_ string")
    out = reconcile_any(leads, deals, "lead_id", "deal_id", "deal_id_", "lead_id_").collect()
    got = sorted((r.lead_id or "", r.deal_id_ or "", r.record_type) for r in out)
    assert got == [("", "D3", 3), ("L1", "D1", 2), ("L2", "D2", 2), ("L3", "", 1)]


def test_stage_keys_are_stable_on_rerun(spark, sf001):
    from aulamart.operators.dimensions import assign_keys
    keys = crm.assign_stage_keys(spark, sf001)
    assert keys.select("stage_key").distinct().count() == keys.count()
    again = assign_keys(keys.drop("is_new"), keys.select("stage"), "stage", "stage_key")
    assert again.drop("is_new").exceptAll(keys.drop("is_new")).count() == 0
    assert again.filter(F.col("is_new") == 1).count() == 0


def test_superseded_rows_leave_one_row_per_key(spark, sf001):
    rows = crm.drop_superseded_pairs(spark, sf001).select("tenant", "lead_id", "deal_id").collect()
    assert len(rows) == len(set(rows))
    paired = [r for r in rows if r.lead_id and r.deal_id]
    leads, deals = {(r.tenant, r.lead_id) for r in paired}, {(r.tenant, r.deal_id) for r in paired}
    assert not [r for r in rows if not r.deal_id and (r.tenant, r.lead_id) in leads]
    assert not [r for r in rows if not r.lead_id and (r.tenant, r.deal_id) in deals]


def test_links_read_only_their_columns(spark, sf001):
    plan = crm.reconcile_any_links(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))))
    assert read <= {"id", "tenant", "id_lead", "deal_link", "name", "modified_time", "linea_de_negocio"}
