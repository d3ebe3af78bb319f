"""The lead/deal table's upkeep against a plain loop over all extract dates."""

from __future__ import annotations

from pyspark.sql import functions as F

from aulamart.functions.parse import crm_timestamp
from aulamart.plans import crm, publish
from aulamart.sources.tables import read_raw


def _rows(df, link, stage):
    return df.select("id", "tenant", crm_timestamp("modified_time").alias("modified"), F.trim("linea_de_negocio").alias("line"),
                     F.coalesce(F.trim(link), F.lit("")).alias("link"), F.coalesce(stage, F.lit("")).alias("stage"), "extract_date").collect()


def _upkeep(leads, deals):
    """State {(tenant, lead, deal): stage} after merging each day's pairs and single rows in turn."""
    state, newest = {}, ({}, {})
    for day in sorted({r.extract_date for r in leads + deals}):
        for rows, now in ((leads, newest[0]), (deals, newest[1])):
            for r in rows:
                if r.extract_date == day and (r.id not in now or r.modified > now[r.id].modified):
                    now[r.id] = r
        lead, deal = ({i: r for i, r in now.items() if r.line in crm.BUSINESS_LINES} for now in newest)
        pairs = {(d.tenant, d.link, d.id) for d in deal.values() if d.link in lead and lead[d.link].tenant == d.tenant}
        pairs |= {(r.tenant, r.id, r.link) for r in lead.values() if r.tenant == "B" and r.link in deal and deal[r.link].tenant == "B"}
        state.update({key: deal[key[2]].stage for key in pairs})
        state.update({(r.tenant, r.id, None): r.stage for r in lead.values()})
        state.update({(r.tenant, None, r.id): r.stage for r in deal.values()})
        paired = {(t, i, None) for t, i, d in state if i and d} | {(t, None, d) for t, i, d in state if i and d}
        state = {key: stage for key, stage in state.items() if key not in paired}
    return state


def test_upkeep_equals_a_loop_over_the_days(spark, sf0001):
    leads, deals = read_raw(spark, sf0001, "crm_leads"), read_raw(spark, sf0001, "crm_deals")
    want = _upkeep(_rows(leads, "deal_link.id", "lead_status"), _rows(deals, "id_lead", "stage"))
    rows = crm.merge_lead_deal_lifecycle(spark, sf0001).collect()
    got = {(r.tenant, r.lead_id, r.deal_id): r.stage for r in rows}
    assert len(got) == len(rows) and got == want


def test_funnel_deletes_only_superseded_rows(spark, sf0001):
    plan = publish.publish_funnel(spark, sf0001).collect()
    kept = {(r.tenant, r.lead_id, r.deal_id) for r in plan if r.action == "upsert"}
    gone = {(r.tenant, r.lead_id, r.deal_id) for r in plan if r.action == "delete"}
    assert len(kept) + len(gone) == len(plan) and not kept & gone
    assert gone == {(t, i, None) for t, i, d in kept if i and d} | {(t, None, d) for t, i, d in kept if i and d}
