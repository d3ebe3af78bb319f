"""Pairs from streams that stop, restart and get late rows, against reference SQL over everything delivered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aulamart.session import scratch_path
from aulamart.sources.tables import read_raw
from aulamart.streaming import lead_deal_pairs as pairing
from tests.oracle import assert_same


def test_any_order_and_restarts_end_in_the_same_pairs(spark, sf0001):
    base = scratch_path(spark, "test-pairs")
    parts = {"crm_leads": ["extract_date > '2024-06-01'", "extract_date <= '2024-06-01'", "false"],
             "crm_deals": ["extract_date between '2024-03-01' and '2025-03-01'", "false", "extract_date not between '2024-03-01' and '2025-03-01'"]}
    seen = []
    for run in range(3):
        for table, deliveries in parts.items():
            read_raw(spark, sf0001, table).filter(deliveries[run]).coalesce(2).write.mode("append").parquet(f"{base}/{table}")
        pairing.start_pairing(spark, f"{base}/crm_leads", f"{base}/crm_deals", f"{base}/pairs", f"{base}/progress", files_per_batch=1).awaitTermination()
        seen.append(pairing.read_pairs(spark.read.schema(pairing.COLUMNS).parquet(f"{base}/pairs")))
        seen[-1] = (seen[-1], seen[-1].count())
    assert_same(seen[-1][0], pairing.LEAD_DEAL_PAIRS_SQL, sf0001)
    assert 0 < seen[0][1] < seen[1][1] < seen[2][1]


@pytest.mark.parametrize("restart", [True, False])
def test_a_lead_that_comes_without_deals_finds_its_earlier_deal(spark, restart):
    base = scratch_path(spark, "test-late-leads")
    spark.sql("""SELECT * FROM VALUES ('A', 'd1', 'l1', DATE'2025-01-01'), ('B', 'd2', 'l2', DATE'2025-01-01'), ('B', 'd3', '', DATE'2025-01-01')
                 AS t(tenant, id, id_lead, extract_date)""").coalesce(1).write.parquet(f"{base}/crm_deals")
    for day, ids in (("2025-01-01", "('A', 'l0', ''), ('B', 'l2', '')"), ("2025-01-02", "('A', 'l1', 'd1'), ('A', 'l4', 'd1'), ('B', 'l3', 'd3')")):
        leads = spark.sql(f"SELECT tenant, id, named_struct('id', deal, 'name', '') AS deal_link, DATE'{day}' AS extract_date FROM VALUES {ids} AS t(tenant, id, deal)")
        leads.coalesce(1).write.mode("append").parquet(f"{base}/crm_leads")
        if restart or day == "2025-01-02":
            pairing.start_pairing(spark, f"{base}/crm_leads", f"{base}/crm_deals", f"{base}/pairs", f"{base}/progress", files_per_batch=1).awaitTermination()
    found = pairing.read_pairs(spark.read.schema(pairing.COLUMNS).parquet(f"{base}/pairs"))
    assert sorted((row.tenant, row.lead_id, row.deal_id, row.paired_on.day) for row in found.collect()) == [("A", "l1", "d1", 2), ("B", "l2", "d2", 1), ("B", "l3", "d3", 2)]


def test_tables_give_the_same_pairs(spark, sf001):
    found = pairing.completed_pairs(read_raw(spark, sf001, "crm_leads"), read_raw(spark, sf001, "crm_deals"))
    assert found.filter(F.col("lead_id") == "").isEmpty()
    assert_same(pairing.read_pairs(found), pairing.LEAD_DEAL_PAIRS_SQL, sf001)
