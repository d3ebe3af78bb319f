"""Further jobs against reference SQL."""

from __future__ import annotations

import pytest

from aulamart.plans import budget, catalog, crm, finance, links, sis
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (crm.agent_site_backfill, crm.AGENT_SITE_BACKFILL_SQL),
    (crm.assign_stage_keys, crm.ASSIGN_STAGE_KEYS_SQL),
    (sis.flatten_enrollments, sis.FLATTEN_ENROLLMENTS_SQL),
    (sis.expand_api_data, sis.EXPAND_API_DATA_SQL),
    (budget.budget_vs_actual, budget.BUDGET_VS_ACTUAL_SQL),
    (catalog.product_code_segments, catalog.PRODUCT_CODE_SEGMENTS_SQL),
    (sis.enrollment_change_stamps, sis.ENROLLMENT_CHANGE_STAMPS_SQL),
    (finance.deferred_revenue, finance.DEFERRED_REVENUE_SQL),
    (links.audit_source_links, links.AUDIT_SOURCE_LINKS_SQL),
])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
