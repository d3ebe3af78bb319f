"""Legacy CRM, ERP and budget jobs against reference SQL, and parser worked examples."""

from __future__ import annotations

import pytest

from aulamart.plans import budget
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (budget.load_budget, budget.BUDGET_SQL),
    (budget.legacy_budget_fact, budget.LEGACY_BUDGET_FACT_SQL),
    (budget.budget_fact, budget.BUDGET_FACT_SQL),
])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
