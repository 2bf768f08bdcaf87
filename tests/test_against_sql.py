"""Every table that has a DuckDB statement matches it, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from churnwise.plans import tables
from churnwise.plans.sql import statement, statement_names
from tests.compare import assert_same_rows, duck

ORDERED = {"funnel_summary", "cancel_reasons_clean", "cancel_reasons_themed", "churn_by_promo_family",
           "tenure_distribution", "weekly_summary"}


@pytest.mark.parametrize("name", statement_names())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    result = getattr(tables, name)(spark, base)
    assert_same_rows(result, duck(base, statement(name)), ordered=name in ORDERED)
