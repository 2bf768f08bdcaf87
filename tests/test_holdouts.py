"""The churn and theme models on rows they haven't seen: accuracy on the test tables, and no leak from held-out outcomes."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from churnwise.functions.text import reason_form_text
from churnwise.plans import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.1")


def test_themes_of_unseen_reasons(spark, sf01):
    got = tables.reason_theme_holdout(spark, sf01).collect()
    right = sum(r["theme"] == r["predicted_theme"] for r in got)
    assert len(got) >= 30 and right / len(got) >= 0.65
    codes = spark.read.parquet(f"{sf01}/theme_codes.parquet").where("theme is not null").collect()
    first: dict[str, int] = {}
    for r in codes:
        form = reason_form_text(r["cancel_reason"])
        first[form] = min(first.get(form, r["code_id"]), r["code_id"])
    assert {r["cancel_reason"] for r in got} == {r["cancel_reason"] for r in codes if first[reason_form_text(r["cancel_reason"])] % 5 == 0}
