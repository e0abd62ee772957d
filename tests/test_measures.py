"""Measures without keys answer like the facts of a whole star schema."""

from __future__ import annotations

import pytest

from tests.conftest import normalized_rows
from wardmart.operators import analytics, dimensions
from wardmart.plans import queries
from wardmart.plans.clean_job import build_clean
from wardmart.plans.load_job import analytic_facts
from wardmart.plans.measures import measures
from wardmart.session import materialize
from wardmart.sources.extract import load_typed_admissions

VIEWS = ("vw_avg_los_by_condition", "vw_billing_distribution", "dash_abnormal_pivot", "dash_age_by_admission_type")


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    clean = materialize(build_clean(load_typed_admissions(spark, odd_dir)).clean)
    merged = dimensions.merge_category_dims(clean, queries._stored_dims(spark, odd_dir))
    return materialize(analytic_facts(clean, merged)), merged, dimensions.build_dim_date(clean)


@pytest.mark.parametrize("view", VIEWS)
def test_views_by_category(spark, odd_dir, star, view):
    facts, merged, _ = star
    assert normalized_rows(getattr(queries, view)(spark, odd_dir).collect()) == normalized_rows(getattr(analytics, view)(facts, merged).collect())


def test_views_by_month_and_hospital(spark, odd_dir, star):
    facts, _, days = star
    assert normalized_rows(queries.vw_monthly_admissions(spark, odd_dir).collect()) == normalized_rows(analytics.vw_monthly_admissions(facts, days).collect())
    assert normalized_rows(queries.vw_top_hospitals(spark, odd_dir).collect()) == normalized_rows(analytics.vw_top_hospitals(facts).collect())


def test_measures_need_neither_a_ranking_nor_a_join(spark, odd_dir):
    plan = measures(load_typed_admissions(spark, odd_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert not any(word in plan for word in ("Window", "Join", "rangepartitioning"))


def test_no_row_is_valid_where_no_amount_is_0_or_more(spark, odd_dir):
    typed = load_typed_admissions(spark, odd_dir)
    assert measures(typed.where("billing_amount < -1")).isEmpty()
    assert not measures(typed.where("billing_amount < 100")).isEmpty()
