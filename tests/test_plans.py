"""Physical-plan properties: pushdown, pruning, top-k planning, no Python in native reports."""

from __future__ import annotations

import pytest

from frames import tables_dir
from ordermill.plans import order_analytics, order_reports, tag_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return tables_dir("sf0.001")


def test_top_tags_pushes_year_filter_and_prunes(spark, tables):
    plan = plan_of(tag_reports.top_tags_since_year(spark, tables))
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(creation_date" in plan
    assert "ReadSchema: struct<creation_date:timestamp_ntz,tags:string>" in plan


def test_daily_revenue_prunes_columns_and_drops_null_keys(spark, tables):
    plan = plan_of(order_reports.daily_orders_revenue(spark, tables))
    assert "ReadSchema: struct<order_item_order_id:bigint,order_item_product_price:double>" in plan
    assert "IsNotNull(order_item_order_id)" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_per_group_limits_before_shuffle(spark, tables):
    plan = plan_of(tag_reports.top_tags_per_year(spark, tables))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "report",
    [
        order_reports.order_load_side_counts,
        order_analytics.customer_order_gaps,
        order_analytics.status_month_pivot,
        tag_reports.tag_pair_cooccurrence,
    ],
)
def test_native_reports_have_no_python(spark, tables, report):
    plan = plan_of(report(spark, tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
