"""Physical plans: no Python UDFs, no Cartesian products or nested-loop joins,
and filters reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from tiffin.jobs import delivery, estimates, loyalty, tables

JOBS = [(m.__name__.split(".")[-1] + "." + n, getattr(m, n))
        for m in (loyalty, delivery, tables, estimates)
        for n in dir(m) if not n.startswith("_") and callable(getattr(m, n))
        and getattr(getattr(m, n), "__module__", "").startswith("tiffin.plans")]
SKIP = {"estimates.product_copurchase_components"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", [j for j in JOBS if j[0] not in SKIP], ids=[j[0] for j in JOBS if j[0] not in SKIP])
def test_plan_shape(spark, data_root, name, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text, f"{name}: {forbidden}"


def test_filter_and_projection_reach_the_scan(spark, data_root):
    df = loyalty.product_buyers(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,2)]" in text
    assert "ReadSchema: struct<user_id:bigint,product_id:bigint>" in text


@pytest.mark.parametrize("name", ["preparation_time_by_order", "prep_time_by_order_size", "prep_time_correlation", "largest_delivered_order"])
def test_lines_and_deliveries_are_grouped_together(spark, data_root, name):
    text = plan_text(getattr(delivery, name)(spark, f"{data_root}/sf0.001"))
    assert "Join" not in text and text.count("Exchange hashpartitioning(order_id") == 1


def test_tickets_are_not_regrouped_to_name_their_ingredients(spark, data_root):
    text = plan_text(delivery.kitchen_tickets(spark, f"{data_root}/sf0.001"))
    assert re.search(r"HashAggregate\(keys=\[order_id", text)
    assert not re.search(r"(ObjectHash|Sort)Aggregate\(keys?=\[order_id", text)


def test_contents_of_a_changed_roll_are_worked_out_once(spark, data_root):
    text = plan_text(delivery.kitchen_tickets(spark, f"{data_root}/sf0.001"))
    assert text[:text.index("Exchange hashpartitioning(order_id")].count("sort_array(") == 1


def test_trips_are_shuffled_once_before_their_changes_are_listed(spark, data_root):
    text = plan_text(delivery.driver_workload(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"Exchange hashpartitioning\(driver_id#\w+, day#", text)) == 1
    assert text.index("Generate inline") < text.index("REPARTITION_BY_COL")  # the plan lists its last step first


def test_only_large_customers_purchases_are_joined_to_their_ranks(spark, data_root):
    text = plan_text(loyalty.ranked_transactions(spark, f"{data_root}/sf0.001"))
    assert "rank(purchase_date" in text
    assert (text.count("LeftAnti"), text.count("LeftSemi")) == (1, 2)
