"""Estimates within their stated error bounds, checked against exact answers."""

from __future__ import annotations

import math

import pytest

from tests.compare import duckdb_rows
from tiffin.sources import load_table
from tiffin.plans import approx


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_customers(spark, data_dir):
    est = approx.approx_ordering_customers(load_table(spark, data_dir, "order_lines")).first()[0]
    exact = duckdb_rows(data_dir, "SELECT COUNT(DISTINCT customer_id) FROM order_lines")[1][0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_visit_days(spark, data_dir):
    est = {r.user_id: r.visit_days for r in approx.approx_visit_days(
        load_table(spark, data_dir, "purchases")).collect()}
    exact = dict(duckdb_rows(data_dir, "SELECT user_id, COUNT(DISTINCT purchase_date) FROM purchases "
                                       "GROUP BY user_id")[1])
    assert est.keys() == exact.keys()
    assert all(abs(est[u] - n) <= max(0.05 * n, 1) for u, n in exact.items())


def test_top_products(spark, data_dir):
    got = {r.product_id: r.times_purchased for r in approx.approx_top_products(
        load_table(spark, data_dir, "purchases")).collect()}
    counts = dict(duckdb_rows(data_dir, "SELECT product_id, COUNT(*) FROM purchases "
                                        "WHERE product_id IS NOT NULL GROUP BY 1")[1])
    n = sum(counts.values())
    assert {p for p, c in counts.items() if c > 0.01 * n} <= got.keys()
    assert all(counts[p] >= 0.005 * n and abs(got[p] - counts[p]) <= 0.005 * n for p in got)


def _rank_ok(values, value, target, slack):
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_pickup_quantiles(spark, data_dir):
    got = approx.approx_pickup_quantiles(load_table(spark, data_dir, "order_lines"),
                                         load_table(spark, data_dir, "deliveries")).collect()
    _, waits = duckdb_rows(data_dir, """
        SELECT d.driver_id, date_diff('minute', date_trunc('minute', o.t), date_trunc('minute', d.picked_up_at))
        FROM deliveries d JOIN (SELECT order_id, MIN(ordered_at) t FROM order_lines
                                WHERE ordered_at IS NOT NULL GROUP BY 1) o ON o.order_id = d.order_id
        WHERE d.picked_up_at IS NOT NULL AND d.driver_id IS NOT NULL""")
    by_driver = {}
    for driver, wait in waits:
        by_driver.setdefault(driver, []).append(wait)
    assert {r.driver_id for r in got} == by_driver.keys()
    for r in got:
        values = by_driver[r.driver_id]
        n = len(values)
        assert r.n == n
        slack = max(1, 0.01 * n)
        assert _rank_ok(values, r.p50, math.ceil(0.5 * n), slack)
        assert _rank_ok(values, r.p90, math.ceil(0.9 * n), slack)


def test_distance_deciles(spark, data_dir):
    from tiffin.plans.delivery import _KM
    got = approx.approx_distance_quantiles(load_table(spark, data_dir, "deliveries")).collect()
    values = [float(v) for (v,) in duckdb_rows(
        data_dir, f"SELECT {_KM.format(c='distance')} AS km FROM deliveries")[1] if v is not None]
    n = len(values)
    assert [r.decile for r in got] == (list(range(1, 10)) if n else [])
    for r in got:
        assert _rank_ok(values, float(r.km), math.ceil(r.decile * n / 10), max(1, 0.005 * n))
