"""Every analysis on the hand-made seed tables, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import seed
from tests.compare import normalise
from tiffin.plans import delivery as dv
from tiffin.plans import loyalty as ly

D = dt.date


@pytest.fixture(scope="module")
def t(spark):
    return seed.tables(spark)


def rows(df):
    return normalise(tuple(r) for r in df.collect())


def same(df, expected):
    assert rows(df) == normalise(expected)


def test_customer_spend(t):
    same(ly.customer_spend(t["purchases"], t["products"]), [(7, 2300), (8, 1950), (9, 2050)])


def test_visit_days(t):
    same(ly.visit_days(t["purchases"]), [(7, 6), (8, 4), (9, 3)])


def test_first_purchase(t):
    same(ly.first_purchase(t["purchases"], t["products"]),
         [(7, D(2019, 5, 2), 2, "rye bread"), (8, D(2019, 7, 7), 3, "plum cake"), (9, D(2020, 10, 10), 2, "rye bread")])


def test_product_popularity_is_ordered(t):
    assert [tuple(r) for r in ly.product_popularity(t["purchases"]).collect()] == [(2, 6), (3, 4), (1, 3)]


def test_product_buyers_and_best_seller(t):
    same(ly.product_buyers(t["purchases"]), [(7, 4), (8, 1), (9, 1)])
    same(ly.best_seller_buyers(t["purchases"]), [(7, 2, 4), (8, 2, 1), (9, 2, 1)])


def test_favourite_product(t):
    same(ly.favourite_product(t["purchases"]), [(7, 2, 4), (8, 1, 2), (9, 3, 2)])


def test_first_and_last_purchase_around_joining(t):
    same(ly.first_purchase_as_member(t["purchases"], t["members"], t["products"]),
         [(7, D(2020, 4, 4), 3, D(2020, 3, 1), "plum cake"), (8, D(2021, 7, 20), 1, D(2021, 6, 15), "lentil soup")])
    same(ly.last_purchase_before_membership(t["purchases"], t["members"], t["products"]),
         [(7, D(2020, 2, 28), 1, D(2020, 3, 1), "lentil soup"), (8, D(2021, 6, 1), 1, D(2021, 6, 15), "lentil soup")])


def test_spend_before_membership(t):
    same(ly.spend_before_membership(t["purchases"], t["members"], t["products"]), [(7, 3, 900), (8, 2, 1300)])


def test_points(t):
    same(ly.customer_points(t["purchases"], t["products"], t["point_rules"]), [(7, 670), (8, 375), (9, 305)])
    same(ly.top_points_product(t["purchases"], t["products"], t["point_rules"]), [(2, 750)])


def test_first_year_points(t):
    same(ly.first_year_points(t["purchases"], t["members"], t["products"]),
         [(7, 3, D(2020, 4, 4), D(2020, 3, 1), 450.0), (8, 1, D(2021, 7, 20), D(2021, 6, 15), 200.0),
          (8, 2, D(2021, 12, 24), D(2021, 6, 15), 125.0)])
    same(ly.first_year_points_per_user(t["purchases"], t["members"], t["products"]), [(7, 1, 450.0), (8, 2, 325.0)])


def test_ranked_transactions(t):
    ranked = ly.ranked_transactions(t["purchases"]).collect()
    assert len(ranked) == 13
    by_user = {}
    for r in ranked:
        by_user.setdefault(r.user_id, []).append((r.purchase_date, r.rnk))
    for user, pairs in by_user.items():
        assert [rank for _, rank in sorted(pairs)] == list(range(1, len(pairs) + 1))


def test_member_labels(t):
    labelled = ly.ranked_member_transactions(t["purchases"], t["members"]).collect()
    assert len(labelled) == 13
    assert sorted((r.user_id, r.purchase_date) for r in labelled if r.rank_label == "1") == [
        (7, D(2020, 4, 4)), (7, D(2021, 9, 9)), (7, D(2021, 10, 1)), (8, D(2021, 7, 20)), (8, D(2021, 12, 24))]
    assert all(r.member_since is None for r in labelled if r.rank_label == "NA")
    sequence = ly.member_purchase_sequence(t["purchases"], t["members"]).collect()
    assert sorted((r.user_id, r.purchase_date, r.rank_label) for r in sequence if r.rank_label != "NA") == [
        (7, D(2020, 4, 4), "3"), (7, D(2021, 9, 9), "2"), (7, D(2021, 10, 1), "1"),
        (8, D(2021, 7, 20), "2"), (8, D(2021, 12, 24), "1")]


def test_counts(t):
    same(dv.items_ordered(t["order_lines"]), [(9,)])
    same(dv.ordering_customers(t["order_lines"]), [(4,)])
    same(dv.distinct_orders(t["order_lines"]), [(6,)])


def test_driver_counts(t):
    same(dv.driver_deliveries(t["deliveries"]), [(1, 2)])
    same(dv.driver_completed_orders(t["deliveries"]), [(1, 2), (2, 3)])
    same(dv.driver_success_rate(t["deliveries"]), [(1, 100.0), (2, 100.0), (3, 0.0)])


def test_delivered_items(t):
    same(dv.delivered_by_item(t["order_lines"], t["deliveries"]), [(1, 4), (2, 2), (3, 2)])
    same(dv.largest_delivered_order(t["order_lines"], t["deliveries"]), [(23, 3)])


def test_customer_item_mix(t):
    names = dict(seed.MENU)
    expected = [(501, 1, 2), (501, 2, 1), (501, 3, 2), (502, 1, 1), (502, 2, 1), (503, 2, 1), (504, 1, 1)]
    same(dv.customer_item_mix(t["order_lines"], t["menu"]), [(*r, names[r[1]]) for r in expected])


def test_customisation(t):
    same(dv.customisation_by_customer(t["order_lines"], t["deliveries"]),
         [(501, "change", 3), (501, "no change", 2), (502, "no change", 1), (503, "no change", 1),
          (504, "no change", 1)])
    same(dv.fully_customised_items(t["order_lines"], t["deliveries"]), [("both_inc", 2), ("either_one_ornot", 6)])


def test_time_of_day(t):
    same(dv.items_by_hour(t["order_lines"]), [("10-11", 1), ("12-13", 4), ("19-20", 3), ("23-24", 1)])
    same(dv.orders_by_weekday(t["order_lines"]), [("Monday", 2), ("Wednesday", 1), ("Saturday", 1), ("Sunday", 2)])


def test_waits(t):
    same(dv.driver_pickup_time(t["order_lines"], t["deliveries"]), [(1, 20), (2, 9)])
    same(dv.preparation_time_by_order(t["order_lines"], t["deliveries"]),
         [(21, 2, 15), (22, 1, 5), (23, 3, 25), (24, 1, 12), (26, 1, 11)])


def test_distance_and_speed(t):
    same(dv.customer_distance(t["order_lines"], t["deliveries"]), [(501, 8.5), (502, 7.255), (503, 3.5), (504, 4.0)])
    same(dv.delivery_time_spread(t["deliveries"]), [(22,)])
    same(dv.delivery_speed(t["order_lines"], t["deliveries"]),
         [(21, 1, 5 / 12, 2), (22, 2, 7.255 / 20, 1), (23, 1, 0.4, 3), (24, 2, 3.5 / 9, 1), (26, 2, 0.5, 1)])


def test_driver_scorecard_and_kpis(t):
    card = dv.driver_scorecard(t["drivers"], t["deliveries"]).collect()
    assert sorted((r.driver_id, r.deliveries, r.delivered, str(r.total_km), r.mean_minutes) for r in card) == [
        (1, 2, 2, "17.00", 21.0), (2, 3, 3, "14.76", 37 / 3), (3, 1, 0, "0.00", None)]
    days = dv.daily_delivery_kpis(t["deliveries"]).collect()
    assert sorted((r.pickup_date, r.pickups, r.drivers, str(r.total_km)) for r in days) == [
        (D(2022, 5, 2), 2, 2, "12.26"), (D(2022, 5, 4), 1, 1, "12.00"), (D(2022, 5, 8), 2, 1, "7.50")]


def test_large_and_long_distances_read(spark):
    rows = [(1, 1, None, text, None, None) for text in ("9999999.999", "10000000", "12.345km", "far")]
    bad = dv.unparsed_measures(seed.frame(spark, "deliveries", rows)).collect()
    assert sorted(r.distance for r in bad) == ["10000000", "far"]


def test_invariants(t):
    lines = t["order_lines"]
    total = dv.items_ordered(lines).first()[0]
    assert sum(r.item_count for r in dv.customer_item_mix(lines, t["menu"]).collect()) == total
    assert sum(r.item_count for r in dv.items_by_hour(lines).collect()) == total
    delivered = [sum(r.item_count for r in f(lines, t["deliveries"]).collect())
                 for f in (dv.delivered_by_item, dv.customisation_by_customer, dv.fully_customised_items)]
    assert len(set(delivered)) == 1


def test_results_do_not_depend_on_partitioning(spark, t):
    shuffled = {k: v.repartition(7) for k, v in t.items()}
    assert rows(ly.customer_points(shuffled["purchases"], shuffled["products"], shuffled["point_rules"])) \
        == rows(ly.customer_points(t["purchases"], t["products"], t["point_rules"]))
    assert rows(dv.customer_distance(shuffled["order_lines"], shuffled["deliveries"])) \
        == rows(dv.customer_distance(t["order_lines"], t["deliveries"]))
