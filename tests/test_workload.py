"""Driver workload, kitchen tickets and the membership's effect on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from tests import seed
from tiffin.plans.membership import membership_effect
from tiffin.plans.workload import driver_workload, kitchen_tickets

D, T = dt.date, dt.datetime


def test_overlapping_trips_count_once_also_past_midnight(spark):
    trips = [(7, T(2024, 1, 1, 23, 30), "60 minutes"), (7, T(2024, 1, 2, 0, 15), "30"), (7, T(2024, 1, 2, 0, 45), "15 mins"),
             (7, T(2024, 1, 2, 9), "1441"), (7, None, "10"), (None, T(2024, 1, 2), "10"),
             (8, T(2024, 1, 1, 10), "10"), (8, T(2024, 1, 1, 10), "10"), (9, T(2024, 1, 1), "1440 min")]
    deliveries = seed.frame(spark, "deliveries", [(k, who, at, None, minutes, None) for k, (who, at, minutes) in enumerate(trips)])
    assert sorted(tuple(row) for row in driver_workload(deliveries).collect()) == [
        (7, 3, 105, 90.0, 2), (8, 2, 20, 10.0, 2), (9, 1, 1440, 1440.0, 1)]


def test_trips_that_meet_do_not_overlap_and_count_once_when_cut_at_midnight(spark):
    trips = [(7, T(2024, 1, 1, 23, 30), "30"), (7, T(2024, 1, 2), "10"), (7, T(2024, 1, 2, 0, 10), "5"),  # one after the other
             (8, T(2024, 1, 1, 23, 50), "20"), (8, T(2024, 1, 1, 23, 50), "20"), (8, T(2024, 1, 2), "5"),
             (9, T(2024, 1, 1), "0"), (9, T(2024, 1, 1), None), (9, T(2024, 1, 1), "soon")]
    deliveries = seed.frame(spark, "deliveries", [(k, who, at, None, minutes, None) for k, (who, at, minutes) in enumerate(trips)])
    assert sorted(tuple(row) for row in driver_workload(deliveries).collect()) == [(7, 3, 45, 45.0, 1), (8, 3, 45, 20.0, 3)]
    assert driver_workload(deliveries.limit(0)).collect() == []


def test_tickets_list_what_goes_into_each_roll(spark):
    lines = [(1, 5, "2, 3", "1,9"), (1, 5, "3,2,2", "1"), (1, 5, None, None), (1, None, "", "2"), (2, 6, "NaN", "0")]
    tickets = kitchen_tickets(
        seed.frame(spark, "order_lines", [(order, 1, item, without, extra, None) for order, item, without, extra in lines]),
        seed.frame(spark, "menu", [(5, "Green roll ")]), seed.frame(spark, "recipes", [(5, "1,2"), (5, "3, 99"), (6, None)]),
        seed.frame(spark, "ingredients", [(1, "Rice"), (2, None), (3, "kale")]))
    assert sorted((tuple(row) for row in tickets.collect()), key=repr) == [
        (1, 5, "Green roll ", "1,1", "Rice, Rice", 2), (1, 5, "Green roll ", "1,2,3", "Rice, ?, kale", 1),
        (1, None, None, "2", "?", 1), (2, 6, None, "", "", 1)]


def test_tickets_of_rolls_left_empty_and_of_ids_with_more_digits_or_a_sign(spark):
    lines = [(1, 5, "10,9,-3", None), (1, 5, "-3, 10, 9", " "), (1, 5, "10", "10"), (1, 5, "9", "-3,10"), (1, 6, "9", "9"), (1, 6, "0", None)]
    tickets = kitchen_tickets(
        seed.frame(spark, "order_lines", [(order, 1, item, without, extra, None) for order, item, without, extra in lines]),
        seed.frame(spark, "menu", []), seed.frame(spark, "recipes", [(5, "10,9"), (5, "-3")]),
        seed.frame(spark, "ingredients", [(-3, "salt"), (9, "rice"), (10, "kale")]))
    assert sorted(tuple(row)[1:] for row in tickets.drop("item_name").collect()) == [
        (5, "", "", 2), (5, "-3,-3,10,10", "salt, salt, kale, kale", 1), (5, "-3,9,10", "salt, rice, kale", 1),
        (6, "", "", 1), (6, "9", "rice", 1)]


def test_members_are_compared_with_peers_on_their_own_days(spark):
    joined, sign_up = D(2020, 6, 10), D(2018, 3, 5)
    days = [(1, D(2020, 6, 9)), (1, joined), (1, joined), (1, D(2021, 6, 9)), (1, D(2021, 6, 10)),
            (2, D(2019, 6, 11)), (2, D(2019, 6, 10)), (3, joined)]  # 365 days before joining is 11 June 2019
    found = membership_effect(
        seed.frame(spark, "app_users", [(1, sign_up), (2, D(2018, 3, 31)), (3, D(2018, 3, 1)), (4, D(2018, 4, 1))]),
        seed.frame(spark, "members", [(1, joined), (4, joined)]), seed.frame(spark, "purchases", [(who, day, 1) for who, day in days]),
        seed.frame(spark, "products", [(1, "soup", 10)]))
    assert [tuple(row) for row in found.collect()] == [(D(2020, 6, 1), 1, 10.0, 30.0, 5.0, 5.0, 20.0)]
