"""Edge cases the seed misses: collation, blanks, truncation, minute boundaries,
ties, inclusive date bounds, bad measures, tie-breaks and empty inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import seed
from tests.compare import normalise
from tiffin.operators.relational import rank_within, rows_at_extreme
from tiffin import functions as tf
from tiffin import schemas
from tiffin.plans import delivery as dv
from tiffin.plans import loyalty as ly
from tiffin.plans import tables as tb

D = dt.date
T = dt.datetime


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_status_rules(spark):
    df = one_column(spark, ["CANCELLATION ", "late cancel request", None, "", "Restaurant Cancellation"])
    got = {r.c: (r.not_in, r.listed, r.substring) for r in df.select(
        "c", tf.delivered_flag("not_in", "c").alias("not_in"), tf.delivered_flag("listed", "c").alias("listed"),
        tf.delivered_flag("substring", "c").alias("substring")).collect()}
    assert got["CANCELLATION "] == (False, False, False)
    assert got["late cancel request"] == (True, True, False)
    assert got[None] == (False, True, True)
    assert got[""] == (True, True, True)
    assert got["Restaurant Cancellation"] == (True, True, False)


def test_blank_spellings(spark):
    df = spark.createDataFrame([("NaN", None), (None, "nan"), (None, "0"), ("  ", "NULL "), (" 4", None)],
                               "exclusions string, extras string")
    changed = [r[0] for r in df.select(dv.changed_flag()).collect()]
    assert changed == [True, False, False, False, True]


def test_points_truncate_per_customer_and_product(spark):
    products = seed.frame(spark, "products", [(7, "cheap", 3)])
    rules = seed.frame(spark, "point_rules", [(7, 5)])
    one_buyer = seed.frame(spark, "purchases", [(1, D(2020, 1, 1), 7), (1, D(2020, 1, 2), 7)])
    two_buyers = seed.frame(spark, "purchases", [(1, D(2020, 1, 1), 7), (2, D(2020, 1, 2), 7)])
    assert ly.customer_points(one_buyer, products, rules).collect()[0].total_points == 1
    assert ly.top_points_product(two_buyers, products, rules).collect()[0].total_points == 0


def test_negative_waits_truncate_toward_zero(spark):
    lines = seed.frame(spark, "order_lines", [(1, 9, 1, None, None, T(2021, 1, 1, 10, 5, 0)),
                                              (2, 9, 1, None, None, T(2021, 1, 1, 10, 5, 0))])
    deliveries = seed.frame(spark, "deliveries", [(1, 5, T(2021, 1, 1, 10, 2, 0), None, None, None),
                                                  (2, 5, T(2021, 1, 1, 10, 1, 0), None, None, None)])
    assert dv.driver_pickup_time(lines, deliveries).collect()[0].avg_minutes == -3


def test_minute_boundaries(spark):
    df = spark.createDataFrame([(T(2021, 1, 1, 7, 0, 59), T(2021, 1, 1, 7, 1, 0))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(tf.minutes_between("a", "b")).first()[0] == 1


def test_ties_are_kept(spark):
    purchases = seed.frame(spark, "purchases", [(1, D(2020, 1, 1), 1), (1, D(2020, 1, 1), 2),
                                                (1, D(2020, 2, 1), 1), (1, D(2020, 2, 1), 2)])
    assert len(ly.first_purchase(purchases, seed.frame(spark, "products")).collect()) == 2
    assert len(ly.favourite_product(purchases).collect()) == 2


def test_join_day_counts_on_both_sides(spark):
    members = seed.frame(spark, "members", [(1, D(2020, 5, 5))])
    purchases = seed.frame(spark, "purchases", [(1, D(2020, 5, 5), 1)])
    products = seed.frame(spark, "products")
    for query in (ly.first_purchase_as_member, ly.last_purchase_before_membership,
                  ly.spend_before_membership, ly.first_year_points):
        assert query(purchases, members, products).count() == 1
    assert ly.ranked_member_transactions(purchases, members).first().rank_label == "1"


def test_leap_day_anniversary(spark):
    members = seed.frame(spark, "members", [(1, D(2024, 2, 29))])
    purchases = seed.frame(spark, "purchases", [(1, D(2025, 2, 28), 1), (1, D(2025, 3, 1), 1)])
    got = ly.first_year_points(purchases, members, seed.frame(spark, "products")).collect()
    assert [r.purchase_date for r in got] == [D(2025, 2, 28)]


def test_bad_measures_read_as_null(spark):
    df = spark.createDataFrame([("123.4 KM", "0"), ("far", "25 MINS"), (" 8km ", " 9 Minutes"),
                                ("7kms", "unknown"), ("NaN", "")], "distance string, duration string")
    got = [(r.km, r.m) for r in df.select(tf.clean_distance("distance").alias("km"),
                                          tf.clean_duration("duration").alias("m")).collect()]
    assert got == [(Decimal("123.40"), 0), (None, 25), (Decimal("8.00"), 9), (None, None), (None, None)]
    lines = seed.frame(spark, "order_lines", [(1, 9, 1, None, None, T(2021, 1, 1))])
    deliveries = seed.frame(spark, "deliveries", [(1, 5, T(2021, 1, 1, 0, 5), "123.4 KM", "0", None)])
    assert dv.delivery_speed(lines, deliveries).first().km_per_minute is None


def test_product_without_rule_earns_nothing(spark):
    products = seed.frame(spark, "products", [(9, "x", 100)])
    purchases = seed.frame(spark, "purchases", [(1, D(2020, 1, 1), 9)])
    assert ly.customer_points(purchases, products, seed.frame(spark, "point_rules")).first().total_points == 0


def test_largest_order_tie_takes_smaller_id(spark):
    lines = seed.frame(spark, "order_lines", [(8, 1, 1, None, None, None), (3, 1, 1, None, None, None)])
    deliveries = seed.frame(spark, "deliveries", [(8, 1, None, None, None, None), (3, 1, None, None, None, None)])
    assert [tuple(r) for r in dv.largest_delivered_order(lines, deliveries).collect()] == [(3, 1)]


def test_distance_mean_counts_missing_distance(spark):
    lines = seed.frame(spark, "order_lines", [(1, 9, 1, None, None, T(2021, 1, 1)),
                                              (2, 9, 1, None, None, T(2021, 1, 1))])
    deliveries = seed.frame(spark, "deliveries", [(1, 5, T(2021, 1, 1, 0, 5), "10km", None, None),
                                                  (2, 5, T(2021, 1, 1, 0, 5), None, None, None)])
    assert dv.customer_distance(lines, deliveries).first().avg_distance_km == 5.0


def test_inbox_typing(spark):
    # Made-up inbox lines covering good and bad ids and dates.
    raw = spark.createDataFrame([
        (" 12 ", "7", "1", "", "1,5", "01-04-2021  14:05:06"),
        ("2.0", "7", "1", None, None, "01-04-2021 14:05:06"),
        ("5", None, None, None, None, "02-30-2021 10:00:00"),
        ("6", "7", "2", None, None, "2021-01-04 14:05:06"),
        ("7", "-3", "2", None, None, None),
        ("", "7", "2", None, None, None),
    ], schemas.ORDER_INBOX)
    accepted = [tuple(r) for r in tb.inbox_accepted(raw).collect()]
    assert accepted == [(12, 7, 1, "", "1,5", T(2021, 1, 4, 14, 5, 6)), (7, -3, 2, None, None, None)]
    assert tb.inbox_rejects(raw).count() == 4


def test_key_and_width_audits(spark):
    t = seed.tables(spark)
    keys = normalise(tuple(r) for r in tb.key_audit(t["app_users"], t["members"], t["products"],
                                                     t["purchases"]).collect())
    assert keys == normalise([("purchases", 7, 6), ("purchases", 8, 4), ("purchases", 9, 3)])
    lines = seed.frame(spark, "order_lines", [(1, 1, 1, None, "1,2,3", None)])
    widths = {(r.table_name, r.column_name): r for r in tb.text_width_audit(
        lines, t["deliveries"], t["menu"], t["ingredients"], t["recipes"]).collect()}
    assert widths[("order_lines", "extras")].violations == 1
    assert widths[("order_lines", "exclusions")].max_length is None
    assert len(widths) == 8


def test_empty_inputs(spark):
    lines = seed.frame(spark, "order_lines", [])
    deliveries = seed.frame(spark, "deliveries", [])
    assert dv.items_ordered(lines).collect()[0][0] == 0
    assert dv.ordering_customers(lines).collect()[0][0] == 0
    assert dv.delivery_time_spread(deliveries).collect()[0][0] is None
    assert dv.delivered_by_item(lines, deliveries).count() == 0
    assert dv.driver_pickup_time(lines, deliveries).count() == 0


def test_split_ids(spark):
    df = one_column(spark, ["1, 5", "2,6,2", "NaN", None, " 4 ,x"])
    got = [sorted(r[0]) for r in df.select(tf.split_ids("c")).collect()]
    assert got == [[1, 5], [2, 6], [], [], [4]]


def test_weekday_and_hour_labels(spark):
    df = spark.createDataFrame([(T(2021, 1, 4, 0, 30),), (None,)], "ts timestamp_ntz")
    got = df.select(tf.weekday_name("ts"), tf.hour_bucket("ts")).collect()
    assert [tuple(r) for r in got] == [("Monday", "0-1"), (None, "-")]


def test_ranks_keep_rows_whose_group_is_null(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (5, 3)], "g int, x int")
    assert sorted((r.x, r.rnk) for r in rank_within(df, "g", "x").collect()) == [(1, 1), (2, 2), (3, 1)]
    assert sorted(r.x for r in rows_at_extreme(df, "g", "x").collect()) == [1, 3]


def test_ranks_of_large_and_small_groups_equal_those_of_a_window(spark):
    # Made-up rows: group 0 and the NULL group hold a fifth each, the others two or three of 5,000 rows.
    kind, value = F.col("id") % 5, F.when(F.col("id") % 7 > 0, F.col("id") % 11)
    rows = spark.range(5000).select(F.when(kind == 0, 0).when(kind > 1, F.col("id") % 1201 + 1).alias("g"), value.alias("x"))
    rows = rows.unionByName(rows.limit(50))
    for descending, nulls_first in ((False, True), (False, False), (True, True), (True, False)):
        order = getattr(F.col("x"), f"{'desc' if descending else 'asc'}_nulls_{'first' if nulls_first else 'last'}")()
        want = rows.withColumn("rnk", F.rank().over(Window.partitionBy("g").orderBy(order)))
        got = rank_within(rows, "g", "x", descending, nulls_first)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert rank_within(rows.limit(0), "g", "x").collect() == []


def test_numbers_too_large_for_a_total_give_null(spark):
    # Made-up deliveries with a distance and durations far beyond any real one.
    rows = [(1, 1, dt.datetime(2022, 1, 1), "99999999999999999km", "9223372036854775807", None),
            (2, 1, dt.datetime(2022, 1, 1), "5km", "-9223372036854775807", None)]
    deliveries = seed.frame(spark, "deliveries", rows)
    assert dv.delivery_time_spread(deliveries).first()[0] is None
    assert dv.driver_scorecard(seed.frame(spark, "drivers"), deliveries).where("driver_id = 1").first().total_km is None
    assert dv.daily_delivery_kpis(deliveries).first().total_km is None
