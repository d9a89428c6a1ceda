"""Hourly forecasts and customer segments, by hand and on data that they haven't seen."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests import seed
from tiffin.plans.forecast import SHARES, order_volume_forecast
from tiffin.plans.segments import cluster, customer_segments, ordering_habits
from tiffin.sources.tables import load_table

MONDAY = dt.datetime(2021, 3, 1)


def lines(spark, times):
    return seed.frame(spark, "order_lines", [(i, 1, 1, None, None, at) for i, at in enumerate(times)])


def test_forecast_by_hand(spark):
    noon, weekly = MONDAY + dt.timedelta(hours=12), [3, 5, 4, 8]
    times = [noon + dt.timedelta(weeks=week) for week, units in enumerate(weekly) for _ in range(units)]
    # The first order fixes where the weeks begin; the newest day isn't over and doesn't count.
    rows = order_volume_forecast(lines(spark, [MONDAY, None, *times, MONDAY + dt.timedelta(weeks=4, hours=12)]), weeks=2).collect()
    assert len({row.hour_start for row in rows}) == len(rows) == 2 * 168
    found = {row.hour_start: row for row in rows}
    assert min(found) == MONDAY + dt.timedelta(weeks=4)

    def smoothed(units, share):
        level, squares = units[0], 0
        for x in units[1:]:
            level, squares = level + share * (x - level), squares + (x - level) ** 2
        return squares, level

    share = min(SHARES, key=lambda x: smoothed(weekly, x)[0] + smoothed([1, 0, 0, 0], x)[0])
    squares, level = smoothed(weekly, share)
    for week in (4, 5):
        row = found[noon + dt.timedelta(weeks=week)]
        assert row.units == pytest.approx(level) and row.typical_error == pytest.approx(math.sqrt(squares / 3))
    assert found[noon + dt.timedelta(weeks=4, hours=1)].units == 0


def test_no_forecast_without_a_week(spark):
    assert order_volume_forecast(lines(spark, [])).count() == 0
    assert order_volume_forecast(lines(spark, [MONDAY, MONDAY + dt.timedelta(days=6)])).count() == 0
    assert order_volume_forecast(lines(spark, [MONDAY, MONDAY + dt.timedelta(days=7)])).where("typical_error is null").count() == 4 * 168


def test_forecast_beats_the_week_before(spark, data_root):
    orders = load_table(spark, f"{data_root}/sf0.1", "order_lines")
    newest = orders.agg(F.max("ordered_at")).first()[0]
    cut = dt.datetime(newest.year, newest.month, newest.day) - dt.timedelta(weeks=4)
    per_hour = lambda rows: {row[0]: row[1] for row in rows.groupBy(F.date_trunc("hour", "ordered_at")).count().collect()}
    truth = per_hour(orders.where(F.col("ordered_at") >= cut))
    before = per_hour(orders.where(F.col("ordered_at").between(cut - dt.timedelta(weeks=1), cut)))
    # The day of the newest order is forecast as well, so one order after the cut is left in.
    known = orders.where(F.col("ordered_at") < cut).unionByName(orders.limit(1).withColumn("ordered_at", F.lit(cut).cast("timestamp_ntz")))
    found = order_volume_forecast(known).collect()
    assert min(row.hour_start for row in found) == cut
    error = sum(abs(row.units - truth.get(row.hour_start, 0)) for row in found)
    repeated = sum(abs(before.get(cut - dt.timedelta(weeks=1) + (row.hour_start - cut) % dt.timedelta(weeks=1), 0)
                       - truth.get(row.hour_start, 0)) for row in found)
    print("mean error an hour", error / len(found), "repeating the week before", repeated / len(found))
    assert error < 0.9 * repeated


def test_planted_segments_are_found(spark):
    # Made-up habits: few large far orders at lunch, many small near ones late, and medium ones in the morning.
    kinds = [(3, 6.0, 0.1, 12.0, 9.0), (60, 1.2, 0.8, 22.0, 2.0), (12, 2.5, 0.4, 8.0, 5.0)]
    spread = random.Random(1)
    rows = [(i, *(x * spread.uniform(0.8, 1.2) for x in kinds[0 if i < 60 else 1 if i < 90 else 2])) for i in range(110)]
    habits = spark.createDataFrame([(a, int(b), *c) for a, b, *c in rows],
                                   "customer_id long, orders long, units_per_order double, changed_share double, usual_hour double, avg_distance_km double")
    found, scores = cluster(habits)
    assert max(scores, key=scores.get) == 3 and scores[3] > 0.8, scores
    assert {r.customer_id: r.segment for r in found.collect()} == {i: 1 if i < 60 else 2 if i < 90 else 3 for i in range(110)}


def test_habits_are_worked_out_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(x):
        read.add(1)
        return x

    habits = spark.range(40).select("id", F.udf(counted, "long")("id").alias("orders")).selectExpr(
        "id AS customer_id", "orders + 1 AS orders", "1.0D AS units_per_order", "0.0D AS changed_share",
        "12.0D AS usual_hour", "CAST(orders AS double) AS avg_distance_km")
    assert cluster(habits)[0].count() == 40 and read.value == 40


def test_every_customer_has_the_same_segment_again(spark, data_root):
    tables = [load_table(spark, f"{data_root}/odd", name) for name in ("order_lines", "deliveries")]
    first, second = ({r.customer_id: r.segment for r in customer_segments(*tables).collect()} for _ in range(2))
    assert first == second and len(first) == tables[0].select("customer_id").dropna().distinct().count()
    assert customer_segments(tables[0].limit(0), tables[1]).count() == 0


def test_habits_by_hand(spark):
    at = lambda hour, minute=0: dt.datetime(2021, 3, 1, hour, minute)
    orders = seed.frame(spark, "order_lines", [(1, 7, 1, "4", None, at(23)), (1, 7, 2, "", "NaN", at(23)), (2, 7, 1, None, "", at(1)), (3, 8, 1, None, None, None)])
    deliveries = seed.frame(spark, "deliveries", [(1, 1, at(23, 9), "20km", "9 minutes", None), (2, 1, at(1, 9), "10", "9", None)])
    found = {row.customer_id: row for row in ordering_habits(orders, deliveries).collect()}
    assert found[7][1:4] == (2, 1.5, pytest.approx(1 / 3)) and found[7].avg_distance_km == 15
    assert min(found[7].usual_hour, 24 - found[7].usual_hour) < 1e-9
    assert found[8][1:] == (1, 1.0, 0.0, None, None)
