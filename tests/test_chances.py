"""Trained models, judged on users and orders that they haven't seen."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests import seed
from tiffin.plans import chances
from tiffin.sources.tables import load_table


@pytest.fixture
def table(spark, data_root):
    return lambda name, folder="sf0.1": load_table(spark, f"{data_root}/{folder}", name)


def ranking(rows, outcome, score="chance"):
    """Chance that a row with the outcome has a higher score than one without."""
    rows = rows.select(F.col(outcome).cast("double").alias("label"), F.col(score).alias("rawPrediction"))
    return BinaryClassificationEvaluator().evaluate(rows)


def test_chances_of_joining_hold_for_unseen_users(table):
    newcomers, bought, products = table("newcomers"), table("newcomer_purchases"), table("products")
    model = chances.join_model(newcomers.where("user_id % 3 > 0"), bought, products)
    unseen = chances._chance(model, chances.trial_habits(newcomers.where("user_id % 3 = 0"), bought, products)).cache()
    assert ranking(unseen, "joined") > 0.02 + ranking(unseen, "joined", "units")
    fifths = unseen.groupBy(F.floor(F.col("chance") * 5)).agg(F.avg("chance"), F.avg(F.col("joined").cast("int")), F.count("*")).collect()
    total = sum(row[3] for row in fifths)
    assert sum(abs(row[1] - row[2]) * row[3] for row in fifths) / total < 0.03
    unseen.unpersist()


def test_every_user_who_is_no_member_has_a_chance(table):
    tables = [table(name, "sf0.01") for name in ("app_users", "members", "purchases", "products", "newcomers", "newcomer_purchases")]
    found = chances.membership_propensity(*tables)
    assert found.where("chance between 0 and 1").count() == found.count() == tables[0].join(tables[1], "user_id", "left_anti").count()
    untrained = chances.membership_propensity(*tables[:4], tables[4].limit(0), tables[5])
    assert untrained.where("chance is null").count() == found.count()


def test_cancellations_are_ranked_better_than_by_driver(table):
    found = chances.cancellation_risk_model(table("order_feed"), table("dispatches"))
    judged = found.join(table("dispatches").select("order_id", "cancelled"), "order_id").cache()
    assert ranking(judged, "cancelled") > 0.05 + max(0.55, ranking(judged, "cancelled", "driver_rate"))
    judged.unpersist()


def test_no_orders_have_no_risk(spark, table):
    assert chances.cancellation_risk_model(table("order_feed", "odd").limit(0), table("dispatches", "odd")).count() == 0
    assert chances.cancellation_risk_model(table("order_feed", "odd"), table("dispatches", "odd").where("not cancelled")).where("chance is not null").isEmpty()


def test_trial_habits_by_hand(spark):
    day = dt.date
    users = seed.frame(spark, "app_users", [(1, day(2020, 1, 1)), (2, None), (3, day(2020, 1, 1))])
    products = seed.frame(spark, "products", [(1, "soup", 7), (2, "bread", 3)])
    # Before sign-up and from the sixty-first day on, nothing counts.
    purchases = seed.frame(spark, "purchases", [(1, day(2019, 12, 31), 1), (1, day(2020, 1, 3), 1), (1, day(2020, 1, 3), 2), (1, day(2020, 2, 29), 2),
                                                (1, day(2020, 3, 1), 1), (2, day(2021, 5, 5), 2)])
    found = {row.user_id: [round(math.expm1(row[name])) for name in chances.HABITS]
             for row in chances.trial_habits(users, purchases, products).collect()}
    assert found == {1: [3, 2, 13, 2, 59], 2: [1, 1, 3, 0, 0], 3: [0, 0, 0, 0, 0]}
