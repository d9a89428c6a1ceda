"""Trained models of what people and orders will do next: join the membership, be cancelled.

Both are boosted decision trees, fitted over all rows by Spark, on features that are known at the time
the question is asked. Their results are probabilities and can be added up: chances of 0.2
for 50 orders mean some ten cancellations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import minute_index
from tiffin.plans.delivery import changed_flag
from tiffin.plans.loyalty import daily_spend

TRIAL_DAYS = 60
HABITS = ["units", "days", "spend", "first", "last"]
#: Earlier orders that a driver or customer needs for their own rate to count as much as everyone's.
PRIOR_ORDERS = 20


def _fit(rows: DataFrame, outcome: str, features: list[str]) -> PipelineModel:
    """A model of the chance that ``outcome`` is 1; text features stand for their categories."""
    formula = RFormula(formula=f"{outcome} ~ {' + '.join(features)}", handleInvalid="keep")
    return Pipeline(stages=[formula, GBTClassifier(maxIter=20, maxDepth=4, seed=1)]).fit(rows)


def _chance(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``chance``, the probability of the outcome."""
    return model.transform(rows).withColumn("chance", vector_to_array("probability")[1])


def trial_habits(users: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """``users`` with what they bought in their first ``TRIAL_DAYS`` days: HABITS, on a log scale.

    The days count from ``signup_date``, or from the first purchase where that is null. Someone
    who bought nothing has zeros.
    """
    start = F.coalesce("signup_date", F.min("purchase_date").over(Window.partitionBy("user_id")))
    bought = (daily_spend(purchases, products).join(users.select("user_id", "signup_date"), "user_id")
              .withColumn("day", F.datediff("purchase_date", start)).where(F.col("day").between(0, TRIAL_DAYS - 1)))
    habits = bought.groupBy("user_id").agg(
        F.log1p(F.sum("units")).alias("units"), F.log1p(F.count(F.lit(1))).alias("days"),
        F.log1p(F.greatest(F.sum("spend"), F.lit(0))).alias("spend"),
        F.log1p(F.min("day")).alias("first"), F.log1p(F.max("day")).alias("last"))
    return users.join(habits, "user_id", "left").na.fill(0.0, HABITS)


def join_model(newcomers: DataFrame, newcomer_purchases: DataFrame, products: DataFrame) -> PipelineModel:
    """Learn from the trial's users, whose decisions are known, what those who join have bought before."""
    rows = trial_habits(newcomers, newcomer_purchases, products).withColumn("joined", F.col("joined").cast("double"))
    return _fit(rows, "joined", HABITS)


def membership_propensity(app_users: DataFrame, members: DataFrame, purchases: DataFrame, products: DataFrame,
                          newcomers: DataFrame, newcomer_purchases: DataFrame) -> DataFrame:
    """``user_id, chance``: how likely each user who isn't a member is to become one.

    Judged by their first sixty days, with a model of the trial's users. Without any of those that
    joined and any that didn't there is nothing to learn, and every chance is null.
    """
    others = app_users.join(members.select("user_id"), "user_id", "left_anti")
    if newcomers.select("joined").distinct().count() < 2:
        return others.select("user_id", F.lit(None).cast("double").alias("chance"))
    model = join_model(newcomers, newcomer_purchases, products)
    return _chance(model, trial_habits(others, purchases, products)).select("user_id", "chance")


def dispatched_orders(order_feed: DataFrame, dispatches: DataFrame) -> DataFrame:
    """One row per dispatched order with a time: its size, changed rolls, hour, weekday, people and outcome."""
    orders = order_feed.where("ordered_at is not null").groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"), F.max("customer_id").alias("customer_id"),
        F.log(F.count(F.lit(1))).alias("size"), F.log1p(F.count_if(changed_flag())).alias("changed"))
    return orders.join(dispatches, "order_id").withColumns({
        "minute": minute_index("ordered_at"), "hour": F.date_format("ordered_at", "HH"),
        "weekday": F.date_format("ordered_at", "EEE"), "cancelled": F.col("cancelled").cast("double")})


def cancellation_risk_model(order_feed: DataFrame, dispatches: DataFrame) -> DataFrame:
    """``order_id, driver_id, ordered_at, driver_rate, chance`` of the newest third of dispatched orders.

    ``chance`` is that of being cancelled, from the order's size, changes, hour and weekday, and from how
    often its driver's and customer's orders were cancelled before. The oldest third of the orders
    gives those rates and the middle one trains the model, so nothing is learned from an order's own
    outcome or from later ones. With one outcome only in the middle third, chances are null.
    """
    orders = dispatched_orders(order_feed, dispatches)
    cuts = orders.agg(F.percentile_approx("minute", [1 / 3, 2 / 3])).first()[0] or [0, 0]
    past = orders.where(F.col("minute") < cuts[0])
    usual = past.agg(F.avg("cancelled")).first()[0] or 0.0
    for who in ("driver", "customer"):
        rate = (F.sum("cancelled") + PRIOR_ORDERS * usual) / (F.count(F.lit(1)) + PRIOR_ORDERS)
        rates = past.where(f"{who}_id is not null").groupBy(f"{who}_id").agg(rate.alias(f"{who}_rate"))
        orders = orders.join(rates, f"{who}_id", "left").na.fill(usual, [f"{who}_rate"])
    known = orders.where((F.col("minute") >= cuts[0]) & (F.col("minute") < cuts[1]))
    new = orders.where(F.col("minute") >= cuts[1])
    if known.select("cancelled").distinct().count() < 2:
        scored = new.withColumn("chance", F.lit(None).cast("double"))
    else:
        scored = _chance(_fit(known, "cancelled", ["size", "changed", "hour", "weekday", "driver_rate", "customer_rate"]), new)
    return scored.select("order_id", "driver_id", "ordered_at", "driver_rate", "chance")
