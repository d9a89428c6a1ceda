"""The reward-points ledger, kept up to date from batches of purchases.

Points are truncated per customer and product, so a purchase can't be turned into points by
itself: what truncation left over from earlier spend counts too. The ledger therefore keeps each
pair's spend by month. A batch of purchases touches some pairs. For those, the points that each
month issued are worked out from the spend before and after the batch, and the difference is booked.
Other pairs' points aren't computed again, and late purchases correct the months that they fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import integer_divide

PAIR = ["user_id", "product_id"]
SPEND = "user_id bigint, product_id bigint, purchase_month date, spend bigint, spend_per_point bigint"
ISSUED = "purchase_month date, changed_pairs bigint, points_issued bigint"
POINTS = "user_id bigint, product_id bigint, spend bigint, points bigint"


def monthly_spend(purchases: DataFrame, products: DataFrame, point_rules: DataFrame) -> DataFrame:
    """Spend of each customer on each known product by month, with the product's rate.

    Purchases are counted per customer, product and month before they meet the products.
    """
    month = F.trunc("purchase_date", "month").alias("purchase_month")
    units = purchases.groupBy(*PAIR, month).agg(F.count(F.lit(1)).alias("units"))
    rates = point_rules.select("product_id", "spend_per_point")
    return (units.join(products.select("product_id", "price"), "product_id").join(rates, "product_id", "left")
            .select(*PAIR, "purchase_month", (F.col("units") * F.coalesce("price", F.lit(0))).alias("spend"), "spend_per_point"))


def _points(spend: F.Column) -> F.Column:
    rate = F.col("spend_per_point")
    return F.when(F.coalesce(rate, F.lit(0)) == 0, F.lit(0).cast("bigint")).otherwise(integer_divide(spend, rate))


def issued_by_month(spend: DataFrame) -> DataFrame:
    """Pairs whose points each month changed, and the points it issued; undated purchases come first.

    A pair has one row per month at most, so no window is longer than the calendar.
    """
    months = spend.groupBy(*PAIR, "purchase_month").agg(F.sum("spend").alias("spend"), F.first("spend_per_point").alias("spend_per_point"))
    so_far = Window.partitionBy(*PAIR).orderBy("purchase_month").rowsBetween(Window.unboundedPreceding, 0)
    after = _points(F.sum("spend").over(so_far))
    before = _points(F.sum("spend").over(so_far) - F.col("spend"))
    return (months.withColumn("issued", after - before).groupBy("purchase_month")
            .agg(F.count_if(F.col("issued") != 0).cast("bigint").alias("changed_pairs"), F.sum("issued").alias("points_issued")))


def booking(added: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a batch changes: per month (:data:`ISSUED`), and the new state of its pairs (:data:`POINTS`).

    ``added`` and ``before`` hold the monthly spend (:data:`SPEND`) of the batch and of all earlier ones.
    """
    touched = before.join(added.select(*PAIR).distinct(), PAIR, "left_semi")
    after = touched.unionByName(added)
    undone = issued_by_month(touched).select("purchase_month", (-F.col("changed_pairs")).alias("changed_pairs"),
                                             (-F.col("points_issued")).alias("points_issued"))
    months = issued_by_month(after).unionByName(undone).groupBy("purchase_month").agg(
        F.sum("changed_pairs").alias("changed_pairs"), F.sum("points_issued").alias("points_issued"))
    pairs = (after.groupBy(*PAIR).agg(F.sum("spend").alias("spend"), F.first("spend_per_point").alias("spend_per_point"))
             .select(*PAIR, "spend", _points(F.col("spend")).alias("points")))
    return months, pairs


def current_points(booked: DataFrame) -> DataFrame:
    """The standing ledger: each pair as its latest batch left it."""
    latest = booked.groupBy(*PAIR).agg(F.max_by(F.struct("spend", "points"), "batch").alias("last"))
    return latest.select(*PAIR, "last.spend", "last.points")


def points_report(issued: DataFrame) -> DataFrame:
    """``purchase_month, changed_pairs, points_issued, points_total`` from the months of all batches."""
    months = issued.groupBy("purchase_month").agg(F.sum("changed_pairs").alias("changed_pairs"),
                                                  F.sum("points_issued").alias("points_issued"))
    so_far = Window.orderBy("purchase_month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    return months.withColumn("points_total", F.sum("points_issued").over(so_far))


UPDATE_POINTS_LEDGER_SQL = """
WITH m AS (
  SELECT p.user_id, p.product_id, date_trunc('month', p.purchase_date) AS month,
         SUM(COALESCE(pr.price, 0)) AS spend, ANY_VALUE(COALESCE(r.spend_per_point, 0)) AS rate
  FROM purchases p JOIN products pr ON p.product_id = pr.product_id
  LEFT JOIN point_rules r ON r.product_id = p.product_id GROUP BY ALL),
t AS (SELECT *, SUM(spend) OVER (PARTITION BY user_id, product_id ORDER BY month NULLS FIRST) AS after FROM m),
i AS (SELECT month, CASE WHEN rate = 0 THEN 0 ELSE after // rate - (after - spend) // rate END AS issued FROM t),
s AS (SELECT month, COUNT(*) FILTER (WHERE issued <> 0) AS changed, SUM(issued) AS issued FROM i GROUP BY month)
SELECT CAST(month AS DATE) AS purchase_month, CAST(changed AS BIGINT) AS changed_pairs,
       CAST(issued AS BIGINT) AS points_issued,
       CAST(SUM(issued) OVER (ORDER BY month NULLS FIRST) AS BIGINT) AS points_total
FROM s
"""
