"""Daily summaries of purchases that merge, so any range of days is answered without the purchases.

A day's summary holds a HyperLogLog sketch of its buyers and a frequent-items sketch of its
products. Both have a fixed size, whatever the day's sales, and the sketch of several days
is the merger of theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the buyers sketch's registers: a standard error of 1.6 % in 4 KB a day.
BUYERS_LOG = 12
#: Products tracked by a day's sketch; counts are wrong by at most 3.5 / PRODUCTS of the purchases.
PRODUCTS = 1 << 11
SUMMARIES = ("purchase_date date, buyers binary, products struct<sketch: binary, maxItemsTracked: int, "
             "itemDataType: bigint, itemDataTypeDDL: string>")


def daily_summaries(purchases: DataFrame) -> DataFrame:
    """One row per purchase date: ``purchase_date, buyers, products``, the latter two as sketches.

    A customer's repeated purchases are reduced on the map side, since both are partial aggregates.
    """
    return purchases.where("purchase_date is not null").groupBy("purchase_date").agg(
        F.hll_sketch_agg("user_id", F.lit(BUYERS_LOG)).alias("buyers"),
        F.expr(f"approx_top_k_accumulate(product_id, {PRODUCTS})").alias("products"))


def _last_days(summaries: DataFrame, days: int, *columns: str) -> DataFrame:
    """Each summary once for every date whose last ``days`` days hold it, that date as ``until``."""
    dates = summaries.select(F.col("purchase_date").alias("until")).distinct()
    spread = summaries.select(F.explode(F.sequence("purchase_date", F.date_add("purchase_date", days - 1))).alias("until"), *columns)
    return spread.join(dates, "until")


def rolling_buyers(summaries: DataFrame) -> DataFrame:
    """Buyers of the last 1, 7 and 30 days and the best seller of the last 30, for every date.

    A date may have several summaries, such as one for each batch of purchases. Sketches are
    never more than 30 times as many as the days on record.
    """
    buyers = lambda: F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double")
    found = _last_days(summaries, 30, "buyers", "products").groupBy("until").agg(
        buyers().alias("buyers_30_days"),
        F.expr("approx_top_k_estimate(approx_top_k_combine(products), 2)").alias("top"))
    for days in (7, 1):
        part = _last_days(summaries, days, "buyers").groupBy("until").agg(
            buyers().alias(f"buyers_{days}_day" + "s" * (days > 1)))
        found = found.join(part, "until")
    best = F.get(F.filter("top.item", lambda x: x.isNotNull()), F.lit(0))
    return found.select(F.col("until").alias("purchase_date"), "buyers_1_day", "buyers_7_days", "buyers_30_days",
                        best.alias("top_product_30_days"))
