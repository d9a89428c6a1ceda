"""Fast estimates: distinct counts, quantiles and heavy hitters.

Estimates are mergeable sketches that Spark builds per partition and combines
after the shuffle (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for quantiles), so a hot key costs no more than any other and no
group of raw values is ever gathered in one place. Where an exact answer is
cheaper at scale than a sketch of the required precision, the exact answer is
the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import clean_distance, minutes_between

#: Relative standard deviation of the global distinct-customer sketch.
GLOBAL_RSD = 0.01

#: Accuracy of the quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_ordering_customers(order_lines: DataFrame, rsd: float = GLOBAL_RSD) -> DataFrame:
    """Estimated number of distinct ordering customers: ``distinct_customers``."""
    return order_lines.agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"))


def approx_visit_days(purchases: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct purchase days per customer: ``user_id, visit_days``.

    By default the count is exact. A customer has at most one distinct value
    per calendar day, so the (customer, day) pairs that the exact two-phase
    count shuffles are bounded by the calendar, while a sketch precise enough
    for a 5% bound on every customer needs about 13 KB of registers per
    customer, far more than the pairs it would replace. Pass ``rsd`` to use a
    HyperLogLog++ sketch of that relative standard deviation instead.
    """
    days = (F.count_distinct("purchase_date") if rsd is None
            else F.approx_count_distinct("purchase_date", rsd))
    return purchases.groupBy("user_id").agg(days.cast("double").alias("visit_days"))


def approx_pickup_quantiles(order_lines: DataFrame, deliveries: DataFrame,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of each driver's wait to pickup.

    ``driver_id, n, p50, p90``; the wait runs from the order's earliest order
    time to the pickup, in minute boundaries. Returned values are waits that
    occur in the data.
    """
    ordered = (order_lines.where(F.col("ordered_at").isNotNull()).groupBy("order_id")
               .agg(F.min("ordered_at").alias("__ordered")))
    waits = (deliveries.where(F.col("picked_up_at").isNotNull() & F.col("driver_id").isNotNull())
             .join(ordered, "order_id")
             .select("driver_id", minutes_between("__ordered", "picked_up_at").alias("wait")))
    stats = waits.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("wait", [0.5, 0.9], accuracy).alias("q"))
    return stats.select("driver_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_products(purchases: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy hitters: products with at least ``share`` of all purchases.

    ``product_id, times_purchased``. Counts are combined map-side, so each task
    sends at most one row per product it saw; the threshold is the total taken
    from those counts as a scalar subquery, and no row is collected to the
    driver. The counts are exact, well inside the allowed error.
    """
    counts = (purchases.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("times_purchased")))
    total = counts.agg(F.sum("times_purchased")).scalar()
    return counts.where(F.col("times_purchased") >= total * F.lit(share))


def approx_distance_quantiles(deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate deciles of delivery distance in km: ``decile, km`` (nine rows).

    No rows when no distance reads.
    """
    km = clean_distance("distance")
    deciles = [i / 10 for i in range(1, 10)]
    sketch = deliveries.agg(F.percentile_approx(km, deciles, accuracy).alias("q"))
    return sketch.select(F.posexplode("q").alias("pos", "km")).select(
        (F.col("pos") + 1).cast("bigint").alias("decile"), "km")
