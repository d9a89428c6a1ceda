"""Menu items that are often ordered together, in sets of any size."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import shared_dir


def roll_combinations(order_lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """``item_ids, orders, order_share, lift`` of every set of items in at least ``min_share`` of the orders.

    An order stands for its distinct items, on the menu or not; orders without an item are left
    out. ``lift`` compares a set's share with that expected if its items were ordered independently.

    The sets are grown from each item's orders by parallel FP-growth, so the work for a very
    common item is spread over the items that it is ordered with. Items too rare for any set,
    and orders that are left with a single one, are taken out before: they can't change a result.
    """
    shared_dir(order_lines.sparkSession)
    pairs = order_lines.where("item_id is not null").select("order_id", "item_id").distinct()
    total = pairs.agg(F.count_distinct("order_id")).first()[0]
    if not total:
        return order_lines.sparkSession.createDataFrame([], "item_ids string, orders bigint, order_share double, lift double")
    enough = lambda orders: orders / F.lit(float(total)) >= min_share
    # At most 1 / min_share times the items of a mean order are common.
    single = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("orders")).where(enough(F.col("orders")))
    baskets = (pairs.join(single.select("item_id"), "item_id").groupBy("order_id")
               .agg(F.collect_list("item_id").alias("items")).where(F.size("items") > 1).select("items").checkpoint())
    # The support is relative to the orders that are left; just below the bound here, exact further down.
    support = min_share * total / max(1, baskets.count()) * (1 - 1e-9)
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, support)).fit(baskets)
    sets = model.freqItemsets.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias("orders"))
    share = F.col("orders") / F.lit(float(total))
    shares = sets.where(enough(F.col("orders"))).select("items", "orders", F.explode("items").alias("item_id")).join(
        single.withColumnRenamed("orders", "single"), "item_id").groupBy("items", "orders").agg(
        F.sort_array(F.collect_list("single")).alias("singles"))  # in one order, so that the product repeats
    expected = F.aggregate("singles", F.lit(1.0), lambda product, orders: product * (orders / F.lit(float(total))))
    return shares.select(F.array_join(F.transform("items", lambda x: x.cast("string")), ",").alias("item_ids"), "orders",
                         share.alias("order_share"), (share / expected).alias("lift"))
