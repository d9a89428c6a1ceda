"""Product bundles: groups of products bought together.

Two products are linked when one customer bought both on the same day; a
bundle is a connected group of linked products. Each basket (customer, day)
contributes a star of edges from its smallest product to the others rather
than every pair, so a basket of k products adds k - 1 edges, not k^2 / 2, and
the components are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators import connected_components


def basket_edges(purchases: DataFrame) -> DataFrame:
    """``src, dst`` edges linking each basket's products to its smallest one."""
    rows = (purchases.where(F.col("product_id").isNotNull() & F.col("purchase_date").isNotNull())
            .select("user_id", "purchase_date", "product_id"))
    hub = rows.groupBy("user_id", "purchase_date").agg(F.min("product_id").alias("dst"))
    return (rows.join(hub, ["user_id", "purchase_date"])
            .where(F.col("product_id") != F.col("dst"))
            .select(F.col("product_id").alias("src"), "dst").distinct())


def product_copurchase_components(purchases: DataFrame) -> DataFrame:
    """Each bought product with the smallest product id of its bundle.

    ``product_id, component_id``; a product never bought with another is its
    own bundle.
    """
    products = (purchases.where(F.col("product_id").isNotNull() & F.col("purchase_date").isNotNull())
                .select(F.col("product_id").alias("id")).distinct())
    components = connected_components(basket_edges(purchases), vertices=products)
    return components.select(F.col("id").alias("product_id"), F.col("component").alias("component_id"))
