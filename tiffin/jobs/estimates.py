"""Estimate and bundle jobs over a folder of tables."""

from tiffin.jobs import on_tables
from tiffin.plans import approx, bundles

approx_ordering_customers = on_tables(approx.approx_ordering_customers)
approx_visit_days = on_tables(approx.approx_visit_days)
approx_pickup_quantiles = on_tables(approx.approx_pickup_quantiles)
approx_top_products = on_tables(approx.approx_top_products)
approx_distance_quantiles = on_tables(approx.approx_distance_quantiles)
product_copurchase_components = on_tables(bundles.product_copurchase_components)
