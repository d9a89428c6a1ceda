"""tiffin: order, loyalty and delivery analytics on Spark DataFrames.

The package answers business questions about food orders: what customers spend,
what they buy first and most, how they behave before and after joining a paid
membership, the reward points they earn, how orders are customised, when demand
peaks, and how drivers perform. It also loads, types, audits and rebuilds the
underlying tables, and keeps running totals over streams of new rows.

Layout
------
``sources``    reading, typing, writing and auditing tables
``functions``  column expressions that clean messy operational text
``operators``  reusable relational building blocks (as-of joins, ranks, graphs)
``plans``      the analyses, each a function of DataFrames returning a DataFrame
``streaming``  Structured Streaming versions of the intake and running totals
``jobs``       one callable per analysis taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
