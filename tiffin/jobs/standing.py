"""Jobs that keep a standing table under the session's shared folder.

A later call adds what has arrived since; see :mod:`tiffin.sources.ledger`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans import daily, loyalty, points
from tiffin.sources.ledger import StandingTable, job_folder
from tiffin.sources.tables import load_table


def append_newcomer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newcomers' purchases to the standing purchases table, once; rows per month."""
    names = ["purchases", "newcomer_purchases"]
    table = StandingTable(spark, job_folder(spark, "purchases", data_dir, *names))
    for name in names:
        table.add(data_dir, name)
    return loyalty.purchases_by_month(table.read("rows", loyalty.PURCHASE_COLUMNS))


def points_ledger(spark: SparkSession, data_dir: str) -> StandingTable:
    """Book the purchases that the points ledger of ``data_dir`` doesn't have yet, and return it."""
    names = ["products", "point_rules"]
    table = StandingTable(spark, job_folder(spark, "points", data_dir, "purchases", *names))
    products, rules = (load_table(spark, data_dir, name) for name in names)

    def book(purchases: DataFrame, batch: str) -> None:
        table.put(points.monthly_spend(purchases, products, rules), "spend", batch)
        added = spark.read.schema(points.SPEND).parquet(f"{table.root}/spend/batch={batch}")
        months, pairs = points.booking(added, table.read("spend", points.SPEND).drop("batch", "source"))
        table.put(months, "issued", batch)
        table.put(pairs, "points", batch)

    table.add(data_dir, "purchases", book)
    return table


def update_points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the points ledger up to date with the purchases; points issued per month."""
    return points.points_report(points_ledger(spark, data_dir).read("issued", points.ISSUED))


def rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers of the last day, week and month and the best seller, from stored daily summaries."""
    table = StandingTable(spark, job_folder(spark, "daily_summaries", data_dir, "purchases"))
    table.add(data_dir, "purchases", lambda rows, batch: table.put(daily.daily_summaries(rows), "days", batch))
    return daily.rolling_buyers(table.read("days", daily.SUMMARIES))
