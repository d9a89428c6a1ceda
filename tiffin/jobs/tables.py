"""Table jobs over a folder of tables: audits, inbox typing, rebuilds, clean writes.

Jobs that write publish their output under the session's warehouse folder
(``spark.sql.warehouse.dir``) and return the written rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs import on_tables
from tiffin.plans import delivery, tables
from tiffin.schemas import DELIVERY_TABLES, LOYALTY_TABLES
from tiffin.sources.tables import ensure_namespace, load_table, rebuild_tables, replace_table

key_audit = on_tables(tables.key_audit)
text_width_audit = on_tables(tables.text_width_audit)
reference_audit = on_tables(tables.reference_audit)
inbox_rejects = on_tables(tables.inbox_rejects)

#: Catalog namespaces the rebuild and clean jobs publish into.
LOYALTY_NAMESPACE = "tiffin_loyalty"
DELIVERY_NAMESPACE = "tiffin_delivery"


def _tables_root(spark: SparkSession) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tiffin"


def rebuild_loyalty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the five loyalty tables in their namespace; report row counts."""
    frames = {name: load_table(spark, data_dir, name) for name in LOYALTY_TABLES}
    return rebuild_tables(frames, LOYALTY_NAMESPACE, _tables_root(spark))


def rebuild_delivery_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the six delivery tables in their namespace; report row counts."""
    frames = {name: load_table(spark, data_dir, name) for name in DELIVERY_TABLES}
    return rebuild_tables(frames, DELIVERY_NAMESPACE, _tables_root(spark))


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    ensure_namespace(spark, DELIVERY_NAMESPACE, f"{_tables_root(spark)}/{DELIVERY_NAMESPACE}.db")
    table = f"{DELIVERY_NAMESPACE}.{name}"
    replace_table(df, table, _tables_root(spark))
    return spark.table(table)


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned deliveries table (replacing any earlier version) and read it back."""
    cleaned = delivery.clean_deliveries(load_table(spark, data_dir, "deliveries"))
    return _publish(spark, cleaned, "clean_deliveries")


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned order lines table (replacing any earlier version) and read it back."""
    cleaned = delivery.clean_order_lines(load_table(spark, data_dir, "order_lines"))
    return _publish(spark, cleaned, "clean_order_lines")


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order table (replacing any earlier version) and read it back."""
    summary = delivery.order_summary(load_table(spark, data_dir, "order_lines"),
                                     load_table(spark, data_dir, "deliveries"))
    return _publish(spark, summary, "order_summary")


REBUILD_LOYALTY_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}"
    for name in LOYALTY_TABLES)

REBUILD_DELIVERY_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}"
    for name in DELIVERY_TABLES)
