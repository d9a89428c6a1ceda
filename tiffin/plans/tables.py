"""Table-level jobs: typing the order inbox, and auditing keys, widths and references.

The order system declares primary keys and text widths but the data breaks
them, so instead of enforcing them on insert the library reports violations
as ordinary distributed aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import converts, parse_id, parse_order_time
from tiffin.schemas import DECLARED_KEYS, DECLARED_WIDTHS

_ID_FIELDS = ("order_id", "customer_id", "item_id")
_INBOX_FIELDS = ["order_id", "customer_id", "item_id", "exclusions", "extras", "order_date"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --- Inbox typing ------------------------------------------------------------

def type_inbox(inbox: DataFrame) -> DataFrame:
    """Raw inbox columns plus their typed values and a ``__ok`` flag.

    A row converts when every non-NULL field converts: ids are optional spaces,
    an optional minus sign, digits and optional spaces within bigint range;
    ``order_date`` is month-first 'MM-dd-yyyy HH:mm:ss' naming a real date and
    time once trimmed and with runs of spaces made one. NULL never fails.
    """
    typed = {name: parse_id(name) for name in _ID_FIELDS}
    typed["ordered_at"] = parse_order_time("order_date")
    ok = (converts("order_id", typed["order_id"]) & converts("customer_id", typed["customer_id"])
          & converts("item_id", typed["item_id"]) & converts("order_date", typed["ordered_at"]))
    return inbox.select(*_INBOX_FIELDS, *[v.alias(f"__{k}") for k, v in typed.items()],
                        ok.alias("__ok"))


def accepted_rows(typed: DataFrame) -> DataFrame:
    """Rows of :func:`type_inbox` that convert, in the order-lines schema."""
    return typed.where(F.col("__ok")).select(
        F.col("__order_id").alias("order_id"), F.col("__customer_id").alias("customer_id"),
        F.col("__item_id").alias("item_id"), "exclusions", "extras",
        F.col("__ordered_at").alias("ordered_at"))


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Rows of :func:`type_inbox` that do not convert, with their raw text."""
    return typed.where(~F.col("__ok")).select(*_INBOX_FIELDS)


def inbox_accepted(order_inbox: DataFrame) -> DataFrame:
    """Inbox lines typed into the order-lines schema; rows that don't convert
    are left out (see :func:`inbox_rejects`)."""
    return accepted_rows(type_inbox(order_inbox))


def inbox_rejects(order_inbox: DataFrame) -> DataFrame:
    """The raw inbox rows that fail typing: the ingest's quarantine."""
    return rejected_rows(type_inbox(order_inbox))


_ID_OK = ("regexp_full_match({c}, ' *-?[0-9]+ *') AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL")
_TIME_TEXT = "regexp_replace(trim(order_date), ' +', ' ', 'g')"
_TIME_OK = ("regexp_full_match(" + _TIME_TEXT + ", '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} "
            "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND "
            "try_strptime(" + _TIME_TEXT + ", '%m-%d-%Y %H:%M:%S') IS NOT NULL")
_ROW_OK = " AND ".join(
    [f"(order_id IS NULL OR ({_ID_OK.format(c='order_id')}))",
     f"(customer_id IS NULL OR ({_ID_OK.format(c='customer_id')}))",
     f"(item_id IS NULL OR ({_ID_OK.format(c='item_id')}))",
     f"(order_date IS NULL OR ({_TIME_OK.format()}))"])

INBOX_ACCEPTED_SQL = f"""
SELECT TRY_CAST(trim(order_id) AS BIGINT) AS order_id, TRY_CAST(trim(customer_id) AS BIGINT) AS customer_id,
       TRY_CAST(trim(item_id) AS BIGINT) AS item_id, exclusions, extras,
       try_strptime({_TIME_TEXT}, '%m-%d-%Y %H:%M:%S') AS ordered_at
FROM order_inbox WHERE {_ROW_OK}
"""

INBOX_REJECTS_SQL = f"SELECT * FROM order_inbox WHERE NOT ({_ROW_OK})"


# --- Audits --------------------------------------------------------------------

def key_audit(app_users: DataFrame, members: DataFrame, products: DataFrame,
              purchases: DataFrame) -> DataFrame:
    """NULL or repeated values of the declared single-column keys.

    ``table_name, key_value, row_count``; a value held by exactly one row is
    absent, and all NULL keys of a table form one row. Each check is a grouped
    count with map-side combining.
    """
    frames = {"app_users": app_users, "members": members, "products": products,
              "purchases": purchases}
    parts = []
    for table, key in DECLARED_KEYS:
        counts = frames[table].groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.where((F.col("row_count") > 1) | F.col("key_value").isNull())
                     .select(F.lit(table).alias("table_name"), "key_value", "row_count"))
    return _union(parts)


KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING COUNT(*) > 1 OR {k} IS NULL"
    for t, k in DECLARED_KEYS)


def text_width_audit(order_lines: DataFrame, deliveries: DataFrame, menu: DataFrame,
                     ingredients: DataFrame, recipes: DataFrame) -> DataFrame:
    """Longest value and number of too-long values per declared text column.

    ``table_name, column_name, declared_width, max_length, violations``. Each
    table is scanned once, all its checked columns in one aggregation; length
    counts characters, spaces included.
    """
    frames = {"order_lines": order_lines, "deliveries": deliveries, "menu": menu,
              "ingredients": ingredients, "recipes": recipes}
    parts = []
    for table in dict.fromkeys(t for t, _, _ in DECLARED_WIDTHS):
        checks = [(c, w) for t, c, w in DECLARED_WIDTHS if t == table]
        stats = frames[table].agg(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(w).cast("bigint").alias("declared_width"),
                     F.max(F.length(c)).cast("bigint").alias("max_length"),
                     F.count_if(F.length(c) > w).cast("bigint").alias("violations"))
            .alias(f"c{i}") for i, (c, w) in enumerate(checks)])
        parts.append(stats.select(F.inline(F.array(*[f"c{i}" for i in range(len(checks))]))))
    return _union(parts)


TEXT_WIDTH_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({w} AS BIGINT) AS declared_width, "
    f"CAST(MAX(length({c})) AS BIGINT) AS max_length, "
    f"CAST(COUNT(*) FILTER (WHERE length({c}) > {w}) AS BIGINT) AS violations FROM {t}"
    for t, c, w in DECLARED_WIDTHS)


def reference_audit(app_users: DataFrame, members: DataFrame, purchases: DataFrame,
                    products: DataFrame, order_lines: DataFrame, deliveries: DataFrame,
                    menu: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rows whose id points at nothing, and orders that never got a delivery row.

    ``check_name, bad_rows``: seven rows, zero counts included. Each check is a
    left anti join on the id; NULL ids are never bad.
    """
    def dangling(facts, col, dims, dim_col):
        keys = dims.select(F.col(dim_col).alias(col))
        return facts.where(F.col(col).isNotNull()).join(keys, col, "left_anti")

    def counted(name, df):
        return df.agg(F.count(F.lit(1)).alias("bad_rows")).select(
            F.lit(name).alias("check_name"), "bad_rows")

    line_orders = order_lines.select("order_id").distinct()
    checks = [
        ("purchase_unknown_user", dangling(purchases, "user_id", app_users, "user_id")),
        ("purchase_unknown_product", dangling(purchases, "product_id", products, "product_id")),
        ("member_unknown_user", dangling(members, "user_id", app_users, "user_id")),
        ("line_unknown_item", dangling(order_lines, "item_id", menu, "item_id")),
        ("delivery_unknown_order", dangling(deliveries, "order_id", line_orders, "order_id")),
        ("delivery_unknown_driver", dangling(deliveries, "driver_id", drivers, "driver_id")),
        ("order_without_delivery", dangling(line_orders, "order_id", deliveries, "order_id")),
    ]
    return _union([counted(name, df) for name, df in checks])


def _dangling_sql(name, facts, col, dims, dim_col, distinct=False):
    source = f"(SELECT DISTINCT {col} FROM {facts})" if distinct else facts
    return (f"SELECT '{name}' AS check_name, CAST(COUNT(*) AS BIGINT) AS bad_rows FROM {source} f "
            f"WHERE f.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {dims} d WHERE d.{dim_col} = f.{col})")


REFERENCE_AUDIT_SQL = " UNION ALL ".join([
    _dangling_sql("purchase_unknown_user", "purchases", "user_id", "app_users", "user_id"),
    _dangling_sql("purchase_unknown_product", "purchases", "product_id", "products", "product_id"),
    _dangling_sql("member_unknown_user", "members", "user_id", "app_users", "user_id"),
    _dangling_sql("line_unknown_item", "order_lines", "item_id", "menu", "item_id"),
    _dangling_sql("delivery_unknown_order", "deliveries", "order_id", "order_lines", "order_id"),
    _dangling_sql("delivery_unknown_driver", "deliveries", "driver_id", "drivers", "driver_id"),
    _dangling_sql("order_without_delivery", "order_lines", "order_id", "deliveries", "order_id",
                  distinct=True),
])
