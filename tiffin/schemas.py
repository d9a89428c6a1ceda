"""Declared schemas of the loyalty and delivery tables.

Tables are read with these schemas rather than inferred ones, so a file with
an unexpected type fails at the scan instead of silently changing a result.
Ids are 64-bit; times are zone-less timestamps in whole seconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Loyalty tables.
APP_USERS = _schema(("user_id", _L), ("signup_date", _D))
MEMBERS = _schema(("user_id", _L), ("member_since", _D))
PURCHASES = _schema(("user_id", _L), ("purchase_date", _D), ("product_id", _L))
PRODUCTS = _schema(("product_id", _L), ("product_name", _S), ("price", _L))
POINT_RULES = _schema(("product_id", _L), ("spend_per_point", _L))

#: Users of a trial period, none of them among the app users, and what they bought in it.
NEWCOMERS = _schema(("user_id", _L), ("signup_date", _D), ("joined", T.BooleanType()))
NEWCOMER_PURCHASES = PURCHASES

# Delivery tables.
ORDER_LINES = _schema(("order_id", _L), ("customer_id", _L), ("item_id", _L),
                      ("exclusions", _S), ("extras", _S), ("ordered_at", _TS))
DELIVERIES = _schema(("order_id", _L), ("driver_id", _L), ("picked_up_at", _TS),
                     ("distance", _S), ("duration", _S), ("cancellation", _S))
ORDER_INBOX = _schema(("order_id", _S), ("customer_id", _S), ("item_id", _S),
                      ("exclusions", _S), ("extras", _S), ("order_date", _S))
#: Order lines as they reach the head office, and how their orders ended.
ORDER_FEED = _schema(*[(f.name, f.dataType) for f in ORDER_LINES.fields], ("arrived_at", _TS))
DISPATCHES = _schema(("order_id", _L), ("driver_id", _L), ("cancelled", T.BooleanType()))
MENU = _schema(("item_id", _L), ("item_name", _S))
DRIVERS = _schema(("driver_id", _L), ("registered_on", _D))
INGREDIENTS = _schema(("ingredient_id", _L), ("ingredient_name", _S))
RECIPES = _schema(("item_id", _L), ("ingredient_ids", _S))

LOYALTY_TABLES = {
    "app_users": APP_USERS,
    "members": MEMBERS,
    "purchases": PURCHASES,
    "products": PRODUCTS,
    "point_rules": POINT_RULES,
}

DELIVERY_TABLES = {
    "order_lines": ORDER_LINES,
    "deliveries": DELIVERIES,
    "menu": MENU,
    "drivers": DRIVERS,
    "ingredients": INGREDIENTS,
    "recipes": RECIPES,
}

TABLES = {**LOYALTY_TABLES, **DELIVERY_TABLES, "order_inbox": ORDER_INBOX, "newcomers": NEWCOMERS,
          "newcomer_purchases": NEWCOMER_PURCHASES, "order_feed": ORDER_FEED, "dispatches": DISPATCHES}

#: Declared primary keys of the loyalty tables. ``purchases.user_id`` is declared
#: a key as well, although a customer buys many times; the key audit reports it.
DECLARED_KEYS = [
    ("app_users", "user_id"),
    ("members", "user_id"),
    ("products", "product_id"),
    ("purchases", "user_id"),
]

#: Declared text widths (VARCHAR lengths) of the delivery tables.
DECLARED_WIDTHS = [
    ("order_lines", "exclusions", 4),
    ("order_lines", "extras", 4),
    ("deliveries", "distance", 7),
    ("deliveries", "duration", 10),
    ("deliveries", "cancellation", 23),
    ("menu", "item_name", 30),
    ("ingredients", "ingredient_name", 60),
    ("recipes", "ingredient_ids", 60),
]
