"""Small loyalty and delivery tables, invented for the tests.

Three customers buy soup, bread and cake, and four order wraps that three drivers deliver.
They are small enough to work every answer out by hand.
"""

from __future__ import annotations

import datetime as dt

from tiffin import schemas

D = dt.date
T = dt.datetime

PRODUCTS = [(1, "lentil soup", 400), (2, "rye bread", 250), (3, "plum cake", 900)]
POINT_RULES = [(1, 5), (2, 2), (3, 10)]
MEMBERS = [(7, D(2020, 3, 1)), (8, D(2021, 6, 15))]
APP_USERS = [(7, D(2019, 1, 5)), (8, D(2019, 2, 6)), (9, D(2019, 3, 7))]
PURCHASES = [
    (7, D(2019, 5, 2), 2), (7, D(2019, 8, 11), 2), (7, D(2020, 2, 28), 1), (7, D(2020, 4, 4), 3),
    (7, D(2021, 9, 9), 2), (7, D(2021, 10, 1), 2),
    (8, D(2019, 7, 7), 3), (8, D(2021, 6, 1), 1), (8, D(2021, 7, 20), 1), (8, D(2021, 12, 24), 2),
    (9, D(2020, 10, 10), 2), (9, D(2020, 10, 11), 3), (9, D(2020, 12, 1), 3),
]

MENU = [(1, "Falafel Wrap"), (2, "Beet Wrap"), (3, "Egg Wrap")]
ORDER_LINES = [
    (21, 501, 1, "", "", T(2022, 5, 2, 12, 10, 30)),
    (21, 501, 2, "3", "", T(2022, 5, 2, 12, 10, 30)),
    (22, 502, 1, None, "NaN", T(2022, 5, 2, 12, 59, 59)),
    (23, 501, 3, "3", "1, 2", T(2022, 5, 4, 19, 20, 0)),
    (23, 501, 3, "3", "1, 2", T(2022, 5, 4, 19, 20, 0)),
    (23, 501, 1, "0", "", T(2022, 5, 4, 19, 20, 0)),
    (24, 503, 2, None, None, T(2022, 5, 7, 23, 58, 10)),
    (25, 502, 2, "", "5", T(2022, 5, 8, 10, 0, 0)),
    (26, 504, 1, None, None, T(2022, 5, 8, 12, 30, 0)),
]
DELIVERIES = [
    (21, 1, T(2022, 5, 2, 12, 25, 10), "5km", "12 minutes", ""),
    (22, 2, T(2022, 5, 2, 13, 4, 0), "7.255 km", "20 mins", None),
    (23, 1, T(2022, 5, 4, 19, 45, 59), "12KM", "30", "NaN"),
    (24, 2, T(2022, 5, 8, 0, 10, 0), " 3.5km ", "9minutes", None),
    (25, 3, None, None, None, "Customer Cancellation"),
    (26, 2, T(2022, 5, 8, 12, 41, 0), "4", "8 mins", None),
]
DRIVERS = [(1, D(2022, 1, 10)), (2, D(2022, 2, 20)), (3, D(2022, 4, 30))]
INGREDIENTS = [(1, "Tahini"), (2, "Mint"), (3, "Pickles"), (4, "Beetroot"), (5, "Fried egg")]
RECIPES = [(1, "1,2,3"), (2, "3, 4"), (3, "5")]

ROWS = {
    "products": PRODUCTS, "point_rules": POINT_RULES, "members": MEMBERS, "app_users": APP_USERS,
    "purchases": PURCHASES, "menu": MENU, "order_lines": ORDER_LINES, "deliveries": DELIVERIES,
    "drivers": DRIVERS, "ingredients": INGREDIENTS, "recipes": RECIPES,
}


def frame(spark, name, rows=None):
    """A DataFrame of ``rows`` (default: the seed rows) with the table's schema."""
    return spark.createDataFrame(ROWS[name] if rows is None else rows, schemas.TABLES[name])


def tables(spark, **overrides):
    """Every seed table, with some replaced by ``overrides`` (lists of rows)."""
    return {name: frame(spark, name, overrides.get(name)) for name in ROWS}
