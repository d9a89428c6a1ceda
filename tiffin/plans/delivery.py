"""Delivery analyses: volume, customisation, demand by time, driver performance.

Inputs are the delivery tables as DataFrames:

``order_lines(order_id, customer_id, item_id, exclusions, extras, ordered_at)``
    one row per roll ordered; an order has one or more lines
``deliveries(order_id, driver_id, picked_up_at, distance, duration, cancellation)``
    one row per order handed to a driver (an order may have none or several)
``menu(item_id, item_name)``, ``drivers(driver_id, registered_on)``,
``ingredients(ingredient_id, ingredient_name)``, ``recipes(item_id, ingredient_ids)``

Lines are a bag: identical lines are separate rolls. Distances, durations and
statuses are free text and are read with :mod:`tiffin.functions`.

Joining lines to deliveries repeats each delivery once per line. Where an
answer needs only per-order figures, both sides are reduced to one row per
order first and then joined, so the join never multiplies rows; both sides
are hashed on ``order_id`` and the following per-order aggregation reuses that
partitioning. Per-customer and per-driver totals are plain aggregations with
map-side combining, which a customer holding a tenth of all lines does not
slow down.

Each analysis has a DuckDB statement of the same result beside it (``*_SQL``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import (
    BLANK_EXCLUSIONS,
    BLANK_EXTRAS,
    cancelled_listed,
    cancelled_substring,
    clean_blanks,
    clean_distance,
    exact_distance,
    clean_duration,
    delivered_flag,
    folded,
    hour_bucket,
    is_blank,
    minute_index,
    minutes_between,
    split_ids,
    weekday_name,
)
from tiffin.operators import ratio_truncated, stacked, top_k


def _one():
    return F.lit(1)


# SQL fragments for the DuckDB statements, mirroring tiffin.functions.
_LISTED_OK = ("NOT coalesce(lower(rtrim({c})) IN ('cancellation', 'customer cancellation'), false)")
_DELIVERED_IDS = ("SELECT order_id FROM deliveries WHERE "
                  + _LISTED_OK.format(c="cancellation"))
_KM = ("CASE WHEN regexp_full_match(trim(replace(lower({c}), 'km', '')), '[0-9]+(\\.[0-9]+)?') "
       "THEN TRY_CAST(trim(replace(lower({c}), 'km', '')) AS DECIMAL(9,2)) END")
_EXACT_KM = _KM.replace("DECIMAL(9,2)", "DECIMAL(38,18)")
_MIN_TEXT = "trim(CASE WHEN lower({c}) LIKE '%min%' THEN split_part(lower({c}), 'm', 1) ELSE {c} END)"
_MINUTES = ("CASE WHEN regexp_full_match(" + _MIN_TEXT + ", '[+-]?[0-9]+') "
            "THEN TRY_CAST(" + _MIN_TEXT + " AS BIGINT) END")
_WAIT = "date_diff('minute', date_trunc('minute', {a}), date_trunc('minute', {b}))"
_BLANK_EXCL = "({c} IS NULL OR lower(rtrim({c})) IN ('', '0'))"
_BLANK_EXTRA = "({c} IS NULL OR lower(rtrim({c})) IN ('', '0', 'nan', 'null'))"
_SUBSTRING_OK = "({c} IS NULL OR lower({c}) NOT LIKE '%cancel%')"


def delivered_order_ids(deliveries: DataFrame, rule: str = "listed") -> DataFrame:
    """``order_id`` of every deliveries row that counts as delivered under ``rule``
    (repeats possible; use it on the right of a semi join)."""
    return deliveries.where(delivered_flag(rule)).select("order_id")


def delivered_lines(order_lines: DataFrame, deliveries: DataFrame, rule: str = "listed") -> DataFrame:
    """Lines of orders with at least one delivered deliveries row, each line once."""
    return order_lines.join(delivered_order_ids(deliveries, rule), "order_id", "left_semi")


def with_delivered(order_lines: DataFrame, deliveries: DataFrame, rule: str = "listed") -> DataFrame:
    """Every line with a boolean ``delivered``: its order has a delivered row."""
    ids = delivered_order_ids(deliveries, rule).distinct().withColumn("delivered", F.lit(True))
    return (order_lines.join(ids, "order_id", "left")
            .withColumn("delivered", F.coalesce("delivered", F.lit(False))))


def changed_flag(exclusions="exclusions", extras="extras") -> F.Column:
    """True when either modifier holds something other than a blank spelling."""
    return ~(is_blank(exclusions, BLANK_EXCLUSIONS) & is_blank(extras, BLANK_EXTRAS))


# --- Counts -----------------------------------------------------------------

def items_ordered(order_lines: DataFrame) -> DataFrame:
    """Rolls ordered (lines with an item), cancelled orders included: ``item_count``."""
    return order_lines.agg(F.count("item_id").alias("item_count"))


ITEMS_ORDERED_SQL = "SELECT CAST(COUNT(item_id) AS BIGINT) AS item_count FROM order_lines"


def ordering_customers(order_lines: DataFrame, col: str = "customer_id") -> DataFrame:
    """Distinct non-NULL ``col`` values (customers by default): ``distinct_count``."""
    return order_lines.agg(F.count_distinct(col).cast("bigint").alias("distinct_count"))


ORDERING_CUSTOMERS_SQL = ("SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_count "
                          "FROM order_lines")


def distinct_orders(order_lines: DataFrame) -> DataFrame:
    """Distinct orders placed: ``distinct_count``."""
    return ordering_customers(order_lines, col="order_id")


DISTINCT_ORDERS_SQL = ("SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_count "
                       "FROM order_lines")


def driver_deliveries(deliveries: DataFrame, rule: str = "not_in") -> DataFrame:
    """Successful deliveries per driver: ``driver_id, order_count``.

    The default rule counts rows whose status is present and not a listed
    cancellation, so NULL statuses drop out and the count is low on purpose;
    ``rule='listed'`` counts them as delivered.
    """
    return (deliveries.where(delivered_flag(rule)).groupBy("driver_id")
            .agg(F.count(_one()).alias("order_count")))


DRIVER_DELIVERIES_SQL = f"""
SELECT driver_id, CAST(COUNT(*) AS BIGINT) AS order_count FROM deliveries
WHERE cancellation IS NOT NULL AND {_LISTED_OK.format(c='cancellation')}
GROUP BY driver_id
"""


def driver_completed_orders(deliveries: DataFrame) -> DataFrame:
    """Successful deliveries per driver, a missing status counting as delivered."""
    return driver_deliveries(deliveries, rule="listed")


DRIVER_COMPLETED_ORDERS_SQL = f"""
SELECT driver_id, CAST(COUNT(*) AS BIGINT) AS order_count FROM deliveries
WHERE {_LISTED_OK.format(c='cancellation')}
GROUP BY driver_id
"""


def delivered_by_item(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rolls of each item in delivered orders: ``item_id, item_count``."""
    return (delivered_lines(order_lines, deliveries).groupBy("item_id")
            .agg(F.count("item_id").alias("item_count")))


DELIVERED_BY_ITEM_SQL = f"""
SELECT item_id, CAST(COUNT(item_id) AS BIGINT) AS item_count FROM order_lines
WHERE order_id IN ({_DELIVERED_IDS})
GROUP BY item_id
"""


def customer_item_mix(order_lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Rolls per customer and menu item with the item's name, cancelled included.

    ``customer_id, item_id, item_count, item_name``. Lines are counted first;
    the fixed-size menu is then broadcast to the counts.
    """
    counts = order_lines.groupBy("customer_id", "item_id").agg(F.count(_one()).alias("item_count"))
    return (counts.join(F.broadcast(menu.select("item_id", "item_name")), "item_id")
            .select("customer_id", "item_id", "item_count", "item_name"))


CUSTOMER_ITEM_MIX_SQL = """
SELECT l.customer_id, l.item_id, CAST(COUNT(*) AS BIGINT) AS item_count, m.item_name
FROM order_lines l JOIN menu m ON l.item_id = m.item_id
GROUP BY l.customer_id, l.item_id, m.item_name
"""


def largest_delivered_order(order_lines: DataFrame, deliveries: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` delivered orders with most rolls, smaller id first among equals.

    ``order_id, item_count``, where item_count counts (delivered row, line)
    pairs: an order delivered twice counts its lines twice. Computed as lines
    per order times delivered rows per order, then a distributed top-k.
    """
    rows = delivered_order_ids(deliveries).withColumn("__row", _one())
    lines = order_lines.select("order_id", _one().alias("__line"))
    sized = stacked("order_id", lines, rows).groupBy("order_id").agg(
        (F.count("__row") * F.count("__line")).alias("item_count"))
    return top_k(sized.where(F.col("item_count") > 0), [F.desc("item_count"), F.asc("order_id")], k)


LARGEST_DELIVERED_ORDER_SQL = f"""
SELECT l.order_id, CAST(COUNT(*) AS BIGINT) AS item_count
FROM order_lines l JOIN deliveries d ON l.order_id = d.order_id
WHERE {_LISTED_OK.format(c='d.cancellation')}
GROUP BY l.order_id ORDER BY item_count DESC, l.order_id LIMIT 1
"""


def customisation_by_customer(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered rolls per customer with and without a change.

    ``customer_id, change_label, item_count``; the label is 'no change' when
    both modifiers are blank, else 'change'.
    """
    label = F.when(changed_flag(), F.lit("change")).otherwise(F.lit("no change"))
    return (delivered_lines(order_lines, deliveries)
            .groupBy("customer_id", label.alias("change_label"))
            .agg(F.count(_one()).alias("item_count")))


CUSTOMISATION_BY_CUSTOMER_SQL = f"""
SELECT customer_id,
       CASE WHEN {_BLANK_EXCL.format(c='exclusions')} AND {_BLANK_EXTRA.format(c='extras')}
            THEN 'no change' ELSE 'change' END AS change_label,
       CAST(COUNT(*) AS BIGINT) AS item_count
FROM order_lines WHERE order_id IN ({_DELIVERED_IDS})
GROUP BY 1, 2
"""


def fully_customised_items(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered rolls with both exclusions and extras ('both_inc') against the
    rest ('either_one_ornot'): ``change_label, item_count``."""
    both = ~is_blank("exclusions", BLANK_EXCLUSIONS) & ~is_blank("extras", BLANK_EXTRAS)
    label = F.when(both, F.lit("both_inc")).otherwise(F.lit("either_one_ornot"))
    return (delivered_lines(order_lines, deliveries).groupBy(label.alias("change_label"))
            .agg(F.count(_one()).alias("item_count")))


FULLY_CUSTOMISED_ITEMS_SQL = f"""
SELECT CASE WHEN NOT {_BLANK_EXCL.format(c='exclusions')} AND NOT {_BLANK_EXTRA.format(c='extras')}
            THEN 'both_inc' ELSE 'either_one_ornot' END AS change_label,
       CAST(COUNT(*) AS BIGINT) AS item_count
FROM order_lines WHERE order_id IN ({_DELIVERED_IDS})
GROUP BY 1
"""


# --- Demand over time -------------------------------------------------------

def items_by_hour(order_lines: DataFrame) -> DataFrame:
    """Rolls ordered per hour of day across all dates: ``hour_bucket, item_count``."""
    return (order_lines.groupBy(hour_bucket("ordered_at").alias("hour_bucket"))
            .agg(F.count(_one()).alias("item_count")))


ITEMS_BY_HOUR_SQL = """
SELECT COALESCE(CAST(hour(ordered_at) AS VARCHAR) || '-' || CAST(hour(ordered_at) + 1 AS VARCHAR), '-')
         AS hour_bucket,
       CAST(COUNT(*) AS BIGINT) AS item_count
FROM order_lines GROUP BY 1
"""


def orders_by_weekday(order_lines: DataFrame) -> DataFrame:
    """Distinct orders per day of the week: ``weekday, order_count``."""
    return (order_lines.groupBy(weekday_name("ordered_at").alias("weekday"))
            .agg(F.count_distinct("order_id").cast("bigint").alias("order_count")))


ORDERS_BY_WEEKDAY_SQL = """
SELECT dayname(ordered_at) AS weekday, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM order_lines GROUP BY 1
"""


def weekday_hour_units(order_lines: DataFrame) -> DataFrame:
    """Rolls per weekday and hour, the staffing grid: ``weekday, hour, units``."""
    ts = F.col("ordered_at")
    return (order_lines.where(ts.isNotNull())
            .groupBy(weekday_name(ts).alias("weekday"), F.hour(ts).cast("bigint").alias("hour"))
            .agg(F.count(_one()).alias("units")))


WEEKDAY_HOUR_UNITS_SQL = """
SELECT dayname(ordered_at) AS weekday, CAST(hour(ordered_at) AS BIGINT) AS hour,
       CAST(COUNT(*) AS BIGINT) AS units
FROM order_lines WHERE ordered_at IS NOT NULL GROUP BY 1, 2
"""


def monthly_order_volume(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders, rolls, ordering customers and delivered orders per calendar month.

    ``month, orders, units, customers, delivered_orders``. Lines are reduced to
    one row per (month, order) before the delivered flag is joined on, and
    customers are counted from their own (month, customer) reduction, so no
    step expands rows for several distinct counts.
    """
    lines = (order_lines.where(F.col("ordered_at").isNotNull())
             .withColumn("month", F.trunc(F.to_date("ordered_at"), "month")))
    per_order = lines.groupBy("month", "order_id").agg(F.count(_one()).alias("__units"))
    ids = delivered_order_ids(deliveries).distinct().withColumn("__delivered", F.lit(True))
    monthly = (per_order.join(ids, "order_id", "left").groupBy("month")
               .agg(F.count(_one()).alias("orders"), F.sum("__units").alias("units"),
                    F.count_if(F.col("__delivered").isNotNull()).cast("bigint")
                    .alias("delivered_orders")))
    customers = (lines.where(F.col("customer_id").isNotNull()).select("month", "customer_id").distinct()
                 .groupBy("month").agg(F.count(_one()).alias("customers")))
    return (monthly.join(customers, "month", "left")
            .select("month", "orders", "units",
                    F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
                    "delivered_orders"))


MONTHLY_ORDER_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(*) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT order_id) FILTER (WHERE order_id IN ({_DELIVERED_IDS})) AS BIGINT)
         AS delivered_orders
FROM order_lines WHERE ordered_at IS NOT NULL GROUP BY 1
"""


# --- Waits from order to pickup ---------------------------------------------

def driver_pickup_time(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean whole minutes from order to pickup per driver: ``driver_id, avg_minutes``.

    Every line is paired with every picked-up deliveries row of its order; each
    order keeps one pair, the one with the smallest wait (a NULL wait, from a
    NULL order time, counting smallest), then the smallest driver id (NULL
    first). The mean is the sum of waits divided by the kept pairs, truncated.

    The kept pair follows from per-order figures alone: with any NULL order
    time the wait is NULL and the driver is the order's smallest; otherwise
    the wait is the earliest pickup minute minus the latest order minute, and
    the driver is the smallest among rows picked up in that earliest minute.
    """
    lines = order_lines.groupBy("order_id").agg(
        F.max(F.col("ordered_at").isNull()).alias("__null_time"),
        F.max(minute_index("ordered_at")).alias("__last_order"))
    driver_key = F.struct(F.col("driver_id").isNotNull().alias("p"), F.col("driver_id").alias("d"))
    picks = (deliveries.where(F.col("picked_up_at").isNotNull()).groupBy("order_id")
             .agg(F.min(F.struct(minute_index("picked_up_at").alias("m"),
                                 driver_key.alias("k"))).alias("__first"),
                  F.min(driver_key).alias("__any")))
    kept = lines.join(picks, "order_id").select(
        F.when(F.col("__null_time"), F.col("__any.d")).otherwise(F.col("__first.k.d")).alias("driver_id"),
        F.when(F.col("__null_time"), F.lit(None).cast("bigint"))
        .otherwise(F.col("__first.m") - F.col("__last_order")).alias("wait"))
    return kept.groupBy("driver_id").agg(
        ratio_truncated(F.sum("wait"), F.count(_one())).alias("avg_minutes"))


DRIVER_PICKUP_TIME_SQL = f"""
WITH pairs AS (
  SELECT l.order_id, d.driver_id, {_WAIT.format(a='l.ordered_at', b='d.picked_up_at')} AS wait
  FROM order_lines l JOIN deliveries d ON l.order_id = d.order_id
  WHERE d.picked_up_at IS NOT NULL),
kept AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
                   ORDER BY wait ASC NULLS FIRST, driver_id ASC NULLS FIRST) AS rn FROM pairs)
  WHERE rn = 1)
SELECT driver_id, CAST(CAST(SUM(wait) AS BIGINT) // COUNT(*) AS BIGINT) AS avg_minutes
FROM kept GROUP BY driver_id
"""


def preparation_time_by_order(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each picked-up order's rolls beside its truncated mean wait.

    ``order_id, item_count, prep_minutes``. Over all (line, picked-up row)
    pairs of the order: item_count counts pairs with an item, prep_minutes is
    the sum of their waits over item_count. Both follow exactly from per-order
    counts and minute sums, so no pairs are materialised.
    """
    lines = order_lines.select("order_id", "item_id", minute_index("ordered_at").alias("__ordered"), _one().alias("__line"))
    picks = (deliveries.where(F.col("picked_up_at").isNotNull())
             .select("order_id", minute_index("picked_up_at").alias("__picked")))
    joined = stacked("order_id", lines, picks).groupBy("order_id").agg(
        F.count("__line").alias("__lines"), F.count("item_id").alias("__items"),
        F.count("__ordered").alias("__timed"), F.sum("__ordered").alias("__order_minutes"),
        F.count("__picked").alias("__picks"), F.sum("__picked").alias("__pick_minutes")
    ).where((F.col("__lines") > 0) & (F.col("__picks") > 0))
    item_count = F.col("__items") * F.col("__picks")
    waits = F.col("__timed") * F.col("__pick_minutes") - F.col("__picks") * F.col("__order_minutes")
    prep = F.when(F.col("__timed") > 0, ratio_truncated(waits, item_count))
    return joined.select("order_id", item_count.alias("item_count"), prep.alias("prep_minutes"))


PREPARATION_TIME_BY_ORDER_SQL = f"""
SELECT l.order_id, CAST(COUNT(l.item_id) AS BIGINT) AS item_count,
       CAST(CASE WHEN COUNT(l.item_id) = 0 THEN NULL
                 ELSE CAST(SUM({_WAIT.format(a='l.ordered_at', b='d.picked_up_at')}) AS BIGINT)
                      // COUNT(l.item_id) END AS BIGINT) AS prep_minutes
FROM order_lines l JOIN deliveries d ON l.order_id = d.order_id
WHERE d.picked_up_at IS NOT NULL
GROUP BY l.order_id
"""


def _order_waits(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per order with a timed line and a pickup: ``order_id, order_size, wait``
    from the earliest order time to the earliest pickup, in minute boundaries."""
    both = stacked("order_id", order_lines.select("order_id", "item_id", "ordered_at"),
                   deliveries.select("order_id", "picked_up_at"))
    orders = both.groupBy("order_id").agg(F.count("item_id").alias("order_size"), F.min("ordered_at").alias("__ordered"),
                                          F.min("picked_up_at").alias("__picked"))
    return (orders.where(F.col("__ordered").isNotNull() & F.col("__picked").isNotNull())
            .select("order_id", "order_size",
                    minutes_between("__ordered", "__picked").alias("wait")))


_ORDER_WAITS_SQL = f"""
WITH l AS (SELECT order_id, COUNT(item_id) AS order_size, MIN(ordered_at) AS ordered
           FROM order_lines GROUP BY order_id),
     p AS (SELECT order_id, MIN(picked_up_at) AS picked FROM deliveries
           WHERE picked_up_at IS NOT NULL GROUP BY order_id),
     w AS (SELECT l.order_id, l.order_size, {_WAIT.format(a='l.ordered', b='p.picked')} AS wait
           FROM l JOIN p ON l.order_id = p.order_id WHERE l.ordered IS NOT NULL)
"""


def prep_time_by_order_size(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Do bigger orders take longer? Wait statistics per order size.

    ``order_size, orders, mean_wait_minutes, min_wait_minutes, max_wait_minutes``.
    """
    return _order_waits(order_lines, deliveries).groupBy("order_size").agg(
        F.count(_one()).alias("orders"), F.avg("wait").alias("mean_wait_minutes"),
        F.min("wait").alias("min_wait_minutes"), F.max("wait").alias("max_wait_minutes"))


PREP_TIME_BY_ORDER_SIZE_SQL = _ORDER_WAITS_SQL + """
SELECT CAST(order_size AS BIGINT) AS order_size, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(AVG(wait) AS DOUBLE) AS mean_wait_minutes,
       CAST(MIN(wait) AS BIGINT) AS min_wait_minutes, CAST(MAX(wait) AS BIGINT) AS max_wait_minutes
FROM w GROUP BY order_size
"""


def prep_time_correlation(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pearson correlation of rolls per order with its wait: ``orders, correlation``.

    NULL with fewer than two orders or when either side has no variance.
    """
    waits = _order_waits(order_lines, deliveries)
    n = F.count(_one())
    defined = ((n >= 2) & (F.var_pop("order_size") > 0) & (F.var_pop("wait") > 0))
    return waits.agg(n.alias("orders"),
                     F.when(defined, F.corr("order_size", "wait")).alias("correlation"))


PREP_TIME_CORRELATION_SQL = _ORDER_WAITS_SQL + """
SELECT CAST(COUNT(*) AS BIGINT) AS orders,
       CASE WHEN COUNT(*) >= 2 AND var_pop(order_size) > 0 AND var_pop(wait) > 0
            THEN CAST(corr(order_size, wait) AS DOUBLE) END AS correlation
FROM w
"""


def customer_distance(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean delivery distance per customer, each picked-up order once.

    ``customer_id, avg_distance_km``. Lines are paired with the order's
    picked-up rows; each order keeps the pair with the smallest wait, then
    driver id, distance and item id (NULLs first each time, customer id last).
    The mean divides the summed km by the kept pairs that have an item.
    """
    picks = deliveries.where(F.col("picked_up_at").isNotNull()).select(
        "order_id", "driver_id", "picked_up_at", exact_distance("distance").alias("km"))
    pairs = order_lines.select("order_id", "customer_id", "item_id", "ordered_at").join(picks, "order_id")

    def key(name, col):
        return [col.isNotNull().alias(f"{name}_p"), col.alias(name)]

    pick = F.struct(*key("wait", minutes_between("ordered_at", "picked_up_at")),
                    *key("driver", F.col("driver_id")), *key("km", F.col("km")),
                    *key("item", F.col("item_id")), *key("customer", F.col("customer_id")))
    kept = pairs.groupBy("order_id").agg(F.min(pick).alias("k"))
    per_customer = kept.groupBy(F.col("k.customer").alias("customer_id")).agg(
        F.sum("k.km").alias("__km"), F.count("k.item").alias("__n"))
    mean = F.when(F.col("__n") > 0, F.col("__km").cast("double") / F.col("__n"))
    return per_customer.select("customer_id", mean.alias("avg_distance_km"))


CUSTOMER_DISTANCE_SQL = f"""
WITH pairs AS (
  SELECT l.order_id, l.customer_id, l.item_id, d.driver_id, {_EXACT_KM.format(c='d.distance')} AS km,
         {_WAIT.format(a='l.ordered_at', b='d.picked_up_at')} AS wait
  FROM order_lines l JOIN deliveries d ON l.order_id = d.order_id
  WHERE d.picked_up_at IS NOT NULL),
kept AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY wait NULLS FIRST,
                   driver_id NULLS FIRST, km NULLS FIRST, item_id NULLS FIRST,
                   customer_id NULLS FIRST) AS rn FROM pairs)
  WHERE rn = 1)
SELECT customer_id,
       CASE WHEN COUNT(item_id) = 0 THEN NULL
            ELSE CAST(SUM(km) AS DOUBLE) / COUNT(item_id) END AS avg_distance_km
FROM kept GROUP BY customer_id
"""


# --- Distances, durations and statuses --------------------------------------

def delivery_time_spread(deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest readable duration in minutes: ``spread_minutes``; NULL beyond bigint."""
    minutes = clean_duration("duration")
    return deliveries.agg(F.try_subtract(F.max(minutes), F.min(minutes)).alias("spread_minutes"))


DELIVERY_TIME_SPREAD_SQL = f"""
SELECT CAST(MAX(m) - MIN(m) AS BIGINT) AS spread_minutes
FROM (SELECT {_MINUTES.format(c='duration')} AS m FROM deliveries)
"""


def delivery_speed(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Speed in km per minute of each timed delivery beside its order's rolls.

    ``order_id, driver_id, km_per_minute, item_count``; rows whose order has no
    lines drop out, and a speed that cannot be computed is NULL.
    """
    counts = order_lines.groupBy("order_id").agg(F.count("item_id").alias("item_count"))
    km, minutes = exact_distance("distance"), clean_duration("duration")
    speed = F.when(minutes != 0, km.cast("double") / minutes)
    return (deliveries.where(F.col("duration").isNotNull())
            .select("order_id", "driver_id", speed.alias("km_per_minute"))
            .join(counts, "order_id")
            .select("order_id", "driver_id", "km_per_minute", "item_count"))


DELIVERY_SPEED_SQL = f"""
WITH c AS (SELECT order_id, COUNT(item_id) AS item_count FROM order_lines GROUP BY order_id)
SELECT d.order_id, d.driver_id,
       CASE WHEN m <> 0 THEN CAST(km AS DOUBLE) / m END AS km_per_minute,
       CAST(c.item_count AS BIGINT) AS item_count
FROM (SELECT order_id, driver_id, {_EXACT_KM.format(c='distance')} AS km,
             {_MINUTES.format(c='duration')} AS m
      FROM deliveries WHERE duration IS NOT NULL) d
JOIN c ON d.order_id = c.order_id
"""


def driver_success_rate(deliveries: DataFrame) -> DataFrame:
    """Percentage of each driver's rows not cancelled (no 'cancel' in the status)."""
    return deliveries.groupBy("driver_id").agg(
        (F.lit(100.0) * F.count_if(delivered_flag("substring")) / F.count(_one())).alias("success_pct"))


DRIVER_SUCCESS_RATE_SQL = f"""
SELECT driver_id,
       CAST(100.0 * COUNT(*) FILTER (WHERE {_SUBSTRING_OK.format(c='cancellation')}) / COUNT(*) AS DOUBLE)
         AS success_pct
FROM deliveries GROUP BY driver_id
"""


def delivery_status_rules(deliveries: DataFrame) -> DataFrame:
    """Each deliveries row judged under all five definitions of delivered."""
    return deliveries.select(
        "order_id", "driver_id", "cancellation",
        delivered_flag("not_in").alias("not_in"), delivered_flag("listed").alias("listed_rule"),
        delivered_flag("picked_up").alias("picked_up"), delivered_flag("timed").alias("timed"),
        delivered_flag("substring").alias("substring"))


DELIVERY_STATUS_RULES_SQL = f"""
SELECT order_id, driver_id, cancellation,
       cancellation IS NOT NULL AND {_LISTED_OK.format(c='cancellation')} AS not_in,
       {_LISTED_OK.format(c='cancellation')} AS listed_rule,
       picked_up_at IS NOT NULL AS picked_up,
       duration IS NOT NULL AS timed,
       {_SUBSTRING_OK.format(c='cancellation')} AS substring
FROM deliveries
"""


def cancellation_breakdown(deliveries: DataFrame) -> DataFrame:
    """Every folded spelling of the status with its rows, orders and classification.

    ``status, rows, orders, cancelled_listed, cancelled_substring``; the status
    is lower-cased with trailing spaces removed, NULL kept apart from ''.
    """
    status = folded("cancellation")
    counts = deliveries.groupBy(status.alias("status")).agg(
        F.count(_one()).alias("rows"), F.count_distinct("order_id").cast("bigint").alias("orders"))
    return counts.select("status", "rows", "orders",
                         cancelled_listed("status").alias("cancelled_listed"),
                         cancelled_substring("status").alias("cancelled_substring"))


CANCELLATION_BREAKDOWN_SQL = """
SELECT status, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       coalesce(status IN ('cancellation', 'customer cancellation'), false) AS cancelled_listed,
       coalesce(status LIKE '%cancel%', false) AS cancelled_substring
FROM (SELECT lower(rtrim(cancellation)) AS status, order_id FROM deliveries)
GROUP BY status
"""


def unparsed_measures(deliveries: DataFrame) -> DataFrame:
    """Rows whose distance or duration is present but does not read, for review.

    ``order_id, driver_id, distance, duration, bad_distance, bad_duration``.
    """
    bad_distance = F.col("distance").isNotNull() & ~F.coalesce(exact_distance("distance") < 10_000_000, F.lit(False))
    bad_duration = F.col("duration").isNotNull() & clean_duration("duration").isNull()
    return (deliveries.select("order_id", "driver_id", "distance", "duration",
                              bad_distance.alias("bad_distance"), bad_duration.alias("bad_duration"))
            .where(F.col("bad_distance") | F.col("bad_duration")))


UNPARSED_MEASURES_SQL = f"""
SELECT * FROM (
  SELECT order_id, driver_id, distance, duration,
         distance IS NOT NULL AND NOT COALESCE(({_EXACT_KM.format(c='distance')}) < 10000000, FALSE) AS bad_distance,
         duration IS NOT NULL AND ({_MINUTES.format(c='duration')}) IS NULL AS bad_duration
  FROM deliveries)
WHERE bad_distance OR bad_duration
"""


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries with distance in km, duration in minutes and a cancelled flag.

    ``order_id, driver_id, picked_up_at, distance_km, duration_minutes, cancelled``.
    """
    return deliveries.select(
        "order_id", "driver_id", "picked_up_at",
        clean_distance("distance").alias("distance_km"),
        clean_duration("duration").alias("duration_minutes"),
        cancelled_listed("cancellation").alias("cancelled"))


CLEAN_DELIVERIES_SQL = f"""
SELECT order_id, driver_id, picked_up_at, {_KM.format(c='distance')} AS distance_km,
       {_MINUTES.format(c='duration')} AS duration_minutes,
       coalesce(lower(rtrim(cancellation)) IN ('cancellation', 'customer cancellation'), false)
         AS cancelled
FROM deliveries
"""


def clean_order_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with blank modifiers as NULL, a changed flag, hour and weekday.

    ``order_id, customer_id, item_id, exclusions, extras, ordered_at, changed,
    hour_bucket, weekday``.
    """
    exclusions = clean_blanks("exclusions", BLANK_EXCLUSIONS)
    extras = clean_blanks("extras", BLANK_EXTRAS)
    return order_lines.select(
        "order_id", "customer_id", "item_id", exclusions.alias("exclusions"), extras.alias("extras"),
        "ordered_at", (exclusions.isNotNull() | extras.isNotNull()).alias("changed"),
        hour_bucket("ordered_at").alias("hour_bucket"), weekday_name("ordered_at").alias("weekday"))


CLEAN_ORDER_LINES_SQL = f"""
SELECT order_id, customer_id, item_id,
       CASE WHEN NOT {_BLANK_EXCL.format(c='exclusions')} THEN exclusions END AS exclusions,
       CASE WHEN NOT {_BLANK_EXTRA.format(c='extras')} THEN extras END AS extras,
       ordered_at,
       NOT ({_BLANK_EXCL.format(c='exclusions')} AND {_BLANK_EXTRA.format(c='extras')}) AS changed,
       COALESCE(CAST(hour(ordered_at) AS VARCHAR) || '-' || CAST(hour(ordered_at) + 1 AS VARCHAR), '-')
         AS hour_bucket,
       dayname(ordered_at) AS weekday
FROM order_lines
"""


# --- Per driver, day, customer and item -------------------------------------

def _total_km(c: str) -> F.Column:
    """Sum of readable distances, 0 if there are none; NULL if it exceeds ``decimal(18,2)``."""
    km = exact_distance(c)
    return F.when(F.count(km) == 0, F.lit(0)).otherwise(F.try_sum(km)).try_cast("decimal(18,2)")


def driver_scorecard(drivers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One line per driver on file: rows handled, success rate, km and mean minutes.

    ``driver_id, registered_on, deliveries, delivered, success_pct, total_km,
    mean_minutes``; drivers without deliveries show zeros and NULLs.
    """
    stats = deliveries.groupBy("driver_id").agg(
        F.count(_one()).alias("deliveries"),
        F.count_if(delivered_flag("substring")).cast("bigint").alias("delivered"),
        _total_km("distance").alias("total_km"),
        F.avg(clean_duration("duration")).alias("mean_minutes"))
    zero = F.lit(0).cast("bigint")
    n, ok = F.coalesce("deliveries", zero), F.coalesce("delivered", zero)
    return (drivers.join(stats, "driver_id", "left")
            .select("driver_id", "registered_on", n.alias("deliveries"), ok.alias("delivered"),
                    F.when(n > 0, F.lit(100.0) * ok / n).alias("success_pct"),
                    F.when(F.col("deliveries").isNull(), F.lit(0)).otherwise(F.col("total_km"))
                    .cast("decimal(18,2)").alias("total_km"),
                    "mean_minutes"))


DRIVER_SCORECARD_SQL = f"""
WITH s AS (
  SELECT driver_id, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE {_SUBSTRING_OK.format(c='cancellation')}) AS ok,
         SUM({_EXACT_KM.format(c='distance')}) AS km, AVG({_MINUTES.format(c='duration')}) AS mean_minutes
  FROM deliveries GROUP BY driver_id)
SELECT d.driver_id, d.registered_on, CAST(COALESCE(s.n, 0) AS BIGINT) AS deliveries,
       CAST(COALESCE(s.ok, 0) AS BIGINT) AS delivered,
       CASE WHEN COALESCE(s.n, 0) > 0 THEN CAST(100.0 * s.ok / s.n AS DOUBLE) END AS success_pct,
       CAST(COALESCE(s.km, 0) AS DECIMAL(18,2)) AS total_km,
       CAST(s.mean_minutes AS DOUBLE) AS mean_minutes
FROM drivers d LEFT JOIN s ON d.driver_id = s.driver_id
"""


def daily_delivery_kpis(deliveries: DataFrame) -> DataFrame:
    """Per pickup day: pickups, active drivers, kilometres and mean minutes."""
    return (deliveries.where(F.col("picked_up_at").isNotNull())
            .groupBy(F.to_date("picked_up_at").alias("pickup_date"))
            .agg(F.count(_one()).alias("pickups"),
                 F.count_distinct("driver_id").cast("bigint").alias("drivers"),
                 _total_km("distance").alias("total_km"),
                 F.avg(clean_duration("duration")).alias("mean_minutes")))


DAILY_DELIVERY_KPIS_SQL = f"""
SELECT CAST(picked_up_at AS DATE) AS pickup_date, CAST(COUNT(*) AS BIGINT) AS pickups,
       CAST(COUNT(DISTINCT driver_id) AS BIGINT) AS drivers,
       CAST(COALESCE(SUM({_EXACT_KM.format(c='distance')}), 0) AS DECIMAL(18,2)) AS total_km,
       CAST(AVG({_MINUTES.format(c='duration')}) AS DOUBLE) AS mean_minutes
FROM deliveries WHERE picked_up_at IS NOT NULL GROUP BY 1
"""


def driver_activity(drivers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per driver on file: first and last pickup, pickups, days to first pickup."""
    stats = (deliveries.where(F.col("picked_up_at").isNotNull()).groupBy("driver_id")
             .agg(F.count(_one()).alias("pickups"), F.min("picked_up_at").alias("first_pickup"),
                  F.max("picked_up_at").alias("last_pickup")))
    return (drivers.join(stats, "driver_id", "left")
            .select("driver_id", "registered_on",
                    F.coalesce("pickups", F.lit(0).cast("bigint")).alias("pickups"),
                    "first_pickup", "last_pickup",
                    F.date_diff(F.to_date("first_pickup"), "registered_on").cast("bigint")
                    .alias("days_to_first_pickup")))


DRIVER_ACTIVITY_SQL = """
WITH s AS (
  SELECT driver_id, COUNT(*) AS pickups, MIN(picked_up_at) AS first_pickup,
         MAX(picked_up_at) AS last_pickup
  FROM deliveries WHERE picked_up_at IS NOT NULL GROUP BY driver_id)
SELECT d.driver_id, d.registered_on, CAST(COALESCE(s.pickups, 0) AS BIGINT) AS pickups,
       s.first_pickup, s.last_pickup,
       CAST(date_diff('day', d.registered_on, CAST(s.first_pickup AS DATE)) AS BIGINT)
         AS days_to_first_pickup
FROM drivers d LEFT JOIN s ON d.driver_id = s.driver_id
"""


def customer_delivery_profile(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One line per ordering customer: orders, rolls, delivered and customised
    rolls, first and last order time."""
    lines = with_delivered(order_lines.where(F.col("customer_id").isNotNull()), deliveries)
    return lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(_one()).alias("units"),
        F.count_if("delivered").cast("bigint").alias("delivered_units"),
        F.count_if(changed_flag()).cast("bigint").alias("changed_units"),
        F.min("ordered_at").alias("first_order_at"), F.max("ordered_at").alias("last_order_at"))


CUSTOMER_DELIVERY_PROFILE_SQL = f"""
SELECT customer_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(*) AS BIGINT) AS units,
       CAST(COUNT(*) FILTER (WHERE order_id IN ({_DELIVERED_IDS})) AS BIGINT) AS delivered_units,
       CAST(COUNT(*) FILTER (WHERE NOT ({_BLANK_EXCL.format(c='exclusions')}
                                    AND {_BLANK_EXTRA.format(c='extras')})) AS BIGINT) AS changed_units,
       MIN(ordered_at) AS first_order_at, MAX(ordered_at) AS last_order_at
FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def item_delivery_rate(menu: DataFrame, order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per menu item: rolls ordered, rolls delivered and the delivered share."""
    stats = (with_delivered(order_lines.where(F.col("item_id").isNotNull()), deliveries)
             .groupBy("item_id")
             .agg(F.count(_one()).alias("ordered_units"),
                  F.count_if("delivered").cast("bigint").alias("delivered_units")))
    zero = F.lit(0).cast("bigint")
    ordered, delivered = F.coalesce("ordered_units", zero), F.coalesce("delivered_units", zero)
    return (menu.join(stats, "item_id", "left")
            .select("item_id", "item_name", ordered.alias("ordered_units"),
                    delivered.alias("delivered_units"),
                    F.when(ordered > 0, delivered / ordered).alias("delivered_share")))


ITEM_DELIVERY_RATE_SQL = f"""
WITH s AS (
  SELECT item_id, COUNT(*) AS ordered_units,
         COUNT(*) FILTER (WHERE order_id IN ({_DELIVERED_IDS})) AS delivered_units
  FROM order_lines WHERE item_id IS NOT NULL GROUP BY item_id)
SELECT m.item_id, m.item_name, CAST(COALESCE(s.ordered_units, 0) AS BIGINT) AS ordered_units,
       CAST(COALESCE(s.delivered_units, 0) AS BIGINT) AS delivered_units,
       CASE WHEN COALESCE(s.ordered_units, 0) > 0
            THEN CAST(s.delivered_units AS DOUBLE) / s.ordered_units END AS delivered_share
FROM menu m LEFT JOIN s ON m.item_id = s.item_id
"""


def ingredient_demand(order_lines: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                      ingredients: DataFrame) -> DataFrame:
    """Ingredient use in delivered rolls: in recipes, excluded, added, and net.

    ``ingredient_id, ingredient_name, recipe_units, excluded_units,
    added_units, net_units``. Delivered lines are first counted per (item,
    exclusions, extras) combination, which collapses the fact table to the
    distinct customisations; each combination's ingredient sets are then
    computed with array functions and exploded with its line count as weight.
    Recipes and ingredients have a fixed size and are broadcast; the counts
    are broadcast only after being cut down to ingredients on file.
    """
    combos = (delivered_lines(order_lines, deliveries)
              .groupBy("item_id", "exclusions", "extras").agg(F.count(_one()).alias("n")))
    recipe_sets = (recipes.select("item_id", F.explode(split_ids("ingredient_ids")).alias("ing"))
                   .groupBy("item_id").agg(F.collect_set("ing").alias("recipe")))
    empty = F.array().cast("array<bigint>")
    sets = (combos.join(F.broadcast(recipe_sets), "item_id", "left")
            .select("n", F.coalesce("recipe", empty).alias("recipe"),
                    split_ids("exclusions").alias("excluded"), split_ids("extras").alias("added")))
    net = F.array_union(F.array_except("recipe", "excluded"), "added")

    def tagged(arr, kind):
        return F.transform(arr, lambda x: F.struct(x.alias("ing"), F.lit(kind).alias("kind")))

    uses = sets.select("n", F.explode(F.concat(tagged(F.col("recipe"), "recipe"),
                                               tagged(F.col("excluded"), "excluded"),
                                               tagged(F.col("added"), "added"),
                                               tagged(net, "net"))).alias("u"))

    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("u.kind") == kind, F.col("n"))), F.lit(0)).cast("bigint")

    counts = uses.groupBy(F.col("u.ing").alias("ingredient_id")).agg(
        total("recipe").alias("recipe_units"), total("excluded").alias("excluded_units"),
        total("added").alias("added_units"), total("net").alias("net_units"))
    zero = F.lit(0).cast("bigint")
    cols = ["recipe_units", "excluded_units", "added_units", "net_units"]
    on_file = ingredients.select("ingredient_id", "ingredient_name")
    # Ids come from free text, so the counts are first cut down to ingredients on
    # file (a fixed-size table); what is left has at most one row per ingredient.
    known = counts.join(F.broadcast(on_file.select("ingredient_id")), "ingredient_id")
    return (on_file.join(F.broadcast(known), "ingredient_id", "left")
            .select("ingredient_id", "ingredient_name", *[F.coalesce(c, zero).alias(c) for c in cols]))


INGREDIENT_DEMAND_SQL = f"""
WITH dl AS (SELECT ROW_NUMBER() OVER () AS line_no, item_id, exclusions, extras
            FROM order_lines WHERE order_id IN ({_DELIVERED_IDS})),
rec AS (SELECT DISTINCT r.item_id, CAST(trim(p) AS BIGINT) AS ing
        FROM recipes r, unnest(string_split(r.ingredient_ids, ',')) AS t(p)
        WHERE regexp_full_match(trim(p), '[+-]?[0-9]+')),
exc AS (SELECT DISTINCT line_no, CAST(trim(p) AS BIGINT) AS ing
        FROM dl, unnest(string_split(dl.exclusions, ',')) AS t(p)
        WHERE regexp_full_match(trim(p), '[+-]?[0-9]+')),
ext AS (SELECT DISTINCT line_no, CAST(trim(p) AS BIGINT) AS ing
        FROM dl, unnest(string_split(dl.extras, ',')) AS t(p)
        WHERE regexp_full_match(trim(p), '[+-]?[0-9]+')),
inrec AS (SELECT dl.line_no, rec.ing FROM dl JOIN rec ON dl.item_id = rec.item_id),
net AS ((SELECT line_no, ing FROM inrec EXCEPT SELECT line_no, ing FROM exc)
        UNION SELECT line_no, ing FROM ext),
cnt AS (
  SELECT ing, SUM(r) AS r, SUM(e) AS e, SUM(a) AS a, SUM(n) AS n FROM (
    SELECT ing, 1 AS r, 0 AS e, 0 AS a, 0 AS n FROM inrec
    UNION ALL SELECT ing, 0, 1, 0, 0 FROM exc
    UNION ALL SELECT ing, 0, 0, 1, 0 FROM ext
    UNION ALL SELECT ing, 0, 0, 0, 1 FROM net) GROUP BY ing)
SELECT i.ingredient_id, i.ingredient_name,
       CAST(COALESCE(c.r, 0) AS BIGINT) AS recipe_units, CAST(COALESCE(c.e, 0) AS BIGINT) AS excluded_units,
       CAST(COALESCE(c.a, 0) AS BIGINT) AS added_units, CAST(COALESCE(c.n, 0) AS BIGINT) AS net_units
FROM ingredients i LEFT JOIN cnt c ON i.ingredient_id = c.ing
"""


def duration_per_km_fit(deliveries: DataFrame) -> DataFrame:
    """Per driver, the least-squares line of minutes against km.

    ``driver_id, n_rows, slope, intercept`` for drivers with at least two rows
    where both measures read and at least two distinct distances. Uses the
    built-in regression aggregates, which combine partial sums map-side.
    """
    rows = (deliveries.where(F.col("driver_id").isNotNull())
            .select("driver_id", exact_distance("distance").cast("double").alias("km"),
                    clean_duration("duration").cast("double").alias("minutes"))
            .where(F.col("km").isNotNull() & F.col("minutes").isNotNull()))
    fits = rows.groupBy("driver_id").agg(
        F.count(_one()).alias("n_rows"), F.min("km").alias("__lo"), F.max("km").alias("__hi"),
        F.regr_slope("minutes", "km").alias("slope"),
        F.regr_intercept("minutes", "km").alias("intercept"))
    return (fits.where((F.col("n_rows") >= 2) & (F.col("__lo") < F.col("__hi")))
            .select("driver_id", "n_rows", "slope", "intercept"))


DURATION_PER_KM_FIT_SQL = f"""
SELECT driver_id, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(regr_slope(m, km) AS DOUBLE) AS slope, CAST(regr_intercept(m, km) AS DOUBLE) AS intercept
FROM (SELECT driver_id, CAST({_EXACT_KM.format(c='distance')} AS DOUBLE) AS km,
             CAST({_MINUTES.format(c='duration')} AS DOUBLE) AS m
      FROM deliveries WHERE driver_id IS NOT NULL)
WHERE km IS NOT NULL AND m IS NOT NULL
GROUP BY driver_id HAVING COUNT(*) >= 2 AND MIN(km) < MAX(km)
"""


def order_summary(order_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order: customer, size, changes, outcome and wait for the pickup.

    Lines and deliveries are each reduced to one row per order before they are joined,
    so an order with several deliveries rows still counts each roll once.
    """
    orders = order_lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("ordered_at").alias("ordered_at"),
        F.count(_one()).alias("units"), F.count_if(changed_flag()).alias("changed_units"))
    outcomes = deliveries.groupBy("order_id").agg(
        F.count(_one()).alias("delivery_rows"), F.bool_or(delivered_flag("listed")).alias("delivered"),
        F.min("picked_up_at").alias("picked_up_at"))
    return orders.join(outcomes, "order_id", "left").select(
        "order_id", "customer_id", "ordered_at", "units", "changed_units",
        F.coalesce("delivery_rows", F.lit(0).cast("bigint")).alias("delivery_rows"),
        F.coalesce("delivered", F.lit(False)).alias("delivered"), "picked_up_at",
        minutes_between("ordered_at", "picked_up_at").cast("bigint").alias("wait_minutes"))


ORDER_SUMMARY_SQL = f"""
WITH o AS (
  SELECT order_id, MIN(customer_id) AS customer_id, MIN(ordered_at) AS ordered_at, COUNT(*) AS units,
         COUNT(*) FILTER (WHERE NOT ({_BLANK_EXCL.format(c="exclusions")}
                                     AND {_BLANK_EXTRA.format(c="extras")})) AS changed_units
  FROM order_lines GROUP BY order_id),
d AS (
  SELECT order_id, COUNT(*) AS delivery_rows, bool_or({_LISTED_OK.format(c="cancellation")}) AS delivered,
         MIN(picked_up_at) AS picked_up_at
  FROM deliveries GROUP BY order_id)
SELECT o.*, COALESCE(delivery_rows, 0) AS delivery_rows, COALESCE(delivered, false) AS delivered, picked_up_at,
       {_WAIT.format(a="ordered_at", b="picked_up_at")} AS wait_minutes
FROM o LEFT JOIN d ON o.order_id = d.order_id
"""
