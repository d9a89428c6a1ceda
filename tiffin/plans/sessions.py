"""Ordering sessions: bursts of a customer's order lines with short gaps.

A session starts at a customer's first order time and wherever the next order time is ``gap``
or more after the previous one. Sorting each customer's lines would put a bulk account's whole
history into one task. Instead, time is cut into slots as long as the gap. Two order times in
one slot always belong to one session, so a slot is fully described by its first and last time:

1. lines are summed up by customer, slot and order, which a stream can do as they arrive;
2. a slot starts a session if its first time is a gap or more after the last time before it;
3. each slot's session is the latest start up to it.

Only the second and third step look at a customer's slots in order. There are 17,520 a year for half hours,
however much the customer orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Columns that identify a row of :func:`session_parts`.
PART = ["customer_id", "slot", "order_id"]


def _second_index(ts) -> F.Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp, from its fields."""
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def session_parts(order_lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``customer_id, slot, order_id, first, last, lines``: what an order adds to a slot of time.

    Works on a table of order lines and on a stream of them.
    """
    slot = F.floor(_second_index("ordered_at") / (gap_minutes * 60)).alias("slot")
    return (order_lines.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
            .groupBy("customer_id", slot, "order_id")
            .agg(F.min("ordered_at").alias("first"), F.max("ordered_at").alias("last"), F.count(F.lit(1)).alias("lines")))


def merge_sessions(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions from the output of :func:`session_parts`; columns as in :func:`order_sessions`."""
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    in_order = Window.partitionBy("customer_id").orderBy("slot")
    slots = parts.groupBy("customer_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(in_order)
    starts = slots.withColumn("start", F.when(before.isNull() | (F.col("first") >= before + gap), F.col("first")))
    placed = starts.select("customer_id", "slot", F.max("start").over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("session_start"))
    return (parts.join(placed, ["customer_id", "slot"]).groupBy("customer_id", "session_start")
            .agg((F.max("last") + gap).alias("session_end"), F.sum("lines").alias("lines"),
                 F.count_distinct("order_id").cast("bigint").alias("orders")))


def order_sessions(order_lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``customer_id, session_start, session_end, lines, orders`` per session.

    session_end is the last order time plus the gap; lines counts the
    session's lines, identical lines each counted; orders its distinct orders.
    """
    return merge_sessions(session_parts(order_lines, gap_minutes), gap_minutes)


ORDER_SESSIONS_SQL = """
WITH l AS (SELECT customer_id, order_id, ordered_at FROM order_lines
           WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL),
t AS (SELECT DISTINCT customer_id, ordered_at FROM l),
s AS (SELECT customer_id, ordered_at,
             CASE WHEN LAG(ordered_at) OVER w IS NULL
                    OR ordered_at - LAG(ordered_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY ordered_at)),
g AS (SELECT customer_id, ordered_at,
             SUM(st) OVER (PARTITION BY customer_id ORDER BY ordered_at ROWS UNBOUNDED PRECEDING) AS sid
      FROM s)
SELECT l.customer_id, MIN(l.ordered_at) AS session_start,
       MAX(l.ordered_at) + INTERVAL 30 MINUTE AS session_end,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS orders
FROM l JOIN g ON l.customer_id = g.customer_id AND l.ordered_at = g.ordered_at
GROUP BY l.customer_id, g.sid
"""
