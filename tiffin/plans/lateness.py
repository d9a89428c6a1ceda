"""Late order lines: lines that arrive behind the event-time watermark.

Kitchens send lines roughly in time order, but some arrive late. Like a
streaming watermark, the rule here is: a line is late when its order time is
more than ``delay`` behind the newest order time among the lines that arrived
before it. Late lines are flagged and left out of live counts.

Arrival order is the order in which the source files were written and the
rows within them: (file modification time, file path, row index), read from
the Parquet scan's metadata, so it does not depend on how Spark splits or
schedules the scan.

The newest-time-so-far is a prefix maximum along that order, computed in two
levels so that no task sees more than a fixed number of rows. Arrivals are cut
into blocks of ``block_rows`` consecutive rows of a file; within a block a
window takes the running maximum, and each block's own maximum (one row per
block) is carried forward over the earlier blocks and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_COLUMNS = ["order_id", "customer_id", "item_id", "ordered_at"]
_BLOCK = ["__file_time", "__file", "__block"]


def flag_late_lines(order_lines: DataFrame, delay_minutes: int = 60,
                    block_rows: int = 1_000_000, newest_before=None,
                    keep_arrival: bool = False) -> DataFrame:
    """Each line with its watermark and a ``late`` flag.

    ``order_id, customer_id, item_id, ordered_at, watermark, late``.
    watermark is the newest order time among earlier arrivals minus the delay
    (NULL for the first arrivals); a line with a NULL order time is never late.
    ``order_lines`` must be a Parquet scan (or a stream batch that kept the
    scan's ``_metadata``), whose file metadata gives arrival. ``newest_before``
    (a Column or value) is the newest order time of lines that arrived before
    all of these; ``keep_arrival`` adds the ``arrival_file`` and
    ``arrival_row`` that identify each line.
    """
    arrivals = order_lines.select(
        *_COLUMNS, F.col("_metadata.file_modification_time").alias("__file_time"),
        F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"),
        F.floor(F.col("_metadata.row_index") / F.lit(block_rows)).alias("__block"))
    in_block = Window.partitionBy(*_BLOCK).orderBy("__row").rowsBetween(Window.unboundedPreceding, -1)
    scanned = arrivals.withColumn("__before", F.max("ordered_at").over(in_block))
    blocks = arrivals.groupBy(*_BLOCK).agg(F.max("ordered_at").alias("__block_max"))
    earlier = Window.orderBy(*_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*_BLOCK, F.max("__block_max").over(earlier).alias("__carried"))
    seeds = [F.col("__before"), F.col("__carried")]
    if newest_before is not None:
        seeds.append(newest_before if isinstance(newest_before, F.Column)
                     else F.lit(newest_before).cast("timestamp_ntz"))
    watermark = F.greatest(*seeds) - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    arrival = [F.col("__file").alias("arrival_file"), F.col("__row").alias("arrival_row")] if keep_arrival else []
    return (scanned.join(carried, _BLOCK, "left")
            .select(*_COLUMNS, watermark.alias("watermark"), *arrival)
            .withColumn("late", F.coalesce(F.col("ordered_at") < F.col("watermark"), F.lit(False))))


#: Columns that identify a row of :func:`arrivals`.
ARRIVAL = ["arrived_at", "ordered_at"]


def arrivals(order_feed: DataFrame) -> DataFrame:
    """``arrived_at, ordered_at, units``: lines by second of arrival and of order.

    This is all that lateness depends on, and it grows with time, not with the number of lines
    a second. Works on a table and on a stream of it.
    """
    return order_feed.where("ordered_at is not null").groupBy(*ARRIVAL).agg(F.count(F.lit(1)).alias("units"))


def live_units_by_hour(arrivals: DataFrame, delay_minutes: int = 60) -> DataFrame:
    """Lines per hour of order time, late ones apart: ``window_start, units, late_units``.

    A line is late if it was ordered more than the delay before the newest order time among
    lines that arrived in an earlier second. Files may come in any order, since a line is judged by its
    time of arrival. The newest time so far is carried within each hour of arrival, and from hour
    to hour, so no task sorts all arrivals.
    """
    seconds = (arrivals.groupBy("arrived_at").agg(F.max("ordered_at").alias("newest"))
               .withColumn("hour", F.date_trunc("hour", "arrived_at")))
    in_hour = Window.partitionBy("hour").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    by_hour = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy("hour").agg(F.max("newest").alias("newest")).select(
        "hour", F.max("newest").over(by_hour).alias("carried"))
    limits = seconds.withColumn("here", F.max("newest").over(in_hour)).join(hours, "hour").select(
        "arrived_at", (F.greatest("here", "carried") - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")).alias("limit"))
    late = F.coalesce(F.col("ordered_at") < F.col("limit"), F.lit(False))
    return arrivals.join(limits, "arrived_at").groupBy(F.date_trunc("hour", "ordered_at").alias("window_start")).agg(
        F.sum(F.when(late, 0).otherwise(F.col("units"))).alias("units"),
        F.sum(F.when(late, F.col("units")).otherwise(0)).alias("late_units"))


LIVE_UNITS_BY_HOUR_SQL = """
WITH a AS (SELECT arrived_at, MAX(ordered_at) AS newest FROM order_feed GROUP BY 1),
b AS (SELECT arrived_at, MAX(newest) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM a),
l AS (SELECT date_trunc('hour', f.ordered_at) AS h, COALESCE(f.ordered_at < b.newest - INTERVAL 60 MINUTE, false) AS late
      FROM order_feed f JOIN b ON f.arrived_at = b.arrived_at WHERE f.ordered_at IS NOT NULL)
SELECT h AS window_start, CAST(COUNT(*) FILTER (WHERE NOT late) AS BIGINT) AS units,
       CAST(COUNT(*) FILTER (WHERE late) AS BIGINT) AS late_units FROM l GROUP BY h
"""
