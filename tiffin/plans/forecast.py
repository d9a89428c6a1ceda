"""Forecast of rolls ordered per hour, from the same hour of earlier weeks.

Demand repeats by weekday and hour, so each of a week's 168 hours has a level of its own. Every
whole week of history moves it towards what was ordered then, by a share that is chosen for all
hours together: the one with which the past would have been forecast best, a week ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import minute_index

WEEK_HOURS = 168
#: Shares to choose from; 1 repeats the week before.
SHARES = [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0]


def weekly_history(order_lines: DataFrame) -> tuple[DataFrame, int]:
    """``slot, units`` and the hour, counted from 1970, at which the history ends.

    ``units`` lists the rolls ordered in that hour of each whole week, oldest first. Weeks end with
    the day before the newest order, as that order's day may not be over.
    """
    hours = (order_lines.where("ordered_at IS NOT NULL").groupBy(F.floor(minute_index("ordered_at") / 60).alias("hour"))
             .agg(F.count(F.lit(1)).alias("units")))
    first, last = hours.agg(F.min("hour"), F.max("hour")).first()
    end = (last or 0) // 24 * 24
    weeks = max(0, end - (first or 0)) // WEEK_HOURS
    start = end - weeks * WEEK_HOURS
    seen = (hours.where(F.col("hour").between(start, end - 1))
            .groupBy(((F.col("hour") - start) % WEEK_HOURS).alias("slot"))
            .agg(F.map_from_entries(F.collect_list(F.struct(F.floor((F.col("hour") - start) / WEEK_HOURS), "units"))).alias("seen")))
    slots = order_lines.sparkSession.range(WEEK_HOURS if weeks else 0).withColumnRenamed("id", "slot")
    every_week = F.sequence(F.lit(0).cast("long"), F.lit(max(weeks - 1, 0)).cast("long"))
    units = F.transform(every_week, lambda week: F.coalesce(F.col("seen")[week], F.lit(0)).cast("double"))
    return slots.join(seen, "slot", "left").select("slot", units.alias("units")), end


def order_volume_forecast(order_lines: DataFrame, weeks: int = 4) -> DataFrame:
    """``hour_start, units, typical_error`` for each hour of the coming ``weeks``.

    They begin with the day of the newest order. ``typical_error`` is the root mean square error of the
    forecasts that would have been made for that hour of the week, null with a single week of history.
    Orders without a time don't count; with less than a week of history there is no forecast.
    """
    history, end = weekly_history(order_lines)

    def learn(state, units):
        miss = units - state["level"]
        return F.struct((state["level"] + F.col("share") * miss).alias("level"), (state["squares"] + miss * miss).alias("squares"))

    start = F.struct(F.element_at("units", 1).alias("level"), F.lit(0.0).alias("squares"))
    later = F.slice("units", 2, F.size("units"))
    learned = (history.withColumn("share", F.explode(F.array(*map(F.lit, SHARES))))
               .select("slot", "share", F.aggregate(later, start, learn).alias("state"), F.size(later).alias("n")))
    best = learned.groupBy("share").agg(F.sum("state.squares").alias("squares")).agg(F.min_by("share", F.struct("squares", "share")).alias("share"))
    hour = F.col("slot") + F.col("week") * WEEK_HOURS + end
    return (learned.join(F.broadcast(best), "share")  # one row
            .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))).withColumn("hour", hour.cast("int"))
            .select(F.expr("timestampadd(HOUR, hour, TIMESTAMP_NTZ '1970-01-01 00:00:00')").alias("hour_start"),
                    F.col("state.level").alias("units"), F.sqrt(F.try_divide("state.squares", "n")).alias("typical_error")))
