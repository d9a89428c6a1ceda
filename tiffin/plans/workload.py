"""How busy drivers are, and what the kitchen has to make."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import clean_duration, minute_index, split_ids
from tiffin.plans.delivery import _MINUTES

LONGEST_TRIP_MINUTES = 1440
_MINUTE = 60_000_000
_DAY = 1440 * _MINUTE


def driver_workload(deliveries: DataFrame) -> DataFrame:
    """``driver_id, trips, trip_minutes, busy_minutes, most_at_once`` per driver.

    A trip lasts from its pickup for its minutes, cancelled or not; rows without driver, pickup or
    1 to 1440 minutes are left out. ``busy_minutes`` counts overlapping trips once.

    Trips are cut at midnight and shuffled once, by driver and day, so that time is only put in
    order within one driver's day, however many trips a driver has. Only there does each become
    two changes in the number under way.
    """
    at = minute_index("picked_up_at") * _MINUTE + (F.date_part(F.lit("SECOND"), "picked_up_at") * 1_000_000).cast("bigint")
    trips = (deliveries.select("driver_id", at.alias("start"), clean_duration("duration").alias("minutes"))
             .where(F.col("driver_id").isNotNull() & F.col("start").isNotNull() & F.col("minutes").between(1, LONGEST_TRIP_MINUTES)))
    end = F.col("start") + F.col("minutes") * _MINUTE
    days = F.sequence(F.floor(F.col("start") / _DAY), F.floor((end - 1) / _DAY))
    parts = trips.select("driver_id", "start", "minutes", F.explode(days).alias("day")).repartition("driver_id", "day")
    midnight = F.col("day") * _DAY
    # Minutes stand where the trip itself begins, so that one cut at midnight counts once.
    changes = F.array(
        F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("more"),
                 F.when(F.col("start") >= midnight, F.col("minutes")).alias("minutes")),
        F.struct(F.least(end, midnight + _DAY).alias("at"), F.lit(-1).alias("more"), F.lit(None).cast("bigint").alias("minutes")))
    # Changes at the same moment are summed together, and no time passes between them.
    in_order = Window.partitionBy("driver_id", "day").orderBy("at")
    under_way = (parts.select("driver_id", "day", F.inline(changes))
                 .select("driver_id", "minutes", F.sum("more").over(in_order).alias("at_once"),
                         (F.lead("at").over(in_order) - F.col("at")).alias("lasts")))
    return under_way.groupBy("driver_id").agg(
        F.count("minutes").alias("trips"), F.sum("minutes").alias("trip_minutes"),
        (F.sum(F.when(F.col("at_once") > 0, F.col("lasts"))) / _MINUTE).alias("busy_minutes"), F.max("at_once").alias("most_at_once"))


DRIVER_WORKLOAD_SQL = f"""
WITH t AS (SELECT driver_id, picked_up_at AS s, {_MINUTES.format(c="duration")} AS m FROM deliveries
           WHERE driver_id IS NOT NULL AND picked_up_at IS NOT NULL),
k AS (SELECT driver_id, s, m, s + to_minutes(m) AS e FROM t WHERE m BETWEEN 1 AND 1440),
c AS (SELECT driver_id, moment, SUM(d) AS d FROM (
        SELECT driver_id, s AS moment, 1 AS d FROM k UNION ALL SELECT driver_id, e, -1 FROM k) GROUP BY driver_id, moment),
r AS (SELECT driver_id, SUM(d) OVER w AS n, date_diff('microsecond', moment, LEAD(moment) OVER w) AS lasts
      FROM c WINDOW w AS (PARTITION BY driver_id ORDER BY moment)),
b AS (SELECT driver_id, SUM(lasts) FILTER (WHERE n > 0) / 60e6 AS busy, MAX(n) AS most FROM r GROUP BY driver_id)
SELECT driver_id, COUNT(*) AS trips, CAST(SUM(m) AS BIGINT) AS trip_minutes, CAST(ANY_VALUE(busy) AS DOUBLE) AS busy_minutes,
       CAST(ANY_VALUE(most) AS BIGINT) AS most_at_once
FROM k JOIN b USING (driver_id) GROUP BY driver_id
"""


def kitchen_tickets(order_lines: DataFrame, menu: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """``order_id, item_id, item_name, ingredient_ids, ingredients, units``: the rolls to make for each order.

    A roll's ingredients are its recipe without the exclusions, plus the extras, so an extra of
    something that is still in it counts twice. Ids that name no ingredient are ignored. Equal rolls of an
    order are one row; cancelled orders are included.

    Menu, recipes and ingredients have a fixed size and go to every task. Lines are shuffled once, as what
    each changes in its recipe: often nothing, else a short text such as "4|1,5" for no 4, but a 1 and a 5
    more. Only the finished rows carry lists and names.
    """
    on_file = ingredients.agg(F.collect_set("ingredient_id")).scalar()
    name = F.array_join(F.sort_array(F.collect_list(F.coalesce("ingredient_name", F.lit("?")))), ", ")
    names = (ingredients.where(F.col("ingredient_id").isNotNull()).groupBy("ingredient_id").agg(name.alias("name"))
             .agg(F.map_from_entries(F.collect_list(F.struct("ingredient_id", "name")))).scalar())

    def known(ids):
        return F.array_intersect(split_ids(ids), on_file)

    def written(contents):
        return F.struct(F.array_join(contents.cast("array<string>"), ",").alias("ingredient_ids"),
                        F.array_join(F.transform(contents, lambda one: F.col("names")[one]), ", ").alias("ingredients"))

    recipe = (recipes.select("item_id", F.explode(known("ingredient_ids")).alias("one"))
              .groupBy("item_id").agg(F.sort_array(F.collect_set("one")).alias("recipe"))
              .withColumn("names", names).select("item_id", "recipe", written(F.col("recipe")).alias("as_is")))
    made_of = F.coalesce("recipe", F.array().cast("array<bigint>"))
    # An id can only stand where a digit does.
    lists = F.when(F.col("exclusions").rlike("[0-9]") | F.col("extras").rlike("[0-9]"), F.struct(
        F.array_intersect(known("exclusions"), made_of).alias("without"), known("extras").alias("extra")))
    # An extra that was also taken out of the recipe changes nothing, so equal rolls have equal changes.
    less, more = F.array_except("lists.without", "lists.extra"), F.array_except("lists.extra", "lists.without")

    def listed(ids):
        return F.array_join(F.sort_array(ids).cast("array<string>"), ",")

    change = F.when(F.col("lists").isNotNull(), F.concat(listed(less), F.lit("|"), listed(more)))
    rolls = (order_lines.join(F.broadcast(recipe.select("item_id", "recipe")), "item_id", "left")
             .select("order_id", "item_id", lists.alias("lists"))
             .select("order_id", "item_id", change.alias("change"))
             .select("order_id", "item_id", F.nullif("change", F.lit("|")).alias("change"))
             .groupBy("order_id", "item_id", "change").agg(F.count(F.lit(1)).alias("units")))
    less, more = [F.split(F.split_part("change", F.lit("|"), F.lit(side)), ",") for side in (1, 2)]
    ids = F.array_remove(F.concat(F.array_except(made_of.cast("array<string>"), less), more), "")  # of an empty side
    contents = F.when(F.col("change").isNotNull(), F.sort_array(ids.cast("array<bigint>")))
    nothing = F.struct(F.lit("").alias("ingredient_ids"), F.lit("").alias("ingredients"))
    return (rolls.join(F.broadcast(recipe), "item_id", "left").withColumn("names", names).withColumn("contents", contents)
            .select("order_id", "item_id", "units", F.when(F.col("change").isNull(), F.coalesce("as_is", nothing))
                    .otherwise(written(F.col("contents"))).alias("made"))
            .join(F.broadcast(menu.select("item_id", "item_name")), "item_id", "left")
            .select("order_id", "item_id", "item_name", "made.ingredient_ids", "made.ingredients", "units"))


_IDS = ("list_intersect(list_distinct(list_transform(string_split(coalesce({c}, ''), ','), lambda p: "
        "CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS BIGINT) END)), known)")

KITCHEN_TICKETS_SQL = f"""
WITH i AS (SELECT list(ingredient_id ORDER BY ingredient_id) AS known,
                  list(coalesce(ingredient_name, '?') ORDER BY ingredient_id) AS names FROM ingredients),
r AS (SELECT item_id, flatten(list({_IDS.format(c="ingredient_ids")})) AS recipe FROM recipes, i GROUP BY item_id),
l AS (SELECT order_id, item_id, known, names, list_distinct(coalesce(recipe, [])) AS recipe,
             {_IDS.format(c="exclusions")} AS without, {_IDS.format(c="extras")} AS extra
      FROM order_lines LEFT JOIN r USING (item_id), i),
c AS (SELECT order_id, item_id, known, names,
             list_sort(list_concat(list_filter(recipe, lambda x: NOT list_contains(without, x)), extra)) AS contents FROM l)
SELECT order_id, item_id, item_name, array_to_string(contents, ',') AS ingredient_ids,
       array_to_string(list_transform(contents, lambda x: names[list_position(known, x)]), ', ') AS ingredients, COUNT(*) AS units
FROM c LEFT JOIN menu USING (item_id) GROUP BY ALL
"""
