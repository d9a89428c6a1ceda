"""What joining the membership changes in people's spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.plans.loyalty import daily_spend

#: Days compared on either side of the join day, which belongs to the later ones.
PERIOD_DAYS = 365


def membership_effect(app_users: DataFrame, members: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """How much more members spend in their first year than users who signed up with them and never joined.

    Per month of joining: ``join_month, members, spend_before, spend_after, peers_before,
    peers_after, effect``. Spend is the mean per person in the 365 days before joining and in those
    from then on; a member's peers, users of the same sign-up month, are measured on the member's own days.
    ``effect`` is the members' change less that of their peers. Members without peers are left out.

    Peers' spend is summed up by sign-up month and day and added up over time once, so that each
    period is the difference of two running totals and no member meets any peer's purchases.
    """
    days = daily_spend(purchases, products).where("purchase_date is not null and spend is not null")
    month = F.trunc("signup_date", "month").alias("cohort")
    users = app_users.where("signup_date is not null").select("user_id", month)
    peers = users.join(members.select("user_id"), "user_id", "left_anti")
    sizes = peers.groupBy("cohort").agg(F.count(F.lit(1)).alias("peers"))
    joined = (members.where("member_since is not null").select("user_id", F.col("member_since").alias("since")).join(users, "user_id")
              .join(sizes, "cohort").withColumn("join_month", F.trunc("since", "month")))

    after = F.datediff("purchase_date", "since")
    own = days.join(joined, "user_id").where(after.between(-PERIOD_DAYS, PERIOD_DAYS - 1)).groupBy("join_month").agg(
        F.sum(F.when(after < 0, F.col("spend"))).alias("own_before"), F.sum(F.when(after >= 0, F.col("spend"))).alias("own_after"))

    # Running totals up to, not including, the first day of each period and the day after the last one.
    groups = joined.groupBy("cohort", "since", "join_month", "peers").agg(F.count(F.lit(1)).alias("n"))
    limits = F.array(*[F.struct(F.date_add("since", shift).alias("day"), F.lit(before).alias("before"), F.lit(later).alias("later"))
                       for shift, before, later in ((-PERIOD_DAYS, -1, 0), (0, 1, -1), (PERIOD_DAYS, 0, 1))])
    asked = groups.select("cohort", "join_month", (F.col("n") / F.col("peers")).alias("weight"), F.inline(limits))
    spent = days.join(peers, "user_id").groupBy("cohort", F.col("purchase_date").alias("day")).agg(F.sum("spend").alias("spend"))
    earlier = Window.partitionBy("cohort").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum("spend").over(earlier), F.lit(0)) * F.col("weight")
    theirs = (asked.unionByName(spent, allowMissingColumns=True).withColumn("total", total).where("join_month is not null")
              .groupBy("join_month").agg(F.sum(F.col("total") * F.col("before")).alias("peers_before"),
                                         F.sum(F.col("total") * F.col("later")).alias("peers_after")))

    counts = joined.groupBy("join_month").agg(F.count(F.lit(1)).alias("members"))
    mean = lambda name: (F.coalesce(F.col(name), F.lit(0)) / F.col("members")).cast("double")
    return (counts.join(own, "join_month", "left").join(theirs, "join_month", "left")
            .select("join_month", "members", mean("own_before").alias("spend_before"), mean("own_after").alias("spend_after"),
                    mean("peers_before").alias("peers_before"), mean("peers_after").alias("peers_after"))
            .withColumn("effect", F.expr("(spend_after - spend_before) - (peers_after - peers_before)")))


MEMBERSHIP_EFFECT_SQL = """
WITH d AS (SELECT user_id, purchase_date AS day, SUM(price) AS spend FROM purchases JOIN products USING (product_id) GROUP BY ALL),
p AS (SELECT user_id, date_trunc('month', signup_date) AS cohort FROM app_users
      WHERE signup_date IS NOT NULL AND user_id NOT IN (SELECT user_id FROM members)),
n AS (SELECT cohort, COUNT(*) AS peers FROM p GROUP BY cohort),
m AS (SELECT user_id, member_since AS since, date_trunc('month', signup_date) AS cohort, peers
      FROM members JOIN app_users USING (user_id) JOIN n ON cohort = date_trunc('month', signup_date) WHERE member_since IS NOT NULL),
c AS (SELECT cohort, day, SUM(spend) AS spend FROM p JOIN d USING (user_id) GROUP BY ALL),
own AS (SELECT m.user_id, SUM(spend) FILTER (day < since) AS b, SUM(spend) FILTER (day >= since) AS a
        FROM m JOIN d ON d.user_id = m.user_id AND day >= since - 365 AND day < since + 365 GROUP BY ALL),
other AS (SELECT m.user_id, SUM(spend) FILTER (day < since) AS b, SUM(spend) FILTER (day >= since) AS a
          FROM m JOIN c ON c.cohort = m.cohort AND day >= since - 365 AND day < since + 365 GROUP BY ALL),
r AS (SELECT CAST(date_trunc('month', since) AS DATE) AS join_month, COUNT(*) AS members,
             AVG(coalesce(own.b, 0)) AS spend_before, AVG(coalesce(own.a, 0)) AS spend_after,
             AVG(coalesce(other.b, 0) / peers) AS peers_before, AVG(coalesce(other.a, 0) / peers) AS peers_after
      FROM m LEFT JOIN own USING (user_id) LEFT JOIN other USING (user_id) GROUP BY 1)
SELECT *, (spend_after - spend_before) - (peers_after - peers_before) AS effect FROM r
"""
