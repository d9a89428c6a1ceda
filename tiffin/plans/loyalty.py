"""Loyalty analyses: spend, favourites, membership behaviour and reward points.

Inputs are the loyalty tables as DataFrames:

``purchases(user_id, purchase_date, product_id)``   one row per unit bought
``products(product_id, product_name, price)``       list prices
``members(user_id, member_since)``                  paid membership, no end date
``point_rules(product_id, spend_per_point)``        spend that earns one point
``app_users(user_id, signup_date)``

Purchases are a bag: two identical rows are two units, so nothing is
deduplicated. Date bounds are inclusive: a purchase on the join day is both
"before" and "after" joining, and the first anniversary is still inside the
first membership year. "First", "last" and "favourite" keep every tied row.

Each analysis has a DuckDB statement of the same result beside it (the
``*_SQL`` constants), over tables registered under the names above; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import add_years, integer_divide
from tiffin.operators import join_asof, join_theta, rank_within, rows_at_extreme, top_with_ties

_MEMBER_PURCHASE_COLUMNS = ["user_id", "purchase_date", "product_id", "member_since", "product_name"]


def pair_units(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """``user_id, product_id, units, spend`` for purchases of known products.

    Purchases are first reduced to one row per customer and product (with
    map-side combining), so the join to ``products`` sees far fewer rows than
    the fact table and a best-selling product does not pile up in one task.
    ``spend`` is price times units: NULL when the price is NULL.
    """
    units = (purchases.where(F.col("product_id").isNotNull())
             .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("units")))
    priced = units.join(products.select("product_id", "price"), "product_id")
    return priced.select("user_id", "product_id", "units",
                         (F.col("price") * F.col("units")).alias("spend"))


def customer_spend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Total list-price spend of each customer over purchases of known products.

    ``user_id, total_spent``; NULL prices add nothing, and the total is NULL
    only when every matched price is NULL.
    """
    return (pair_units(purchases, products).groupBy("user_id")
            .agg(F.sum("spend").alias("total_spent")))


CUSTOMER_SPEND_SQL = """
SELECT p.user_id, CAST(SUM(pr.price) AS BIGINT) AS total_spent
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
GROUP BY p.user_id
"""


def daily_spend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """``user_id, purchase_date, units, spend`` per customer and day.

    Only dated purchases of known products count. This is the grain at which
    the membership totals meet the members table: a customer has at most one
    row per calendar day, so even a customer with a large share of all
    purchases brings few rows to the join. ``spend`` is NULL only when every
    price of the day is NULL.
    """
    priced = (purchases.where(F.col("purchase_date").isNotNull())
              .join(products.select("product_id", "price"), "product_id"))
    return priced.groupBy("user_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("spend"))


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase dates per customer (``user_id, visit_days``).

    Every customer in ``purchases`` appears; one with only NULL dates has 0.
    """
    return purchases.groupBy("user_id").agg(
        F.count_distinct("purchase_date").cast("bigint").alias("visit_days"))


VISIT_DAYS_SQL = """
SELECT user_id, CAST(COUNT(DISTINCT purchase_date) AS BIGINT) AS visit_days
FROM purchases GROUP BY user_id
"""


def first_purchase(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Everything each customer bought on their first purchase day, with names.

    Purchases of unknown products drop out before the first day is chosen. A
    NULL date sorts first, so a customer with NULL-dated purchases returns
    exactly those rows.
    """
    named = purchases.join(products.select("product_id", "product_name"), "product_id")
    first = rows_at_extreme(named, "user_id", "purchase_date", pick="min", nulls_lowest=True)
    return first.select("user_id", "purchase_date", "product_id", "product_name")


FIRST_PURCHASE_SQL = """
SELECT user_id, purchase_date, product_id, product_name FROM (
  SELECT p.user_id, p.purchase_date, p.product_id, pr.product_name,
         RANK() OVER (PARTITION BY p.user_id ORDER BY p.purchase_date ASC NULLS FIRST) AS r
  FROM purchases p JOIN products pr ON p.product_id = pr.product_id)
WHERE r = 1
"""


def product_popularity(purchases: DataFrame) -> DataFrame:
    """Every product id bought with its purchase count, most bought first.

    A NULL product id forms one row with count 0. Ties are ordered by product
    id, NULL last.
    """
    return (purchases.groupBy("product_id")
            .agg(F.count("product_id").alias("times_purchased"))
            .orderBy(F.desc("times_purchased"), F.asc_nulls_last("product_id")))


PRODUCT_POPULARITY_SQL = """
SELECT product_id, CAST(COUNT(product_id) AS BIGINT) AS times_purchased
FROM purchases GROUP BY product_id
ORDER BY times_purchased DESC, product_id ASC NULLS LAST
"""


def product_buyers(purchases: DataFrame, product_id: int = 2) -> DataFrame:
    """How many times each customer bought ``product_id`` (``user_id, times_purchased``).

    The filter is pushed down into the Parquet scan.
    """
    return (purchases.where(F.col("product_id") == F.lit(product_id))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("times_purchased")))


PRODUCT_BUYERS_SQL = """
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS times_purchased
FROM purchases WHERE product_id = 2 GROUP BY user_id
"""


def best_seller(purchases: DataFrame) -> DataFrame:
    """One row: the product with most purchase rows, smallest id among equals."""
    counts = (purchases.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("__n")))
    return counts.orderBy(F.desc("__n"), F.asc("product_id")).limit(1).select("product_id")


def best_seller_buyers(purchases: DataFrame) -> DataFrame:
    """How many times each customer bought the overall best-selling product.

    ``user_id, product_id, times_purchased``. The best seller is found with a
    distributed top-1, never collected; being one row, it is broadcast.
    """
    best = F.broadcast(best_seller(purchases))
    return (purchases.join(best, "product_id")
            .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("times_purchased")))


BEST_SELLER_BUYERS_SQL = """
WITH best AS (
  SELECT product_id FROM purchases WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY COUNT(*) DESC, product_id LIMIT 1)
SELECT p.user_id, p.product_id, CAST(COUNT(*) AS BIGINT) AS times_purchased
FROM purchases p JOIN best b ON p.product_id = b.product_id
GROUP BY p.user_id, p.product_id
"""


def favourite_product(purchases: DataFrame) -> DataFrame:
    """Each customer's most-bought product or products, ties kept.

    ``user_id, product_id, times_purchased``. The window runs over per-customer
    product counts, so its partitions hold at most one row per product.
    """
    counts = (purchases.groupBy("user_id", "product_id")
              .agg(F.count("product_id").alias("times_purchased")))
    return top_with_ties(counts, ["user_id"], [F.desc("times_purchased")])


FAVOURITE_PRODUCT_SQL = """
SELECT user_id, product_id, times_purchased FROM (
  SELECT user_id, product_id, CAST(COUNT(product_id) AS BIGINT) AS times_purchased,
         RANK() OVER (PARTITION BY user_id ORDER BY COUNT(product_id) DESC) AS r
  FROM purchases GROUP BY user_id, product_id)
WHERE r = 1
"""


def first_purchase_as_member(purchases: DataFrame, members: DataFrame,
                             products: DataFrame) -> DataFrame:
    """What each member bought first on or after joining; ties all kept."""
    named = purchases.join(products.select("product_id", "product_name"), "product_id")
    return join_asof(named, members.select("user_id", "member_since"), "user_id", "purchase_date",
                     "member_since", direction="forward").select(_MEMBER_PURCHASE_COLUMNS)


FIRST_PURCHASE_AS_MEMBER_SQL = """
SELECT user_id, purchase_date, product_id, member_since, product_name FROM (
  SELECT p.user_id, p.purchase_date, p.product_id, m.member_since, pr.product_name,
         RANK() OVER (PARTITION BY p.user_id ORDER BY p.purchase_date) AS r
  FROM purchases p
  JOIN members m ON p.user_id = m.user_id AND p.purchase_date >= m.member_since
  JOIN products pr ON p.product_id = pr.product_id)
WHERE r = 1
"""


def last_purchase_before_membership(purchases: DataFrame, members: DataFrame,
                                    products: DataFrame) -> DataFrame:
    """What each member bought last on or before joining; ties all kept."""
    named = purchases.join(products.select("product_id", "product_name"), "product_id")
    return join_asof(named, members.select("user_id", "member_since"), "user_id", "purchase_date",
                     "member_since", direction="backward").select(_MEMBER_PURCHASE_COLUMNS)


LAST_PURCHASE_BEFORE_MEMBERSHIP_SQL = """
SELECT user_id, purchase_date, product_id, member_since, product_name FROM (
  SELECT p.user_id, p.purchase_date, p.product_id, m.member_since, pr.product_name,
         RANK() OVER (PARTITION BY p.user_id ORDER BY p.purchase_date DESC) AS r
  FROM purchases p
  JOIN members m ON p.user_id = m.user_id AND p.purchase_date <= m.member_since
  JOIN products pr ON p.product_id = pr.product_id)
WHERE r = 1
"""


def spend_before_membership(purchases: DataFrame, members: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Units and spend of each member up to and including the join day.

    ``user_id, total_orders, total_spent``.
    """
    days = join_theta(daily_spend(purchases, products), members.select("user_id", "member_since"),
                      "user_id", F.col("purchase_date") <= F.col("member_since"))
    return days.groupBy("user_id").agg(F.sum("units").alias("total_orders"),
                                       F.sum("spend").alias("total_spent"))


SPEND_BEFORE_MEMBERSHIP_SQL = """
SELECT p.user_id, CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(SUM(pr.price) AS BIGINT) AS total_spent
FROM purchases p
JOIN members m ON p.user_id = m.user_id AND p.purchase_date <= m.member_since
JOIN products pr ON p.product_id = pr.product_id
GROUP BY p.user_id
"""


def customer_product_points(purchases: DataFrame, products: DataFrame,
                            point_rules: DataFrame) -> DataFrame:
    """Reward points per customer and product: the points ledger.

    ``user_id, product_id, spend, spend_per_point, points``. Points are the
    pair's total spend divided by the product's rate, truncated toward zero at
    this grain (never per purchase). A product with no rule, a NULL rule or a
    rule of 0 earns 0 points; a NULL spend gives NULL points.
    """
    pairs = pair_units(purchases, products)
    rules = point_rules.select("product_id", "spend_per_point")
    spend, rate = F.col("spend"), F.col("spend_per_point")
    points = (F.when(spend.isNull(), F.lit(None).cast("bigint"))
              .when(rate.isNull() | (rate == 0), F.lit(0).cast("bigint"))
              .otherwise(integer_divide(spend, rate)))
    return (pairs.join(rules, "product_id", "left")
            .select("user_id", "product_id", "spend", "spend_per_point", points.alias("points")))


CUSTOMER_PRODUCT_POINTS_SQL = """
WITH pairs AS (
  SELECT p.user_id, p.product_id, CAST(SUM(pr.price) AS BIGINT) AS spend
  FROM purchases p JOIN products pr ON p.product_id = pr.product_id
  GROUP BY p.user_id, p.product_id)
SELECT pairs.user_id, pairs.product_id, pairs.spend, r.spend_per_point,
       CAST(CASE WHEN pairs.spend IS NULL THEN NULL
                 WHEN r.spend_per_point IS NULL OR r.spend_per_point = 0 THEN 0
                 ELSE pairs.spend // r.spend_per_point END AS BIGINT) AS points
FROM pairs LEFT JOIN point_rules r ON pairs.product_id = r.product_id
"""


def customer_points(purchases: DataFrame, products: DataFrame,
                    point_rules: DataFrame) -> DataFrame:
    """Total reward points of each customer (``user_id, total_points``)."""
    ledger = customer_product_points(purchases, products, point_rules)
    return ledger.groupBy("user_id").agg(F.sum("points").alias("total_points"))


CUSTOMER_POINTS_SQL = f"""
SELECT user_id, CAST(SUM(points) AS BIGINT) AS total_points
FROM ({CUSTOMER_PRODUCT_POINTS_SQL}) GROUP BY user_id
"""


def top_points_product(purchases: DataFrame, products: DataFrame,
                       point_rules: DataFrame) -> DataFrame:
    """The product or products that awarded the most points over all customers.

    Points are truncated per customer and product first, as in the ledger.
    ``product_id, total_points``; a NULL total ranks lowest.
    """
    ledger = customer_product_points(purchases, products, point_rules)
    totals = ledger.groupBy("product_id").agg(F.sum("points").alias("total_points"))
    return top_with_ties(totals, [], [F.desc_nulls_last("total_points")])


TOP_POINTS_PRODUCT_SQL = f"""
SELECT product_id, total_points FROM (
  SELECT product_id, CAST(SUM(points) AS BIGINT) AS total_points,
         RANK() OVER (ORDER BY SUM(points) DESC NULLS LAST) AS r
  FROM ({CUSTOMER_PRODUCT_POINTS_SQL}) GROUP BY product_id)
WHERE r = 1
"""


def _first_year_rows(purchases: DataFrame, members: DataFrame, products: DataFrame,
                     years: int = 1) -> DataFrame:
    """Purchases of known products inside the member's first ``years``.

    The members table is met by the distinct (customer, day) pairs, and the
    qualifying days are joined back to the purchases on (customer, day), so a
    customer with a large share of purchases is spread over many tasks.
    """
    date, since = F.col("purchase_date"), F.col("member_since")
    days = (purchases.where(date.isNotNull()).select("user_id", "purchase_date").distinct())
    qualifying = join_theta(days, members.select("user_id", "member_since"), "user_id",
                            (date >= since) & (date <= add_years(since, years)))
    return (purchases.join(qualifying, ["user_id", "purchase_date"])
            .join(products.select("product_id", "price"), "product_id"))


def first_year_points(purchases: DataFrame, members: DataFrame, products: DataFrame,
                      rate: float = 0.5, years: int = 1) -> DataFrame:
    """Points on every purchase in each member's first membership year.

    ``user_id, product_id, purchase_date, member_since, points`` with points =
    price times ``rate``, not truncated. The year runs from the join day to the
    same day a year later, both included (29 February maps to 28 February).
    """
    rows = _first_year_rows(purchases, members, products, years)
    return rows.select("user_id", "product_id", "purchase_date", "member_since",
                       (F.col("price") * F.lit(float(rate))).cast("double").alias("points"))


FIRST_YEAR_POINTS_SQL = """
SELECT p.user_id, p.product_id, p.purchase_date, m.member_since,
       CAST(pr.price * 0.5 AS DOUBLE) AS points
FROM purchases p
JOIN members m ON p.user_id = m.user_id AND p.purchase_date >= m.member_since
     AND p.purchase_date <= CAST(m.member_since + INTERVAL 1 YEAR AS DATE)
JOIN products pr ON p.product_id = pr.product_id
"""


def first_year_points_per_user(purchases: DataFrame, members: DataFrame, products: DataFrame,
                               rate: float = 0.5, years: int = 1) -> DataFrame:
    """Total first-year points per member, to compare who earned more.

    ``user_id, units, total_points``.
    """
    date, since = F.col("purchase_date"), F.col("member_since")
    days = join_theta(daily_spend(purchases, products), members.select("user_id", "member_since"),
                      "user_id", (date >= since) & (date <= add_years(since, years)))
    return days.groupBy("user_id").agg(
        F.sum("units").alias("units"),
        (F.sum("spend") * F.lit(float(rate))).cast("double").alias("total_points"))


FIRST_YEAR_POINTS_PER_USER_SQL = """
SELECT p.user_id, CAST(COUNT(*) AS BIGINT) AS units,
       CAST(SUM(pr.price) * 0.5 AS DOUBLE) AS total_points
FROM purchases p
JOIN members m ON p.user_id = m.user_id AND p.purchase_date >= m.member_since
     AND p.purchase_date <= CAST(m.member_since + INTERVAL 1 YEAR AS DATE)
JOIN products pr ON p.product_id = pr.product_id
GROUP BY p.user_id
"""


def ranked_transactions(purchases: DataFrame) -> DataFrame:
    """Every purchase with its rank in the customer's history, oldest first.

    ``user_id, purchase_date, product_id, rnk``; a NULL date ranks earliest,
    equal dates share a rank. One output row per input row.
    """
    ranked = rank_within(purchases, "user_id", "purchase_date", descending=False,
                         nulls_first=True, name="rnk")
    return ranked.select("user_id", "purchase_date", "product_id", "rnk")


RANKED_TRANSACTIONS_SQL = """
SELECT user_id, purchase_date, product_id,
       CAST(RANK() OVER (PARTITION BY user_id ORDER BY purchase_date ASC NULLS FIRST) AS BIGINT) AS rnk
FROM purchases
"""


def _membership_days(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """``user_id, purchase_date, __n, member_since`` per customer and day.

    ``__n`` counts the day's purchase rows; ``member_since`` is set when the
    day is on or after the customer's join day. Purchases meet the members
    table at this grain, one row per customer and calendar day, so a customer
    with a large share of all purchases brings few rows to the join. The
    inequality sits inside the outer join's condition, so days before joining
    survive with a NULL ``member_since``.
    """
    days = purchases.groupBy("user_id", "purchase_date").agg(F.count(F.lit(1)).alias("__n"))
    return join_theta(days, members.select("user_id", "member_since"), "user_id",
                      F.col("purchase_date") >= F.col("member_since"), how="left")


def _label_purchases(purchases: DataFrame, labelled_days: DataFrame) -> DataFrame:
    """Every purchase row with its day's ``member_since`` and ``rank_label``,
    joined back on (customer, day); a NULL day matches NULL."""
    days = labelled_days.select(F.col("user_id").alias("__u"), F.col("purchase_date").alias("__d"),
                                "member_since", "rank_label")
    cond = (purchases["user_id"] == days["__u"]) & purchases["purchase_date"].eqNullSafe(days["__d"])
    return (purchases.join(days, cond)
            .select("user_id", "purchase_date", "product_id", "member_since", "rank_label"))


def ranked_member_transactions(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase labelled 'NA' unless made as a member, else ranked by join date.

    ``user_id, purchase_date, product_id, member_since, rank_label``. Member
    purchases are ranked within the customer by ``member_since`` descending.
    A customer has a single join date, so every member purchase ranks '1';
    :func:`member_purchase_sequence` is the newest-first numbering.
    """
    days = _membership_days(purchases, members)
    label = F.when(F.col("member_since").isNotNull(), F.lit("1")).otherwise(F.lit("NA"))
    return _label_purchases(purchases, days.withColumn("rank_label", label))


RANKED_MEMBER_TRANSACTIONS_SQL = """
SELECT p.user_id, p.purchase_date, p.product_id, m.member_since,
       CASE WHEN m.member_since IS NULL THEN 'NA'
            ELSE CAST(RANK() OVER (PARTITION BY p.user_id ORDER BY m.member_since DESC NULLS LAST) AS VARCHAR)
       END AS rank_label
FROM purchases p
LEFT JOIN members m ON p.user_id = m.user_id AND p.purchase_date >= m.member_since
"""


def member_purchase_sequence(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase labelled 'NA' unless made as a member, else numbered
    newest first among the member's purchases (equal dates share a number)."""
    days = _membership_days(purchases, members).withColumn(
        "__member", F.col("member_since").isNotNull())
    later = (Window.partitionBy("user_id", "__member").orderBy(F.desc("purchase_date"))
             .rowsBetween(Window.unboundedPreceding, -1))
    rank = F.lit(1) + F.coalesce(F.sum("__n").over(later), F.lit(0))
    label = F.when(F.col("__member"), rank.cast("string")).otherwise(F.lit("NA"))
    return _label_purchases(purchases, days.withColumn("rank_label", label))


MEMBER_PURCHASE_SEQUENCE_SQL = """
WITH j AS (
  SELECT p.user_id, p.purchase_date, p.product_id, m.member_since
  FROM purchases p
  LEFT JOIN members m ON p.user_id = m.user_id AND p.purchase_date >= m.member_since)
SELECT user_id, purchase_date, product_id, member_since,
       CASE WHEN member_since IS NULL THEN 'NA'
            ELSE CAST(RANK() OVER (PARTITION BY user_id, member_since IS NULL
                                   ORDER BY purchase_date DESC) AS VARCHAR)
       END AS rank_label
FROM j
"""


def monthly_revenue(purchases: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    """Monthly units, revenue, distinct buyers and units bought as members.

    ``month, units, revenue, buyers, member_units``; only dated purchases of
    known products count. A join-day purchase counts as a member's.
    """
    days = join_theta(daily_spend(purchases, products), members.select("user_id", "member_since"),
                      "user_id", F.col("member_since") <= F.col("purchase_date"), how="left")
    zero = F.lit(0).cast("bigint")
    return (days.groupBy(F.trunc("purchase_date", "month").alias("month"))
            .agg(F.sum("units").alias("units"),
                 F.coalesce(F.sum("spend"), zero).alias("revenue"),
                 F.count_distinct("user_id").cast("bigint").alias("buyers"),
                 F.coalesce(F.sum(F.when(F.col("member_since").isNotNull(), F.col("units"))), zero)
                 .alias("member_units")))


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', p.purchase_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS units,
       CAST(COALESCE(SUM(pr.price), 0) AS BIGINT) AS revenue,
       CAST(COUNT(DISTINCT p.user_id) AS BIGINT) AS buyers,
       CAST(COUNT(m.user_id) AS BIGINT) AS member_units
FROM purchases p
JOIN products pr ON p.product_id = pr.product_id
LEFT JOIN members m ON p.user_id = m.user_id AND m.member_since <= p.purchase_date
WHERE p.purchase_date IS NOT NULL
GROUP BY 1
"""


def member_spend_before_after(purchases: DataFrame, members: DataFrame,
                              products: DataFrame) -> DataFrame:
    """Each member's units and spend up to joining beside those from joining on.

    ``user_id, member_since, units_before, spend_before, units_after,
    spend_after``. A join-day purchase is in both halves.
    """
    days = daily_spend(purchases, products).join(
        members.where(F.col("member_since").isNotNull()).select("user_id", "member_since"), "user_id")
    before = F.col("purchase_date") <= F.col("member_since")
    after = F.col("purchase_date") >= F.col("member_since")
    zero = F.lit(0).cast("bigint")

    def total(side, col):
        return F.coalesce(F.sum(F.when(side, F.col(col))), zero)

    return days.groupBy("user_id", "member_since").agg(
        total(before, "units").alias("units_before"), total(before, "spend").alias("spend_before"),
        total(after, "units").alias("units_after"), total(after, "spend").alias("spend_after"))


MEMBER_SPEND_BEFORE_AFTER_SQL = """
SELECT p.user_id, m.member_since,
       CAST(COUNT(*) FILTER (WHERE p.purchase_date <= m.member_since) AS BIGINT) AS units_before,
       CAST(COALESCE(SUM(pr.price) FILTER (WHERE p.purchase_date <= m.member_since), 0) AS BIGINT) AS spend_before,
       CAST(COUNT(*) FILTER (WHERE p.purchase_date >= m.member_since) AS BIGINT) AS units_after,
       CAST(COALESCE(SUM(pr.price) FILTER (WHERE p.purchase_date >= m.member_since), 0) AS BIGINT) AS spend_after
FROM purchases p
JOIN products pr ON p.product_id = pr.product_id
JOIN members m ON p.user_id = m.user_id
WHERE p.purchase_date IS NOT NULL AND m.member_since IS NOT NULL
GROUP BY p.user_id, m.member_since
"""


def product_revenue(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per product on file: units sold, distinct buyers and revenue at list price.

    ``product_id, product_name, price, units, buyers, revenue``; products never
    bought have 0 units and buyers.
    """
    sold = (purchases.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.count_distinct("user_id").cast("bigint").alias("buyers")))
    zero = F.lit(0).cast("bigint")
    units = F.coalesce("units", zero)
    return (products.join(sold, "product_id", "left")
            .select("product_id", "product_name", "price", units.alias("units"),
                    F.coalesce("buyers", zero).alias("buyers"),
                    (F.col("price") * units).alias("revenue")))


PRODUCT_REVENUE_SQL = """
WITH sold AS (
  SELECT product_id, COUNT(*) AS units, COUNT(DISTINCT user_id) AS buyers
  FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT pr.product_id, pr.product_name, pr.price,
       CAST(COALESCE(s.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(s.buyers, 0) AS BIGINT) AS buyers,
       CAST(pr.price * COALESCE(s.units, 0) AS BIGINT) AS revenue
FROM products pr LEFT JOIN sold s ON pr.product_id = s.product_id
"""


def longest_visit_streak(purchases: DataFrame) -> DataFrame:
    """Each customer's longest run of consecutive purchase days.

    ``user_id, streak_start, streak_days``; among equally long runs, the
    earliest. Gaps-and-islands over the distinct (customer, day) pairs: a day's
    ordinal minus its row number is constant within a run. The window holds
    one row per distinct day of a customer, which the calendar bounds.
    """
    days = purchases.where(F.col("purchase_date").isNotNull()).select(
        "user_id", "purchase_date").distinct()
    order = Window.partitionBy("user_id").orderBy("purchase_date")
    island = (F.date_diff("purchase_date", F.lit("1970-01-01").cast("date"))
              - F.row_number().over(order))
    runs = (days.withColumn("__island", island).groupBy("user_id", "__island")
            .agg(F.min("purchase_date").alias("start"), F.count(F.lit(1)).alias("days")))
    longest_first = F.struct((-F.col("days")).alias("neg_days"), F.col("start").alias("start"))
    best = runs.groupBy("user_id").agg(F.min(longest_first).alias("b"))
    return best.select("user_id", F.col("b.start").alias("streak_start"),
                       (-F.col("b.neg_days")).cast("bigint").alias("streak_days"))


LONGEST_VISIT_STREAK_SQL = """
WITH d AS (SELECT DISTINCT user_id, purchase_date FROM purchases WHERE purchase_date IS NOT NULL),
runs AS (
  SELECT user_id, MIN(purchase_date) AS start, COUNT(*) AS days FROM (
    SELECT user_id, purchase_date,
           date_diff('day', DATE '1970-01-01', purchase_date)
             - ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY purchase_date) AS island
    FROM d) GROUP BY user_id, island)
SELECT user_id, start AS streak_start, CAST(days AS BIGINT) AS streak_days FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY days DESC, start) AS r FROM runs)
WHERE r = 1
"""


def membership_lag(members: DataFrame, app_users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Days from sign-up and from first purchase to joining, per member.

    ``user_id, member_since, signup_date, first_purchase_date,
    days_signup_to_join, days_first_purchase_to_join``; negative when the
    member joined first, NULL when a date is missing.
    """
    firsts = (purchases.where(F.col("purchase_date").isNotNull()).groupBy("user_id")
              .agg(F.min("purchase_date").alias("first_purchase_date")))
    rows = (members.select("user_id", "member_since")
            .join(app_users.select("user_id", "signup_date"), "user_id", "left")
            .join(firsts, "user_id", "left"))
    return rows.select(
        "user_id", "member_since", "signup_date", "first_purchase_date",
        F.date_diff("member_since", "signup_date").cast("bigint").alias("days_signup_to_join"),
        F.date_diff("member_since", "first_purchase_date").cast("bigint")
        .alias("days_first_purchase_to_join"))


MEMBERSHIP_LAG_SQL = """
WITH firsts AS (
  SELECT user_id, MIN(purchase_date) AS first_purchase_date
  FROM purchases WHERE purchase_date IS NOT NULL GROUP BY user_id)
SELECT m.user_id, m.member_since, u.signup_date, f.first_purchase_date,
       CAST(date_diff('day', u.signup_date, m.member_since) AS BIGINT) AS days_signup_to_join,
       CAST(date_diff('day', f.first_purchase_date, m.member_since) AS BIGINT) AS days_first_purchase_to_join
FROM members m
LEFT JOIN app_users u ON m.user_id = u.user_id
LEFT JOIN firsts f ON m.user_id = f.user_id
"""


def signup_retention(app_users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Share of each sign-up month's users who buy in each month from then on.

    ``cohort_month, months_since, cohort_users, active_users, retention``. Purchases
    are reduced to one row per customer and month before they meet the users, so a
    customer with many purchases brings few rows to the join.
    """
    users = (app_users.where(F.col("signup_date").isNotNull())
             .select("user_id", F.trunc("signup_date", "month").alias("cohort_month")))
    months = (purchases.where(F.col("purchase_date").isNotNull())
              .select("user_id", F.trunc("purchase_date", "month").alias("month")).distinct())
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.join(users, "user_id").where(F.col("month") >= F.col("cohort_month"))
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


SIGNUP_RETENTION_SQL = """
WITH users AS (
  SELECT user_id, date_trunc('month', signup_date) AS cohort_month,
         COUNT(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_users
  FROM app_users WHERE signup_date IS NOT NULL)
SELECT CAST(cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort_month, date_trunc('month', purchase_date)) AS INT) AS months_since,
       cohort_users, COUNT(DISTINCT p.user_id) AS active_users,
       COUNT(DISTINCT p.user_id) / cohort_users AS retention
FROM users u JOIN purchases p ON u.user_id = p.user_id
WHERE date_trunc('month', purchase_date) >= cohort_month
GROUP BY 1, 2, 3
"""


# --- The standing purchases table ---------------------------------------------

PURCHASE_COLUMNS = "user_id bigint, purchase_date date, product_id bigint"


def purchases_by_month(purchases: DataFrame, added: str = "newcomer_purchases") -> DataFrame:
    """Rows of a purchases table per month: ``purchase_month, old_rows, added_rows, total_rows``.

    ``added_rows`` are those whose ``source`` is ``added``. Undated purchases have a row of their own.
    """
    new = F.col("source") == added
    return purchases.groupBy(F.trunc("purchase_date", "month").alias("purchase_month")).agg(
        F.count_if(~new).cast("bigint").alias("old_rows"), F.count_if(new).cast("bigint").alias("added_rows"),
        F.count(F.lit(1)).alias("total_rows"))


APPEND_NEWCOMER_PURCHASES_SQL = """
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month,
       CAST(COUNT(*) FILTER (WHERE NOT new) AS BIGINT) AS old_rows,
       CAST(COUNT(*) FILTER (WHERE new) AS BIGINT) AS added_rows, CAST(COUNT(*) AS BIGINT) AS total_rows
FROM (SELECT purchase_date, false AS new FROM purchases
      UNION ALL SELECT purchase_date, true FROM newcomer_purchases) GROUP BY 1
"""
