"""Relational building blocks shared by the analyses.

Per-customer ranks and "first/last row" picks are the core of several loyalty
questions. A window partitioned by customer would put all of one customer's
rows into a single task, and a single account can hold a tenth of all rows.
The operators here therefore reduce first: they aggregate to one row per
(customer, value) with partial aggregation on the map side, rank or pick on
that small table, and join the answer back on the composite key, which hashes
a hot customer's rows over many partitions.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group is large when it has more than one part in this many of all rows.
LARGE_GROUPS = 1000


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _join_back(df: DataFrame, keys: DataFrame, by: list[str], col: str, key_col: str) -> DataFrame:
    """Rows of ``df`` whose (by, col) matches a row of ``keys`` (NULL matches NULL)."""
    renamed = keys.select(*[F.col(b).alias(f"__k_{b}") for b in by], F.col(key_col).alias("__k_val"),
                          *[c for c in keys.columns if c not in by and c != key_col])
    cond = [df[b].eqNullSafe(renamed[f"__k_{b}"]) for b in by] + [df[col].eqNullSafe(renamed["__k_val"])]
    out = df.join(renamed, cond, "inner")
    return out.drop(*[f"__k_{b}" for b in by], "__k_val")


def rows_at_extreme(df: DataFrame, by, col: str, pick: str = "min",
                    nulls_lowest: bool = True) -> DataFrame:
    """All rows of each ``by`` group holding the group's lowest (or highest) ``col``.

    Ties are kept, identical rows included: this is ``RANK() = 1``. With
    ``nulls_lowest`` a NULL is lower than any value, so ``pick='min'`` returns
    a group's NULL rows when it has any, and ``pick='max'`` returns them only
    when every value is NULL. Without it, NULL rows are never picked unless all
    are NULL.
    """
    by = _as_list(by)
    value = F.col(col)
    if pick == "min":
        best = F.min(value)
        if nulls_lowest:
            best = F.when(F.max(value.isNull()), F.lit(None)).otherwise(best)
    elif pick == "max":
        best = F.max(value)
        if not nulls_lowest:
            best = F.when(F.max(value.isNull()), F.lit(None)).otherwise(best)
    else:
        raise ValueError("pick must be 'min' or 'max'")
    keys = df.groupBy(*by).agg(best.alias("__best"))
    return _join_back(df, keys, by, col, "__best")


def rank_within(df: DataFrame, by, col: str, descending: bool = False,
                nulls_first: bool = True, name: str = "rnk") -> DataFrame:
    """Add ``RANK() OVER (PARTITION BY by ORDER BY col)`` to every row of ``df``.

    The rank is one plus the number of the group's rows that sort strictly
    before the row; equal values share a rank and the next rank skips.

    Most groups are ranked by a window, which shuffles each row once. A group with
    more than a thousandth of all rows would weigh on one task there; there are
    under a thousand of these at any size. Their ranks are computed from
    per-(group, value) counts, so the window only sees distinct values, and joined
    back. ``df`` is read twice, and twice more when there are such groups.
    """
    by = _as_list(by)
    value = F.col(col)
    if descending:
        order = value.desc_nulls_first() if nulls_first else value.desc_nulls_last()
    else:
        order = value.asc_nulls_first() if nulls_first else value.asc_nulls_last()
    in_order = Window.partitionBy(*by).orderBy(order)

    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    large = F.broadcast(sizes.where(F.col("__n") * LARGE_GROUPS > sizes.agg(F.sum("__n")).scalar())
                        .select(*[F.col(b).alias(f"__k_{b}") for b in by]))
    is_large = [df[b].eqNullSafe(large[f"__k_{b}"]) for b in by]
    others = df.join(large, is_large, "left_anti").withColumn(name, F.rank().over(in_order).cast("bigint"))

    rows = df.join(large, is_large, "left_semi")
    counts = rows.groupBy(*by, col).agg(F.count(F.lit(1)).alias("__n"))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*by, col, (F.lit(1) + F.coalesce(F.sum("__n").over(before), F.lit(0)))
                          .cast("bigint").alias(name))
    return others.unionByName(_join_back(rows, ranks, by, col, col))


def top_with_ties(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int = 1) -> DataFrame:
    """Rows whose ``RANK()`` within ``by`` (or globally, if ``by`` is empty) is at most ``k``.

    Intended for already-reduced tables (one row per group and item). With a
    literal bound Spark inserts a per-partition group limit before the shuffle.
    """
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn("__rnk", F.rank().over(window)).where(F.col("__rnk") <= k).drop("__rnk")


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """At most ``k`` rows in ``order`` (``TOP k``). Give ``order`` a unique
    tie-break so the result repeats; Spark runs it as a per-partition top-k."""
    return df.orderBy(*order).limit(k)


def join_theta(facts: DataFrame, anchors: DataFrame, on: str, condition: Column,
               how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` plus an inequality (for example a date on or after
    an anchor date). The equality keeps it a hash or sort-merge join; the
    inequality is evaluated as the join's residual condition."""
    return facts.join(anchors, (facts[on] == anchors[on]) & condition, how).drop(anchors[on])


def join_asof(facts: DataFrame, anchors: DataFrame, on: str, time: str, anchor: str,
              direction: str = "forward") -> DataFrame:
    """For each key, the facts nearest its anchor, with the anchor's columns.

    ``forward`` keeps the earliest facts on or after the anchor, ``backward``
    the latest on or before it; ties at that time are all kept. The facts are
    first reduced to their distinct (key, time) pairs, which meet the anchors
    in an equi-join with the inequality as residual condition; the nearest
    time per key is picked on that small table and joined back to the facts on
    (key, time). A key with many facts is therefore never held in one task.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    forward = direction == "forward"
    cond = F.col(time) >= F.col(anchor) if forward else F.col(time) <= F.col(anchor)
    times = facts.where(F.col(time).isNotNull()).select(on, time).distinct()
    nearest = rows_at_extreme(join_theta(times, anchors, on, cond), on, time,
                              pick="min" if forward else "max")
    return facts.join(nearest, [on, time])


def stacked(on: str, *tables: DataFrame) -> DataFrame:
    """The rows of all ``tables`` with a known ``on``, to group them by ``on`` together.

    A column that a table lacks is NULL there, and aggregates skip NULLs, so each figure is that
    of its own table; a count of 0 or a NULL extreme tells that a table has no row for the key. A task
    then holds one hash table. Grouping each table by itself and joining the results holds
    one for each, and a sorted copy of both.
    """
    rows = functools.reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), tables)
    return rows.where(F.col(on).isNotNull())


def ratio_truncated(total: Column, count: Column) -> Column:
    """``total / count`` truncated toward zero; NULL when count is 0."""
    return F.call_function("div", total, F.nullif(count, F.lit(0)))
