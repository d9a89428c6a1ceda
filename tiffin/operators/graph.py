"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
pair of aggregations and joins over the edge list; the number of rounds grows
with the logarithm of the component size rather than with its diameter. At the
end every vertex points straight at the smallest vertex of its component.

No group is ever collected into one task: per-vertex minima are ordinary
aggregates with partial aggregation, so a hub vertex with millions of edges is
reduced on the map side. Lineage is cut with a reliable checkpoint each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import shared_dir


def _oriented(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Each undirected edge once, as (u, v) with u > v; self-loops dropped."""
    return (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
            .select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
            .distinct())


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("u").agg(F.min("v").alias("m"))
    leaves = (e.join(low, "u").where(F.col("v") != F.col("m"))
              .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return leaves.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every vertex has at most one edge to a smaller vertex and no
    vertex has edges both to and from smaller vertices: each component is then
    a star around its smallest vertex, and the rounds are done."""
    ends = (e.select(F.col("u").alias("x"), F.lit(1).alias("down"), F.lit(0).alias("up"))
            .unionByName(e.select(F.col("v").alias("x"), F.lit(0).alias("down"), F.lit(1).alias("up"))))
    degrees = ends.groupBy("x").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    bad = degrees.where((F.col("down") > 1) | ((F.col("down") > 0) & (F.col("up") > 0)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         src: str = "src", dst: str = "dst", vertex: str = "id") -> DataFrame:
    """``id, component`` where component is the smallest id of the vertex's component.

    ``vertices`` (column ``vertex``) adds isolated vertices, which form their
    own component; without it the vertices are those named by the edges.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    e = _oriented(edges, src, dst).checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint()
    pointers = e.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "id")
    named = (edges.select(F.col(src).alias("id")).unionByName(edges.select(F.col(dst).alias("id"))))
    if vertices is not None:
        named = named.unionByName(vertices.select(F.col(vertex).alias("id")))
    ids = named.where(F.col("id").isNotNull()).distinct()
    return (ids.join(pointers, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
