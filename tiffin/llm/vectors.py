"""Vectors that point nearly the same way, found through a product-quantised index.

Vectors are scaled to length 1 and dealt to inverted lists, one for each of the coarse
centroids. In its list a vector is stored as the codes of its residual, one per subspace, and
with the distance between it and what the codes say. A query reads its distances to coded
vectors off a table, and those that may be close enough are compared exactly.

How many lists a query visits isn't fixed. Of two vectors in different lists, at least one
lies within half their distance of the plane between the lists' centroids. So no link is
missed if each vector visits all lists whose plane is that near. Vectors far from their
centroid may leave out planes that a step in a random direction hardly ever reaches. The codes lose
nothing: a table distance is wrong by no more than the stored distance.

Near the centroid of a list, all vectors are linked with each other, by the triangle
inequality. They are counted, not compared, so that a large group of near copies costs no
more than its size. Other large lists are cut into blocks, and blocks are compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.scratch import saved
from tiffin.operators.graph import connected_components

#: The index is fitted on the vectors with the smallest hashes: so many, or fewer of many dimensions.
SAMPLE_ROWS, SAMPLE_NUMBERS = 1 << 15, 1 << 22
MOST_LISTS = 1 << 12
SUBSPACE, CODEWORDS, ROUNDS = 8, 256, 10
#: Vectors and queries compared by one task at once, and queries whose distances are held at once.
BLOCK, QUERIES = 1 << 13, 1 << 8
#: Planes are taken as near up to this many standard deviations of a random step across them.
DEVIATIONS = 4.0
#: Room for rounding, where a bound decides.
SLACK = 1e-6


def _centres(points: np.ndarray, number: int) -> np.ndarray:
    """Centroids by k-means, started from evenly spread rows; those that lose all points stay."""
    centres = points[np.linspace(0, len(points) - 1, number).astype(int)].copy()
    for _ in range(ROUNDS):
        nearest = _nearest(points, centres)
        counts = np.bincount(nearest, minlength=number)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1), 0)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([np.argmin(_squares(points[at:at + BLOCK], centres), 1) for at in range(0, len(points), BLOCK)])


class Index:
    """Coarse centroids and the codewords of each subspace of the residuals."""

    def __init__(self, sample: np.ndarray, lists: int, reach: float):
        self.reach = reach  # the largest distance of linked vectors
        centres = _centres(sample, max(1, min(lists, len(sample))))
        order = np.argsort(-np.bincount(_nearest(sample, centres), minlength=len(centres)), kind="stable")
        kept: list[int] = []
        for k in order:  # one centroid for each dense spot
            if not kept or _squares(centres[k:k + 1], centres[kept]).min() > (reach / 2) ** 2:
                kept.append(int(k))
        self.centres = centres[kept]
        rest = sample - self.centres[_nearest(sample, self.centres)]
        self.parts = [slice(at, at + SUBSPACE) for at in range(0, sample.shape[1], SUBSPACE)]
        self.words = [_centres(rest[:, part], min(CODEWORDS, len(rest))) for part in self.parts]
        between = np.sqrt(_squares(self.centres, self.centres))
        np.fill_diagonal(between, np.inf)
        self.between = np.maximum(between, SLACK)
        #: The share of a step in a random direction that crosses a plane.
        self.crossing = min(1.0, DEVIATIONS / np.sqrt(sample.shape[1]))

    def place(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """The list of each point, its distance to the centroid, and the other lists that it visits."""
        squares = _squares(points, self.centres)
        own = np.argmin(squares, 1)
        least = squares[np.arange(len(points)), own]
        near = self.reach / 2 * np.where(least <= (2 * self.reach + SLACK) ** 2, 1, self.crossing) + SLACK
        visits = (squares - least[:, None]) / (2 * self.between[own]) <= near[:, None]
        visits[np.arange(len(points)), own] = False
        return own, np.sqrt(least), [np.flatnonzero(row) for row in visits]

    def encode(self, points: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of points of list ``number``, and their distances from what the codes say."""
        rest = points - self.centres[number]
        codes = np.stack([_nearest(rest[:, part], words) for part, words in zip(self.parts, self.words, strict=True)], 1)
        said = np.concatenate([words[codes[:, k]] for k, words in enumerate(self.words)], 1)
        return codes, np.sqrt(((rest - said) ** 2).sum(1))

    def distances(self, queries: np.ndarray, codes: np.ndarray, number: int) -> np.ndarray:
        """Distances of plain queries to coded points of list ``number``, by table look-up."""
        rest = queries - self.centres[number]
        total = np.zeros((len(queries), len(codes)))
        for k, (part, words) in enumerate(zip(self.parts, self.words, strict=True)):
            total += _squares(rest[:, part], words)[:, codes[:, k]]
        return np.sqrt(total)


def _join(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``roots`` (the smallest member known of each one's component) with more pairs linked."""
    while True:
        low, high = np.minimum(roots[left], roots[right]), np.maximum(roots[left], roots[right])
        apart = low < high
        if not apart.any():
            return roots
        np.minimum.at(roots, high[apart], low[apart])
        while (further := roots[roots]).tolist() != roots.tolist():
            roots = further


def _unit(vectors: pd.Series, dimension: int) -> np.ndarray:
    """Vectors scaled to length 1, short ones padded with zeros."""
    points = np.zeros((len(vectors), dimension))
    for k, values in enumerate(vectors):
        points[k, :len(values)] = values
    points /= np.abs(points).max(1, keepdims=True)  # else very small or large ones have no length
    return points / np.sqrt((points ** 2).sum(1, keepdims=True))


def link_vectors(vectors: DataFrame, least_cosine: float = 0.95, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Two rows are linked if the cosine of their vectors, in double precision, is at least
    ``least_cosine``. ``n_links`` counts a row's links, ``component_id`` is the smallest id that
    can be reached by links, its own included, and ``kept`` marks the rows that have it.
    Vectors that are null, empty or zero, or hold a null, NaN or infinity, link with nothing, nor
    do vectors of different lengths with each other. Rows with equal vectors are linked, also
    if their ids are equal or null; a null id is reached only where there is no other. Other columns are ignored.

    A link can be missed only between different lists, if both vectors are further from their
    centroids than linked vectors can be from each other, and the step between them is mostly
    across the plane between the lists. Fewer than 1 in 10,000 random steps are; in 16 or fewer dimensions none is missed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + 0.0)))  # -0.0 becomes 0.0
    points = saved(rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
                   .withColumn("node", F.monotonically_increasing_id()), "vectors")
    total, dimension = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not total:
        return alone.withColumn("kept", F.lit(True))
    fitted = points.select("vector").orderBy(F.xxhash64("vector")).limit(max(1, min(SAMPLE_ROWS, SAMPLE_NUMBERS // dimension))).toPandas()
    reach = float(np.sqrt(2 - 2 * least_cosine))
    shared = spark.sparkContext.broadcast(Index(_unit(fitted["vector"], dimension), min(MOST_LISTS, int(total ** 0.5)), reach))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, away, visits = shared.value.place(_unit(batch["vector"], dimension))
            yield batch.assign(own=own, core=away <= reach / 2 - SLACK, visits=visits)

    placed = saved(points.mapInPandas(place, "vector array<double>, least long, copies long, node long, own int, core boolean, "
                                             "visits array<int>"), "placed-vectors")
    # Near copies around a centroid are linked without a comparison, if they have the same length.
    cores = placed.where("core").groupBy("own", F.size("vector").alias("size")).agg(
        F.sum("copies").alias("inside"), F.min("node").alias("first"))
    in_core = placed.where("core").select("node", "own", F.size("vector").alias("size"), "copies").join(cores, ["own", "size"])

    # Each list is compared with its visitors: vectors of other lists, and its own outside the core.
    guests = placed.withColumn("list", F.explode(F.when(F.col("core"), F.col("visits")).otherwise(F.array_append("visits", F.col("own")))))
    parts = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    sizes = (placed.groupBy(F.col("own").alias("list")).agg(F.count("*").alias("members"))
             .join(guests.groupBy("list").agg(F.count("*").alias("guests")), "list")
             .select("list", parts("members").alias("m"), parts("guests").alias("g")))
    block = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["list", "node", "vector", "copies", "own", "core", "visits"]
    met = (placed.withColumn("list", F.col("own")).join(sizes, "list").select(*columns, F.lit(False).alias("guest"), block("m").alias("i"), every("g").alias("j"))
           .unionByName(guests.join(sizes, "list").select(*columns, F.lit(True).alias("guest"), every("m").alias("i"), block("g").alias("j"))))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        index, number = shared.value, int(group["list"].iloc[0])
        group = group.sort_values(["guest", "node"], ignore_index=True)
        node, copies, own, core = (group[name].to_numpy() for name in ("node", "copies", "own", "core"))
        size, unit = group["vector"].map(len).to_numpy(), _unit(group["vector"], dimension)
        members = int((~group["guest"]).sum())
        if members in (0, len(group)):
            return pd.DataFrame({"node": [], "links": [], "root": []})
        codes, error = index.encode(unit[:members], number)
        # A pair whose two vectors visit each other's list counts in the lower one only.
        homes = np.unique(own[members:])
        returned = np.zeros((int(homes.max()) + 1, members), bool)
        for k, visits in enumerate(group["visits"][:members]):
            returned[[v for v in visits if v < len(returned)], k] = True
        links, roots = np.zeros(len(group), np.int64), np.arange(len(group))
        for at in range(members, len(group), QUERIES):
            guests = np.arange(at, min(at + QUERIES, len(group)))
            close = index.distances(unit[guests], codes, number) <= reach + error + SLACK
            x, y = np.nonzero(close)
            x = guests[x]
            here = own[x] == number
            once = np.where(here, core[y] | (node[x] < node[y]), ~returned[own[x], y] | (number < own[x]))
            x, y = x[once & (size[x] == size[y])], y[once & (size[x] == size[y])]
            cosine = np.concatenate([np.einsum("ij,ij->i", unit[x[k:k + BLOCK]], unit[y[k:k + BLOCK]]) for k in range(0, len(x), BLOCK)] or [[]])
            x, y = x[cosine >= least_cosine], y[cosine >= least_cosine]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            roots = _join(roots, x, y)
        found = links > 0
        return pd.DataFrame({"node": node[found], "links": links[found], "root": node[roots[found]]})

    compared = saved(met.groupBy("list", "i", "j").applyInPandas(compare, "node long, links long, root long"), "vector-links")
    edges = saved(compared.select("node", "root").unionByName(in_core.select("node", F.col("first").alias("root")))
                  .where("node != root").distinct(), "vector-edges")
    components = connected_components(edges, points, "node", "root", "node")
    counts = (compared.select("node", "links").unionByName(in_core.select("node", (F.col("inside") - F.col("copies")).alias("links")))
              .groupBy("node").agg(F.sum("links").alias("links")))
    named = points.join(components, points["node"] == components["id"]).select("node", "vector", "copies", "least", "component")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    result = named.join(least, "component").join(counts, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.where("vector is not null").join(result, "vector").select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
