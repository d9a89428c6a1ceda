"""Near-duplicate documents by ProbMinHash over weighted five-word shingles.

A shingle's weight is how often the text has it. ProbMinHash lets every shingle arrive by a
Poisson process whose rate is its weight; each arrival goes to a random slot of the signature,
and the first one keeps the slot. A shingle is dropped as soon as it can't win any slot. Two
signatures agree in a slot with the texts' probability Jaccard similarity, which is what
is banded here and computed exactly for each candidate.

Copies of a text are one node, so they never meet as pairs. Where many texts share a band, each
is compared with the most central one (a text that many others resemble) and not with
all of them. Only texts that are not like it are compared with the others of that band, in
blocks of bounded size; the others are copied once for each block of those, so a single unlike text adds
little. Links between texts give the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.scratch import saved
from tiffin.llm.words import folded_words, mix, runs
from tiffin.operators.graph import connected_components

SHINGLE_WORDS = 5
SLOTS, BAND_SLOTS = 128, 4
BANDS = SLOTS // BAND_SLOTS
#: Members of a band that are compared with each other in one step, and characters of their texts.
BLOCK, BLOCK_CHARACTERS = 1024, 16 << 20
#: Shingles whose arrivals are worked on at once.
BATCH_SHINGLES = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending, and their counts; a short text is one shingle."""
    words = folded_words(text)
    if not len(words):
        return words, np.empty(0, np.int64)
    return np.unique(runs(words, min(SHINGLE_WORDS, len(words))), return_counts=True)


def signatures(shingles: np.ndarray, weights: np.ndarray, owner: np.ndarray, documents: int) -> np.ndarray:
    """ProbMinHash signatures, one row of SLOTS hashes per document.

    ``owner`` numbers the document of each shingle. All shingles' first arrivals are worked
    on together, then the second ones of those still in play, and so on.
    """
    best, held = np.full(documents * SLOTS, np.inf), np.zeros(documents * SLOTS, np.uint64)
    limit, time, turn = np.full(documents, np.inf), np.zeros(len(shingles)), 0
    while len(shingles):
        draw = mix(shingles + np.uint64(turn * int(_STEP) % (1 << 64)))
        turn += 1
        time = time - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0 ** -53) / weights
        cell = owner * SLOTS + (draw & np.uint64(SLOTS - 1)).astype(np.int64)
        np.minimum.at(best, cell, time)
        won = best[cell] == time
        held[cell[won]] = shingles[won]
        playing = np.unique(owner)
        limit[playing] = best.reshape(-1, SLOTS)[playing].max(axis=1)
        on = time < limit[owner]
        shingles, weights, owner, time = shingles[on], weights[on], owner[on], time[on]
    return held.reshape(-1, SLOTS)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two sets of weighted shingles; 0 if either is empty."""
    shared, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    x, y = a[1][in_a].astype(float), b[1][in_b].astype(float)
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # For a shingle of ratio r: those of a larger ratio count by their weight in a, others by b.
    from_a = (x.sum() - np.cumsum(x) + a[1].sum() - x.sum()) / x
    from_b = (np.cumsum(y) + b[1].sum() - y.sum()) / y
    return float((1 / (from_a + from_b)).sum())


class _Similarities:
    """Exact similarities within a group of texts, one against many at a time."""

    def __init__(self, shingled: list[tuple[np.ndarray, np.ndarray]]):
        self.shingled = shingled
        every, weights = np.concatenate([x for x, _ in shingled]), np.concatenate([w for _, w in shingled])
        order = np.argsort(every, kind="stable")
        self.every, self.weights = every[order], weights[order]
        self.owner = np.repeat(np.arange(len(shingled)), [len(x) for x, _ in shingled])[order]
        self.totals = np.array([w.sum() for _, w in shingled])

    def alike(self, k: int, others: np.ndarray, threshold: float) -> np.ndarray:
        """Whether text ``k`` has at least ``threshold`` similarity to each of ``others``."""
        if not len(others):
            return np.empty(0, bool)
        shingles, weights = self.shingled[k]
        starts, ends = (np.searchsorted(self.every, shingles, side) for side in ("left", "right"))
        lengths = ends - starts
        at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        weights, owner, other_weights = np.repeat(weights, lengths), self.owner[at], self.weights[at]
        # No similarity exceeds what the shared shingles make up of either text.
        most = np.minimum(weights / self.totals[k], other_weights / self.totals[owner])
        shared, unequal, most = (np.bincount(owner, x, len(self.totals))[others] for x in (weights, weights != other_weights, most))
        found = shared / (self.totals[k] + self.totals[others] - shared) >= threshold
        for x in np.flatnonzero(unequal):  # the short form holds if shared shingles weigh the same in both
            found[x] = most[x] >= threshold - 1e-9 and probability_jaccard(self.shingled[k], self.shingled[others[x]]) >= threshold
        return found


def sketch_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, content, size, bands``: ``content`` is null for a text without words, ``size`` counts characters."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, at = batch["id"].astype("Int64"), batch["text"].tolist(), 0
            while at < len(texts):
                found, content, size, start = [], [], 0, at
                while at < len(texts) and size < BATCH_SHINGLES:
                    words = folded_words(texts[at])
                    found.append(weighted_shingles(texts[at]))
                    content.append(xxhash.xxh3_128_digest(words.tobytes()) if len(words) else None)
                    size, at = size + len(found[-1][0]), at + 1
                owner = np.repeat(np.arange(len(found)), [len(x) for x, _ in found])
                held = signatures(np.concatenate([x for x, _ in found]), np.concatenate([w for _, w in found]),
                                  owner, len(found))
                bands = np.zeros((len(found), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for k in range(BAND_SLOTS):
                    bands = mix(bands * _STEP + held[:, k::BAND_SLOTS])
                yield pd.DataFrame({"id": ids[start:at].to_numpy(), "content": content,
                                    "size": [len(text or "") for text in texts[start:at]],
                                    "bands": list(bands.view(np.int64))})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(sketch, "id long, content binary, size long, bands array<long>")


def _central_links(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: texts that are similar enough to the central text ``b`` of one of their bands."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingled = lru_cache(64)(weighted_shingles)
        for batch in batches:
            alike = [probability_jaccard(shingled(x), shingled(y)) >= threshold - 1e-9
                     for x, y in zip(batch["text_a"], batch["text_b"], strict=True)]
            yield batch.loc[alike, ["a", "b"]]

    pairs = members.where("id != center").select(F.col("id").alias("a"), F.col("center").alias("b")).distinct()
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInPandas(compare, "a long, b long"))


def comparison_groups(members: DataFrame, linked: DataFrame) -> DataFrame:
    """``id, band, block, asker, like, asks, listed``: which members of a band meet in which group.

    Members are dealt to blocks, and once more to askers if they aren't like the central text. Block
    and asker name a group, in which those that ask are compared with those that are listed.
    """
    known = linked.select(F.col("a").alias("id"), F.col("b").alias("center"), F.lit(True).alias("like"))
    apart = members.where("id != center").join(known, ["id", "center"], "left").withColumn("like", F.col("like").isNotNull())

    def parts(chosen):
        return F.ceil(F.greatest(F.count_if(chosen) / BLOCK, F.sum(F.when(chosen, F.col("size"))) / BLOCK_CHARACTERS)).cast("int")

    open_bands = apart.groupBy("band").agg(F.count("*").alias("n"), parts(F.lit(True)).alias("blocks"),
                                           parts(~F.col("like")).alias("askers")).where("askers > 0 AND n > 1")
    own = lambda count: F.pmod(F.xxhash64("id", "band"), F.col(count)).cast("int")
    pair = lambda block, asker: F.struct(block.alias("block"), asker.alias("asker"))
    listed = F.transform(F.sequence(F.lit(0), F.col("askers") - 1), lambda asker: pair(F.col("own_block"), asker))
    asking = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: pair(block, F.col("own_asker")))
    return (apart.join(open_bands, "band").withColumns({"own_block": own("blocks"), "own_asker": own("askers")})
            .withColumn("group", F.explode(F.when(F.col("like"), listed).otherwise(F.array_union(listed, asking))))
            .select("id", "band", "group.block", "group.asker", "like",
                    (~F.col("like") & (F.col("group.asker") == F.col("own_asker"))).alias("asks"),
                    (F.col("group.block") == F.col("own_block")).alias("listed")))


def _other_links(members: DataFrame, linked: DataFrame, sketched: DataFrame, texts: DataFrame,
                 threshold: float) -> DataFrame:
    """Links within a band between texts of which one isn't like the central text.

    A pair is compared in the first band that it shares, unless earlier links of the group
    connect it. So a group reports fewer links than members.
    """
    rows = comparison_groups(members, linked).join(sketched.select("id", "bands"), "id").join(texts, "id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        bands, band = np.stack(group["bands"].to_list()), group["band"].iat[0]
        ids, like, asks, listed = (group[x].to_numpy() for x in ("id", "like", "asks", "listed"))
        found = []
        joined = np.where(like, -1, np.arange(len(ids)))  # all that are like the center are connected
        candidates = {}
        for k in np.flatnonzero(asks):
            near = np.flatnonzero(listed & (like | (ids < ids[k])))
            first = bands[k][(bands[near] == bands[k]).argmax(axis=1)]
            if (first == band).any():
                candidates[k] = near[first == band]
        wanted = np.unique(np.concatenate([[*candidates], *candidates.values()])).astype(int)
        similar = _Similarities([weighted_shingles(group["text"].iat[k]) for k in wanted]) if len(wanted) else None
        for k, near in candidates.items():
            near = near[joined[near] != joined[k]]
            alike = similar.alike(np.searchsorted(wanted, k), np.searchsorted(wanted, near), threshold - 1e-9)
            for other in near[alike]:
                if joined[other] != joined[k]:
                    found.append((ids[k], ids[other]))
                    joined[joined == joined[k]] = joined[other]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return rows.groupBy("band", "block", "asker").applyInPandas(compare, "a long, b long")


def find_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size``.

    A class joins texts through links of at least ``threshold`` similarity; ``class_id`` is its
    smallest id. Texts of equal words are always of one class. A text without words, or with a
    null id that no copy makes up for, is a class of its own.
    """
    sketched = saved(sketch_documents(docs, id_column, text_column), "sketches")
    nodes = sketched.where("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("node"))
    kept = saved(sketched.select("id", "content", "size", "bands").join(
        nodes.select(F.col("node").alias("id"), F.col("content")), ["id", "content"], "left_semi"), "nodes")

    members = kept.select("id", "size", F.explode("bands").alias("band")).distinct()
    shared = saved(members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"), "bands")
    weights = shared.groupBy("id").agg(F.sum("n").alias("weight"))
    weighed = shared.select("id", "size", "band").join(weights, "id")
    centers = weighed.groupBy("band").agg(F.max(F.struct("weight", (-F.col("id")).alias("key"))).alias("top"))
    members = saved(weighed.select("id", "size", "band").join(
        centers.select("band", (-F.col("top.key")).alias("center")), "band"), "members")

    texts = saved(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
                  .join(members.select("id").distinct(), "id", "left_semi"), "near-texts")
    central = saved(_central_links(members, texts, threshold), "central-links")
    links = central.unionByName(saved(_other_links(members, central, kept, texts, threshold), "other-links"))

    classes = connected_components(links, src="a", dst="b").select(F.col("id").alias("node"), "component")
    of_node = nodes.join(classes, "node", "left").select("content", F.coalesce("component", "node").alias("class_id"))
    found = saved(sketched.select("id", "content").join(of_node, "content", "left")
                  .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id")), "classes")
    sizes = found.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return found.join(sizes.where("class_size > 1"), "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each class, that of the smallest id; columns unchanged.

    Of rows that share that id one stays. A row without an id stays only if no other of its class has one.
    """
    repeated = docs.groupBy(F.col(id_column).alias("id")).agg(F.count("*").alias("n")).where("id IS NULL OR n > 1")
    if not repeated.isEmpty():  # ids don't tell rows apart, so rows are numbered
        row = max(docs.columns, key=len) + "_row"
        docs = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
        found = find_near_duplicates(docs, threshold, row, text_column).select(F.col("doc_id").alias(row), F.col("class_id").alias("_class"))
        first = F.min(F.struct(F.col(id_column).isNull(), F.col(id_column).alias("id"), F.col(row).alias("row")))
        kept = docs.select(row, id_column).join(found, row).groupBy("_class").agg(first.alias("first"))
        return docs.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").drop(row)
    found = find_near_duplicates(docs, threshold, id_column, text_column)
    dropped = found.where("doc_id != class_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs[id_column] == dropped["_dropped"], "left_anti")
