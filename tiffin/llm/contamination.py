"""Benchmark decontamination by size-partitioned MinHash containment search.

Finds documents, however long, that contain short test items. An item counts as contained if
at least ``threshold`` of its distinct five-word shingles occur in the document. An item under
five words is one shingle of all its words, looked for at that length.

Items are partitioned by their number of shingles. In each partition, an item's sketch is
its shingles that come first in a random order, one more than an item of that
partition may lack: a document that contains the item has at least one of them. So the
sketch finds every candidate, and documents need no sketch, which would drown a short item in
a long text. The order puts shingles of few documents before those of many, so that common
phrases don't make every document a candidate for every item. Candidates are then verified by
counting all of the item's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.filters import bit_filter
from tiffin.llm.scratch import saved
from tiffin.llm.words import folded_words, runs

SHINGLE_WORDS = 5
SEED = 20


def distinct_shingles(words: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Hashes of the distinct runs of so many words."""
    return np.unique(np.concatenate([runs(words, length) for length in lengths] or [words[:0]])).view(np.int64)


def item_shingles(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``item_id, hash, n_shingles, n_words`` for each distinct shingle of ``n_words`` words of each item."""
    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [folded_words(text) for text in batch["text"]]
            lengths = [min(SHINGLE_WORDS, len(x)) for x in words]
            found = [distinct_shingles(x, [n] if n else []) for x, n in zip(words, lengths, strict=True)]
            sizes = [len(x) for x in found]
            yield pd.DataFrame({"item_id": batch["item_id"].repeat(sizes), "n_shingles": np.repeat(sizes, sizes),
                                "n_words": np.repeat(lengths, sizes), "hash": np.concatenate(found) if found else []})

    # Rows of equal id are one item, whose sketch needs the number of all its shingles.
    rows = (items.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text"))
            .groupBy("item_id").agg(F.concat_ws("\n", F.collect_set("text")).alias("text")))
    kind = rows.schema["item_id"].dataType.simpleString()
    return rows.mapInPandas(shingle, f"item_id {kind}, n_shingles int, n_words int, hash long")


def sketches(shingles: DataFrame, present: DataFrame, threshold: float) -> DataFrame:
    """``hash, item_id``: the shingles of which a document has one if it contains the item.

    ``present`` holds a row for each document and each of its shingles.
    """
    # Partitions by size: 1, 2 to 3, 4 to 7 and so on.
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    draws = F.floor(largest * (1 - threshold) + 1e-9) + 1
    documents = present.groupBy("hash").agg(F.floor(F.log2(F.count("*"))).alias("common"))
    order = Window.partitionBy("item_id").orderBy(F.col("common").asc_nulls_first(), F.xxhash64("hash", F.lit(SEED)), "hash")
    return (shingles.join(documents, "hash", "left").withColumn("place", F.row_number().over(order))
            .where((F.col("place") <= draws) & F.col("common").isNotNull()).select("hash", "item_id"))


def find_contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``doc_id, item_id, n_found, n_shingles, containment`` for each item that a document contains.

    Items without words are in no document. Rows that share a document id
    count as one document; rows without an id are left out.
    """
    shingles = saved(item_shingles(items), "item-shingles")
    lengths = [row[0] for row in shingles.select("n_words").distinct().collect()]  # 1 to SHINGLE_WORDS
    wanted = docs.sparkSession.sparkContext.broadcast(bit_filter(shingles.select("hash").distinct()))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [distinct_shingles(folded_words(text), lengths) for text in batch["text"]]
            found = [x[wanted.value.may_hold(x.view(np.uint64))] for x in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"].repeat([len(x) for x in found]),
                                "hash": np.concatenate(found) if found else []})

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    present = saved(rows.mapInPandas(scan, f"doc_id {kind}, hash long"), "document-shingles")
    candidates = (present.join(sketches(shingles, present, threshold), "hash")
                  .select("doc_id", "item_id").distinct())
    exact = (candidates.join(shingles.select("item_id", "hash", "n_shingles"), "item_id")
             .join(present.distinct(), ["doc_id", "hash"])
             .groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("n_found")))
    return (exact.withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .where(F.col("n_found") >= F.ceil(F.col("n_shingles") * threshold - 1e-9))
            .select("doc_id", "item_id", "n_found", "n_shingles", "containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that contain an item; columns unchanged."""
    found = find_contained_items(docs, items, threshold, id_column).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs[id_column] == found["_found"], "left_anti")
