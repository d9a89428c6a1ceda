"""Quality selection by importance resampling with hashed word models.

Two generative models are counted over hashed words, word pairs and punctuation: one over target texts
(known to be good), one over the whole raw corpus. A document's log-weight sums the log-ratio
of the two over its features. Gumbel noise, drawn from a keyed hash of the document,
is added, and the top k documents are selected: a sample without replacement in proportion
to the weights, which repeats exactly with the same seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.scratch import saved
from tiffin.llm.words import folded_words, punctuation, runs

BUCKETS = 1 << 16
#: Labelled documents that the target's model is counted over, about; their ids go to every task.
TARGET_DOCUMENTS = 200_000

#: Bucket hash of a word that follows itself, whatever the word.
REPEAT = np.uint64(1)


def features(text: str | None) -> np.ndarray:
    """Buckets of all words, pairs of neighbouring words and punctuation marks of a whole text."""
    words = folded_words(text)
    pairs = runs(words, 2)
    pairs[words[1:] == words[:-1]] = REPEAT
    return (np.concatenate([words, pairs, punctuation(text)]) % np.uint64(BUCKETS)).astype(np.int32)


def bucket_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Feature counts over column ``text``, of the rows with ``in_target`` and of all; BUCKETS numbers each."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, every = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, in_target in zip(batch["text"], batch["in_target"], strict=True):
                found = np.bincount(features(text), minlength=BUCKETS)
                every += found
                if in_target:
                    target += found
        seen = np.flatnonzero(every)
        yield pd.DataFrame({"bucket": seen, "target": target[seen], "every": every[seen]})

    counts = (texts.select("text", "in_target").mapInPandas(count, "bucket int, target long, every long")
              .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("every").alias("every")).toPandas())
    totals = np.zeros((2, BUCKETS), np.int64)
    totals[:, counts["bucket"].to_numpy(int)] = counts[["target", "every"]].to_numpy(int).T
    return totals[0], totals[1]


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw frequency per bucket; one added count keeps rare buckets near 0."""
    expected = raw * (target.sum() / max(1, raw.sum()))
    return np.log((target + 1.0) / (expected + 1.0))


def weigh(docs: DataFrame, ratios: np.ndarray, id_column: str = "doc_id", text_column: str = "text",
          seed: int = 1) -> DataFrame:
    """``doc_id, log_weight, draw`` per document.

    ``log_weight`` is the sum of the log-ratios over the text's features: how much likelier
    the target's model makes the text than the raw one. It is null for a text without
    features. ``draw`` is ``log_weight`` plus Gumbel noise.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        found = (features(text) for text in texts)
        return pd.Series([shared.value[x].sum() if len(x) else None for x in found], dtype=float)

    rows = docs.select(F.col(id_column).alias("doc_id"), weight(F.col(text_column)).alias("log_weight"),
                       F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("_key"))
    rows = rows.withColumn("log_weight", F.when(~F.isnan("log_weight"), F.col("log_weight")))
    uniform = (F.shiftrightunsigned("_key", 11).cast("double") + 0.5) / float(1 << 53)
    return rows.select("doc_id", "log_weight", (F.col("log_weight") - F.log(-F.log(uniform))).alias("draw"))


def kth_largest(rows: DataFrame, column: str, k: int) -> float | None:
    """The k-th largest value of ``column``, nulls left out; the smallest if there are fewer.

    Each pass counts the values in 1024 equal bins and goes on with the bin that holds the
    k-th, so neither a task nor the caller ever gathers or sorts the rows.
    """
    value = F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low is not None and low < high:
        at = F.least(F.floor((value - low) / ((high - low) / 1024)), F.lit(1023))
        bins = (rows.where(value.between(low, high)).groupBy(at.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for found in bins:
            if k <= found["n"]:
                break
            k -= found["n"]
        low, high = found["low"], found["high"]
    return low


def select_top(weighed: DataFrame, k: int) -> DataFrame:
    """``weighed`` with ``selected``: whether ``draw`` is among the ``k`` largest.

    Draws equal to the k-th are all selected; null draws never are.
    """
    least = kth_largest(weighed, "draw", k) if k > 0 else None
    return weighed.withColumn("selected", F.coalesce(F.col("draw") >= F.lit(least).cast("double"), F.lit(False)))


def resample_like_labelled(docs: DataFrame, labels: DataFrame, target_documents: int = TARGET_DOCUMENTS) -> DataFrame:
    """``doc_id, log_weight, draw, selected`` for each of ``docs`` (``doc_id, text``).

    The target are the documents that ``labels`` (``doc_id, quality, toxic``) calls good and not
    toxic; of more than ``target_documents`` of them, about so many, drawn by their ids' hashes. The raw model
    counts all of ``docs``. The share that ``labels`` calls good says how many documents are selected. Without
    any label, all documents with words are.
    """
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (1 << 30) * target_documents / max(1, good.count())
    target = F.broadcast(good.where(drawn).withColumn("drawn", F.lit(True)))
    ratios = log_ratios(*bucket_counts(docs.select("doc_id", "text").join(target, "doc_id", "left")
                                       .withColumn("in_target", F.coalesce("drawn", F.lit(False)))))
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    weighed = saved(weigh(docs, ratios), "weighed-documents")
    return select_top(weighed, round(weighed.count() * (1.0 if share is None else share)))
