"""Removing passages that repeat across documents, by hashes of windows of fixed length.

A window is LENGTH consecutive words. A longer repeat is made up of repeated windows, so these
are all that is looked for. Equal windows form a node; one with several documents is a repeat.

1. Every window is named by the smallest hash of the shorter word runs within it. Equal
   windows have equal names, so only windows whose name occurs in two documents can repeat.
   The others, which are nearly all, take no part in what follows.
2. The windows left are dealt by range of (hash of the first words, hash of the window,
   document). Ranges give tasks of equal size, so a passage that a third of all documents
   share is spread as well. Within its range, a task meets the windows node by node and
   holds one node at a time.
3. A node that reaches over the edge of a range takes its first document from the task before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.filters import bit_filter
from tiffin.llm.scratch import saved
from tiffin.llm.words import plain_words, runs

LENGTH = 50
#: Words of the runs that name windows, and of the prefix that suffixes are dealt by first.
NAME_WORDS, STEM_WORDS = 20, 10
#: A place is the position of a word, with some bits of the text's hash above it, so that
#: rows that share an id aren't mixed up.
PLACE_BITS = 40
NO_ID = -(1 << 63)


def sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbouring values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_names(words: np.ndarray, length: int) -> np.ndarray:
    """The name of the window that starts at each word."""
    short = min(NAME_WORDS, length)
    return sliding_minimum(runs(words, short), length - short + 1) if len(words) >= length else np.empty(0, np.uint64)


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    mark = F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit((1 << 22) - 1)), PLACE_BITS)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), mark.alias("mark"),
                       F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"))


def _repeated_suffixes(rows: DataFrame, length: int) -> DataFrame:
    """``stem, node, id, place`` of every window whose name occurs in more than one document."""
    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = [np.unique(window_names(plain_words(text), length)) for text in batch["text"]]
            yield pd.DataFrame({"hash": np.concatenate(names).view(np.int64) if names else [],
                                "id": np.repeat(batch["id"].to_numpy(), [len(x) for x in names])})

    named = (rows.select("id", "text").mapInPandas(name, "hash long, id long").groupBy("hash")
             .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("hash"))
    repeated = rows.sparkSession.sparkContext.broadcast(bit_filter(saved(named, "repeated-names")))

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, held = [], 0
            for doc, mark, text in zip(batch["id"], batch["mark"], batch["text"], strict=True):
                words = plain_words(text)
                at = np.flatnonzero(repeated.value.may_hold(window_names(words, length)))
                if len(at):
                    stems = runs(words, min(STEM_WORDS, length))[at] >> np.uint64(33)
                    parts.append((stems.astype(np.int32), runs(words, length)[at].view(np.int64),
                                  np.full(len(at), doc), at + mark))
                    held += len(at)
                if held >= 1 << 18:
                    yield frame(parts)
                    parts, held = [], 0
            if parts:
                yield frame(parts)

    def frame(parts):
        return pd.DataFrame(dict(zip(("stem", "node", "id", "place"), map(np.concatenate, zip(*parts)), strict=True)))

    return rows.select("id", "mark", "text").mapInPandas(suffixes, "stem int, node long, id long, place long")


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Go through sorted suffixes node by node and report:

    ``repeat``: a window that an earlier document has too; ``open``: a window of the range's
    first node, whose earlier documents another task may hold; ``last``: the first document
    of the range's last node.
    """
    first = node = owner = None
    for batch in batches:
        if not len(batch):
            continue
        keys, ids = batch[["stem", "node"]].to_numpy(), batch["id"].to_numpy()
        starts = np.concatenate(([node is None or tuple(keys[0]) != node], (keys[1:] != keys[:-1]).any(axis=1)))
        first = first or tuple(keys[0])
        at = np.maximum.accumulate(np.where(starts, np.arange(len(ids)), -1))
        owners = np.where(at >= 0, ids[at], ids[0] if owner is None else owner)
        is_open = (keys == first).all(axis=1) & (ids == owners)
        for kind, found in (("repeat", ids > owners), ("open", is_open)):
            if found.any():
                yield batch[found].assign(kind=kind)
        node, owner = tuple(keys[-1]), owners[-1]
    if node:
        yield pd.DataFrame({"stem": [node[0]], "node": [node[1]], "id": [owner], "place": [0], "kind": ["last"]})


def repeated_windows(rows: DataFrame, length: int) -> DataFrame:
    """``id, place`` of every window that also starts in a document with a smaller id."""
    order = ["stem", "node", "id", "place"]
    walked = saved(saved(_repeated_suffixes(rows, length), "suffixes").repartitionByRange(*order)
                   .sortWithinPartitions(*order)
                   .mapInPandas(_walk, "stem int, node long, id long, place long, kind string"), "walked-suffixes")
    # One row per task: what each range ends with.
    edges = walked.where("kind = 'last'").groupBy("stem", "node").agg(F.min("id").alias("owner"))
    late = walked.where("kind = 'open'").join(edges, ["stem", "node"]).where("owner < id")
    return walked.where("kind = 'repeat'").select("id", "place").unionByName(late.select("id", "place"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each document without the passages that repeat.

    Words are runs of anything but ASCII white space. A word is removed if a window of
    ``length`` words that covers it also starts in a document with a smaller id; windows are
    judged on the input. ``kept`` joins the other words by single spaces. Null texts have no
    words; a null id counts as the smallest; rows with equal ids never remove each other's words.
    """
    rows = _rows(docs, id_column, text_column)
    low = F.lit((1 << PLACE_BITS) - 1)
    found = (repeated_windows(rows, length)
             .groupBy("id", (F.col("place") - F.col("place").bitwiseAND(low)).alias("mark"))
             .agg(F.collect_set(F.col("place").bitwiseAND(low).cast("int")).alias("starts")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, starts in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["starts"], strict=True):
                words = text.encode("utf-8", "replace").split()  # splits at ASCII white space only
                edges = np.zeros(len(words) + 1, np.int64)
                if starts is not None:
                    edges[starts] += 1
                    np.subtract.at(edges, np.asarray(starts) + length, 1)
                keep = np.cumsum(edges[:-1]) == 0
                kept = words if keep.all() else [words[k] for k in np.flatnonzero(keep)]
                out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"]).astype({"doc_id": "Int64"})

    return (rows.join(found, ["id", "mark"], "left").select("doc_id", "text", "starts")
            .mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept string"))
