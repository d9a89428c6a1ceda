"""Which tokens of two tokenizers cover the same text.

Every text is tokenised whole by both: by byte-level BPE, and by SentencePiece BPE, which
puts a space before it. The tokens of many texts are then aligned at once, by the bytes at which they end.

How often two tokens are linked is counted over all documents. The counts are as many as
pairs of tokens that occur linked, whatever the corpus; tasks look them up in slices of
bounded size, in one pass over the documents' links for each slice.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.scratch import saved

#: Bytes of text aligned at once.
BATCH_BYTES = 1 << 20
#: Links counted at once, and counts sent to the tasks at once (16 bytes each).
COUNTED_LINKS = 1 << 22
SLICE = 1 << 22

#: How byte-level BPE vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_tokens(vocabulary: str) -> dict[bytes, int]:
    """Bytes and id of each ordinary token of a byte-level BPE vocabulary in JSON.

    Such a file writes printable bytes as their characters and the other ones, in order, as
    the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    bytes_of = {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}
    parts = json.loads(vocabulary)
    special = {token["content"] for token in parts["added_tokens"]}
    return {bytes(map(bytes_of.__getitem__, token)): k for token, k in parts["model"]["vocab"].items() if token not in special}


class Vocabulary:
    """Bytes of the tokens by id, and their lengths."""

    def __init__(self, plain: dict[int, bytes]):
        #: An id without bytes, such as that of an unknown piece, spells nothing.
        self.plain = [plain.get(k, b"") for k in range(max(plain) + 1)]
        self.length = np.array([len(token) for token in self.plain])

    def bytes_of(self, ids: list[int]) -> bytes:
        """What the tokens spell."""
        return b"".join(map(self.plain.__getitem__, ids))


class Aligner:
    """Tokenises texts twice and aligns the tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        ranks = byte_level_tokens(vocabulary)
        self.bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a = Vocabulary({k: token for token, k in ranks.items()})
        self.b = Vocabulary({k: bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(k) else piece.replace("▁", " ").encode()
                             for k in range(self.pieces.get_piece_size()) if not self.pieces.is_control(k)
                             and not self.pieces.is_unknown(k) for piece in [self.pieces.id_to_piece(k)]})
        #: Each id as text with each mark that can follow it: row 3 * id + number of the mark.
        self.written = np.array([f"{k}{mark}" for k in range(max(len(self.a.plain), len(self.b.plain))) for mark in ",|;"], "S")
        self.written_length = np.char.str_len(self.written)

    def align_batch(self, texts: list[str]) -> list[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text the numbers of its tokens in both, groups and links, the groups, and its
        distinct links (first id times the second vocabulary's size plus second id) with their numbers.

        Texts that one of the tokenizers can't give back have no tokens.
        """
        left, right = [self.bpe.encode_ordinary(" " + x) if x else [] for x in texts], self.pieces.encode(texts, num_threads=1)
        sizes = []
        for k, text in enumerate(texts):
            plain = (" " + text).encode() if text else b""
            if not (self.a.bytes_of(left[k]) == plain == self.b.bytes_of(right[k])):
                left[k], right[k], plain = [], [], b""
            sizes.append(len(plain))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (left, right))
        text_ends = np.cumsum(sizes)

        # Between two stops, at which a token of either ends, there is one token of each: a link.
        ending = np.zeros(sum(sizes) + 1, np.uint8)
        ending[np.cumsum(self.a.length[ids_a])] = 1
        ending[np.cumsum(self.b.length[ids_b])] += 2
        stops = np.flatnonzero(ending)
        ending = ending[stops]
        ends_a, ends_b, ends_both = ending != 2, ending != 1, ending == 3
        a_done, b_done, groups_done = np.cumsum(ends_a), np.cumsum(ends_b), np.cumsum(ends_both)
        links = ids_a[a_done - ends_a] * len(self.b.plain) + ids_b[b_done - ends_b]

        # A group is written as its tokens of a, then those of b.
        group = groups_done - ends_both
        b_before, a_until = np.append(0, b_done[ends_both]), a_done[ends_both]
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + b_before[group[ends_a]]] = 3 * ids_a + ends_both[ends_a]
        order[np.arange(len(ids_b)) + a_until[group[ends_b]]] = 3 * ids_b + 2 * ends_both[ends_b]
        written = self.written[order].tobytes().translate(None, b"\0").decode()
        written_ends = np.append(0, np.cumsum(self.written_length[order]))

        found, first, first_group, first_char, tokens = [], 0, 0, 0, 0
        for k, last in enumerate(np.searchsorted(stops, text_ends, "right").tolist()):
            n_a, n_b = len(left[k]), len(right[k])
            tokens += n_a + n_b
            last_group, last_char = int(groups_done[last - 1]) if last else 0, int(written_ends[tokens])
            found.append((n_a, n_b, last_group - first_group, last - first, written[first_char:last_char].removesuffix(";"),
                          *np.unique(links[first:last], return_counts=True)))
            first, first_group, first_char = last, last_group, last_char
        return found


_ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"


def _slices(column: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose values hold ``size`` bytes or little more."""
    ends = np.cumsum([0 if n is None else n for n in pc.binary_length(column).to_pylist()])
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size)) + 1
        yield first, min(last, len(column))
        first = last


def align_tokens(docs: DataFrame, vocabulary_file: str, model_file: str, digest: bool = False,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (a) and a SentencePiece model (b) line up in each text.

    Returns one row per row of ``docs``: ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``,
    the parts between places where both end a token; ``n_links``, the pairs of tokens that share
    a byte; ``n_best``, those links than which the token of a has none in more documents;
    ``count_sum``, over its links, the documents that have the same link; and ``groups`` as
    ``a1,a2|b1;a3|b2``, or with ``digest`` their SHA-256.

    Texts that are null or empty, or that the tokens don't spell exactly, have zeros and ''.
    Repeated rows count as documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as words, open(model_file, "rb") as model:
        files = spark.sparkContext.broadcast((words.read(), model.read()))
    b_size = len(Aligner(*files.value).b.plain)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            for first, last in _slices(batch["text"], BATCH_BYTES):
                part = batch.slice(first, last - first)
                found = aligner.align_batch([text or "" for text in part["text"].to_pylist()])
                *counts, groups, links, times = zip(*found, strict=True)
                if digest:
                    groups = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *[pa.array(x, pa.int64()) for x in counts], pa.array(groups, pa.string()),
                     pa.array([x.tobytes() for x in links], pa.binary()),
                     pa.array([x.astype("<u4").tobytes() for x in times], pa.binary())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in _slices(batch["links"], 8 * COUNTED_LINKS):
                links = np.frombuffer(b"".join(batch["links"].slice(first, last - first).to_pylist()), np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in np.unique(links, return_counts=True)],
                                                 ["link", "documents"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    aligned = saved(rows.mapInArrow(tokenise, f"{_ALIGNED.removeprefix('row long, ')}, links binary, times binary")
                    .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    most = F.max("documents").over(Window.partitionBy(F.expr(f"link div {b_size}")))
    counted = saved(aligned.select("links").mapInArrow(count, "link long, documents long")
                    .groupBy("link").agg(F.sum("documents").alias("documents"))
                    .withColumn("best", F.col("documents") == most), "link-counts")
    slices = max(1, -(-counted.count() // SLICE))

    def weigh(number: int) -> DataFrame:
        own = counted.where(F.pmod("link", F.lit(slices)) == number).orderBy("link").toArrow()
        table = spark.sparkContext.broadcast([own[name].to_numpy() for name in ("link", "documents", "best")])

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            links, documents, best = table.value
            for batch in batches:
                found = []
                for own, times in zip(batch["links"], batch["times"], strict=True):
                    own, times = np.frombuffer(own.as_py(), np.int64), np.frombuffer(times.as_py(), "<u4")
                    here = own % slices == number
                    at, times = np.searchsorted(links, own[here]), times[here].astype(np.int64)
                    found.append((int(times @ best[at]), int(times @ documents[at])))
                columns = [pa.array(x, pa.int64()) for x in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 2
                yield pa.RecordBatch.from_arrays(batch.columns[:-2] + columns, batch.schema.names[:-2] + ["n_best", "count_sum"])

        columns = [part.split()[0] for part in _ALIGNED.split(", ")]
        return saved(aligned.select(*columns, "links", "times")
                     .mapInArrow(sums, f"{_ALIGNED}, n_best long, count_sum long"), "weighed-links")

    weighed = [weigh(number) for number in range(slices)]
    first, *more = weighed
    if more:
        for part in more:
            first = first.unionByName(part)
        keys = [name for name in first.columns if name not in ("n_best", "count_sum")]
        first = first.groupBy(*keys).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return first.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
