"""SentencePiece BPE encoding with seeded merge-dropout, and lossless decoding.

Encoding merges neighbouring symbols, the best candidate of each word first. A candidate is
skipped with probability ``dropout``, decided by a keyed hash of the seed, the document, the
place in the text and the piece that the merge would give. Another seed or place gives another
segmentation of the same word, the same call always gives the same one, and all of them
decode to the input. Without dropout the result is that of the SentencePiece library.

No piece of a BPE vocabulary reaches over the start of a word, so words are merged by
themselves: all words of a block of text at once with numpy, each taking one merge per round.
Very long words have an agenda of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.words import mix

SPACE = "▁"
#: Characters merged at once; a word over LONG_WORD symbols gets an agenda.
BLOCK_CHARS = 1 << 18
LONG_WORD = 64
#: Rank of a pair that doesn't merge.
NONE = np.int32((1 << 31) - 1)
_SLOT_BITS = 20


class PairTable:
    """The piece that two neighbouring pieces merge into, looked up for whole arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([(a << 20) | b for a, b in pairs], np.int64)
        values = np.fromiter(pairs.values(), np.int64, len(pairs))
        slots = self._slots(keys)
        self.keys, self.values = np.full(1 << _SLOT_BITS, -1, np.int64), np.full(1 << _SLOT_BITS, -1, np.int32)
        self.keys[slots], self.values[slots] = keys, values
        lost = self.keys[slots] != keys  # shares its slot with another pair
        self.shared = np.zeros(1 << _SLOT_BITS, bool)
        self.shared[slots[lost]] = True
        order = np.argsort(keys[lost])
        self.rest_keys, self.rest_values = np.append(keys[lost][order], np.iinfo(np.int64).max), np.append(values[lost][order], -1)

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece ids, -1 where two pieces don't merge."""
        keys = (left.astype(np.int64) << 20) | right
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], -1)
        again = np.flatnonzero(self.shared[slots] & (found < 0))
        if len(again):
            at = np.searchsorted(self.rest_keys, keys[again])
            found[again] = np.where(self.rest_keys[at] == keys[again], self.rest_values[at], -1)
        return found


class PieceCodec:
    """Encoder and decoder for the pieces of a serialised SentencePiece BPE model."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.limit, self.seed = np.uint64(min(int(dropout * 2.0 ** 64), 2 ** 64 - 1)), seed
        self.byte_ids, self.plain, ids = np.zeros(256, np.int32), [b""] * size, {}
        for k in range(size):
            piece = processor.id_to_piece(k)
            if processor.is_byte(k):
                self.byte_ids[int(piece[3:5], 16)] = k
                self.plain[k] = bytes([int(piece[3:5], 16)])
            elif not processor.is_control(k) and not processor.is_unknown(k):
                ids[piece] = k
                self.plain[k] = piece.replace(SPACE, " ").encode()
        #: Best first: the rank of each piece as the result of a merge.
        self.by_rank = np.argsort([-processor.get_score(k) for k in range(size)], kind="stable").astype(np.int32)
        self.rank = np.full(size + 1, NONE, np.int32)
        self.rank[self.by_rank] = np.arange(size)
        self.pairs = PairTable({(ids[piece[:at]], ids[piece[at:]]): k for piece, k in ids.items()
                                for at in range(1, len(piece)) if piece[:at] in ids and piece[at:] in ids})
        #: Piece of each character; those without one are spelt in bytes. So is U+2581 itself,
        #: which stands for a space in pieces and must not come back as one.
        self.characters = np.full(0x110000, -1, np.int32)
        for piece, k in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = k
        self.characters[ord(" ")], self.characters[ord(SPACE)] = ids.get(SPACE, -1), -1

    def _candidates(self, left: np.ndarray, right: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair merges into; NONE if none, or if the merge is dropped."""
        merged = self.pairs.merged(left, right)
        rank = self.rank[merged]  # -1 reads the last entry, which is NONE
        if self.limit:
            at = np.flatnonzero(merged >= 0)
            rank[at[mix(keys[at] ^ merged[at].astype(np.uint64)) < self.limit]] = NONE
        return rank

    def _merge_words(self, symbols, starts, place, keys) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left after all merges and their places, for the words that begin at ``starts``."""
        done = []
        rank = self._candidates(symbols, np.append(symbols[1:], np.int32(-1)), keys[place])
        rank[starts[1:] - 1] = NONE
        while len(starts):
            best = np.minimum.reduceat((rank.astype(np.int64) << 32) | np.arange(len(rank)), starts)
            going = best < int(NONE) << 32
            best = best[going] & 0xFFFFFFFF  # the leftmost of equals
            sizes = np.diff(starts, append=len(symbols))
            keep = np.repeat(going, sizes)
            over = np.flatnonzero(~keep)
            done.append((symbols[over], place[over]))
            symbols[best] = self.by_rank[rank[best]]
            keep[best + 1] = False
            if len(over):
                at = np.cumsum(keep)[best] - 1
            else:
                at = best - np.arange(len(best))  # each word before has lost a symbol
            kept = np.flatnonzero(keep)
            symbols, place, rank = symbols[kept], place[kept], rank[kept]
            ends = np.cumsum(sizes[going] - 1)
            starts = ends - sizes[going] + 1
            rank[at] = NONE
            fresh = np.concatenate([at[at > starts] - 1, at[at + 1 < ends]])
            rank[fresh] = self._candidates(symbols[fresh], symbols[fresh + 1], keys[place[fresh]])
        symbols, place = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(place, kind="stable")
        return symbols[order], place[order]

    def _merge_long_word(self, symbols, place, keys) -> tuple[np.ndarray, np.ndarray]:
        """The same for one word of any length, with an agenda of candidates."""
        size, symbols = len(symbols), symbols.copy()
        after, before, alive = np.arange(1, size + 1), np.arange(-1, size - 1), np.ones(size, bool)
        agenda: list[tuple[int, int, int, int, int]] = []

        def propose(left: np.ndarray, right: np.ndarray) -> None:
            rank = self._candidates(symbols[left], symbols[right], keys[place[left]])
            for k in np.flatnonzero(rank < NONE).tolist():
                heapq.heappush(agenda, (int(rank[k]), int(left[k]), int(right[k]),
                                        int(symbols[left[k]]), int(symbols[right[k]])))

        propose(np.arange(size - 1), np.arange(1, size))
        while agenda:
            rank, left, right, *pair = heapq.heappop(agenda)
            if not (alive[left] and alive[right]) or [symbols[left], symbols[right]] != pair:
                continue  # one side has been merged since
            symbols[left], alive[right], after[left] = self.by_rank[rank], False, after[right]
            if after[left] < size:
                before[after[left]] = left
            pairs = [(x, y) for x, y in ((before[left], left), (left, after[left])) if x >= 0 and y < size]
            if pairs:
                propose(*np.array(pairs).T)
        return symbols[alive], place[alive]

    def encode(self, text: str | None, key: int = 0) -> np.ndarray:
        """Piece ids of a whole text; ``key`` tells texts apart, so that equal words vary."""
        return self.encode_batch([text], [key])[0]

    def encode_batch(self, texts: list[str | None], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of each text; texts are worked on in blocks of BLOCK_CHARS characters."""
        parts: list[list[np.ndarray]] = [[] for _ in texts]
        waiting, size = [], 0
        for number, (text, key) in enumerate(zip(texts, keys, strict=True)):
            text, at = " " + text if text else "", 0
            while at < len(text):
                end = min(at + BLOCK_CHARS, len(text))
                while end < len(text) and not (text[end] == " " != text[end - 1]):
                    end += 1  # cut where a word begins
                waiting.append((number, text[at:end], (key + at) % (1 << 64)))
                size, at = size + end - at, end
                if size >= BLOCK_CHARS:
                    self._encode_block(waiting, parts)
                    waiting, size = [], 0
        if waiting:
            self._encode_block(waiting, parts)
        return [np.concatenate(x) if x else np.empty(0, np.int32) for x in parts]

    def _encode_block(self, waiting: list[tuple[int, str, int]], parts: list[list[np.ndarray]]) -> None:
        codes = np.frombuffer("".join(text for _, text, _ in waiting).encode("utf-32-le", "surrogatepass"), "<u4")
        lengths = [len(text) for _, text, _ in waiting]
        ends = np.cumsum(lengths)
        symbols, place = self.characters[codes], np.arange(len(codes), dtype=np.int32)
        # The key of a place: that of its text and how far into it the place is.
        keys = np.repeat(np.array([key for *_, key in waiting], np.uint64) - (ends - lengths).astype(np.uint64), lengths)
        keys = mix(mix(keys + place.astype(np.uint64)) + np.uint64(self.seed))
        space = codes == 32
        first = np.concatenate(([True], space[1:] & ~space[:-1])) | (symbols < 0)
        first[1:] |= symbols[:-1] < 0
        first[(ends - lengths)] = True
        starts = np.flatnonzero(first)
        sizes = np.diff(starts, append=len(codes))
        short = sizes <= LONG_WORD
        found = []
        if short.any():
            at = np.flatnonzero(np.repeat(short, sizes))
            found.append(self._merge_words(symbols[at], np.cumsum(sizes[short]) - sizes[short], place[at], keys))
        for start, size in zip(starts[~short], sizes[~short], strict=True):
            found.append(self._merge_long_word(symbols[start:start + size], place[start:start + size], keys))
        ids, place = (np.concatenate(x) for x in zip(*found, strict=True))
        if len(found) > 1:
            order = np.argsort(place, kind="stable")
            ids, place = ids[order], place[order]
        if (unknown := np.flatnonzero(ids < 0)).size:
            spelt = [self.byte_ids[list(chr(codes[at]).encode("utf-8", "surrogatepass"))] for at in place[unknown]]
            counts = np.ones(len(ids), np.int64)
            counts[unknown] = [len(x) for x in spelt]
            ids, place = np.repeat(ids, counts), np.repeat(place, counts)
            ids[ids < 0] = np.concatenate(spelt)
        cuts = np.searchsorted(place, ends)
        for (number, *_), start, end in zip(waiting, [0, *cuts[:-1]], cuts, strict=True):
            parts[number].append(ids[start:end].astype(np.int32))

    def decode(self, ids) -> str:
        """The text that was encoded."""
        return b"".join([self.plain[k] for k in ids]).decode("utf-8", "surrogatepass")[1:]


#: Rows encoded at once.
BATCH_ROWS = 256


def _encoded(docs: DataFrame, model_file: str, dropout: float, seed: int, id_column: str, text_column: str,
             check: bool) -> DataFrame:
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value, dropout, seed)
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                ids, texts, keys = batch.slice(at, BATCH_ROWS).columns
                texts = texts.to_pylist()
                pieces = codec.encode_batch(texts, keys.to_pylist())
                ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
                found = {"doc_id": ids, "pieces": pa.ListArray.from_arrays(ends, np.concatenate(pieces))}
                if check:
                    found["lossless"] = pa.array([codec.decode(x.tolist()) == (text or "")
                                                  for x, text in zip(pieces, texts, strict=True)])
                yield pa.RecordBatch.from_pydict(found)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                       F.xxhash64(id_column).alias("key"))
    return rows.mapInArrow(encode, "doc_id long, pieces array<int>" + ", lossless boolean" * check)


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, pieces``: the piece ids of every whole text, an empty list for null.

    The id and the seed key the dropout, so rows equal in both are segmented alike.
    """
    return _encoded(docs, model_file, dropout, seed, id_column, text_column, check=False)


def round_trip(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """:func:`encode_pieces` with ``lossless``: whether the pieces decode to the text exactly."""
    return _encoded(docs, model_file, dropout, seed, id_column, text_column, check=True)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with column ``text``, read back from ``pieces``; null pieces give null."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(model.value)
        for pieces in batches:
            yield pd.Series([None if ids is None else codec.decode(ids.tolist()) for ids in pieces], dtype=object)

    return encoded.withColumn("text", decode("pieces"))
