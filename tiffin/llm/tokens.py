"""Documents as token ids in seekable zstandard files.

A file holds one zstandard frame per document (its ids as little-endian unsigned 32-bit
integers), then a skippable frame with the document ids, then the seek table of the public
zstd seekable format: compressed size, plain size and XXH64 checksum of every frame. Any
zstandard reader can unpack the whole file; :func:`read_frames` unpacks only the documents
it is asked for.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.scratch import file_at, new_file, no_cycle_search, saved

#: Magic numbers of the zstd seekable format, and the flag "table has checksums".
SKIPPABLE_IDS = 0x184D2A50
SKIPPABLE_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

#: Characters handed to the tokenizer at once, and bytes read from a file at once.
BATCH_CHARS = 1 << 21
READ_BYTES = 8 << 20

#: Characters, counted as UTF-8 bytes, of the words whose ids a worker keeps.
KEPT_CHARS = 1 << 23
#: Classes of characters that byte-level BPE vocabularies tell apart before merging; what is in none is of class OTHER.
CLASSES = {1: r"\p{L}+", 2: r"\p{N}+", 3: r"\s+"}
SPACE, OTHER = 3, 4

_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: How these vocabularies write each byte: a printable one as its character, the others, in order, as those from 256 on.
BYTE_CHARACTERS = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(256 + k) for k, byte in enumerate(byte for byte in range(256) if byte not in _PRINTABLE)}
#: UTF-8 has no byte 255, and these vocabularies write no byte as a space: one stands for the other between words.
BETWEEN = b"\xff"
WRITTEN = BYTE_CHARACTERS | {BETWEEN[0]: " "}

ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
FILES = "shard int, path string, documents long, tokens long"


def write_frames(out, documents: Iterator[tuple[int | None, np.ndarray]]) -> tuple[int, int]:
    """Write ``(document id, token ids)`` pairs to ``out``; return documents and tokens written.

    A null id is stored as the smallest 64-bit integer.
    """
    pack, entries, ids, tokens = zstandard.ZstdCompressor(level=3), [], [], 0
    for doc_id, values in documents:
        plain = np.ascontiguousarray(values, "<u4").tobytes()
        frame = pack.compress(plain)
        out.write(frame)
        entries.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        ids.append(-(1 << 63) if doc_id is None else doc_id)
        tokens += len(values)
    index = np.array(ids, "<i8").tobytes()
    out.write(struct.pack("<II", SKIPPABLE_IDS, len(index)) + index)
    entries.append((len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
    table = np.array(entries, ENTRY).tobytes()
    out.write(struct.pack("<II", SKIPPABLE_TABLE, len(table) + 9) + table
              + struct.pack("<IBI", len(entries), HAS_CHECKSUMS, SEEKABLE))
    return len(ids), tokens


def read_frames(source, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``(document id, tokens before it in the file, token ids)`` of the wanted documents, or of all.

    ``source`` is a seekable binary file. A frame whose checksum is wrong raises ValueError.
    """
    size = source.seek(0, os.SEEK_END)
    source.seek(size - 9)
    frames, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE or flags != HAS_CHECKSUMS:
        raise ValueError("not a seekable token file")
    source.seek(size - 9 - frames * ENTRY.itemsize)
    table = np.frombuffer(source.read(frames * ENTRY.itemsize), ENTRY)
    ends = np.cumsum(table["packed"], dtype=np.int64)
    starts, before = ends - table["packed"], np.cumsum(table["plain"], dtype=np.int64) - table["plain"]
    source.seek(int(starts[-1]) + 8)
    ids = np.frombuffer(source.read(int(table["packed"][-1]) - 8), "<i8")
    unpack, block, block_start = zstandard.ZstdDecompressor(), b"", 0
    for k in range(frames - 1) if wanted is None else np.flatnonzero(np.isin(ids, list(wanted))):
        if not block_start <= starts[k] <= ends[k] <= block_start + len(block):
            block_start = int(starts[k])
            source.seek(block_start)
            block = source.read(max(int(ends[k]) - block_start, READ_BYTES if wanted is None else 0))
        plain = unpack.decompress(block[starts[k] - block_start:ends[k] - block_start])
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != table["check"][k]:
            raise ValueError(f"frame {k} fails its checksum")
        yield None if ids[k] == -(1 << 63) else int(ids[k]), int(before[k]) // 4, np.frombuffer(plain, "<u4")


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted ranges of ``values`` one after the other, and where each begins and the last ends."""
    sizes = sizes[wanted]
    ends = np.append(0, np.cumsum(sizes))
    return values[np.arange(ends[-1]) + np.repeat(starts[wanted] - ends[:-1], sizes)], ends


class TextEncoder:
    """Ids of whole texts by the tokenizers library, to which no special tokens are added.

    Byte-level BPE merges within words only, so there texts are cut into words. The library
    merges all new words in one go, and their ids are kept for later texts. Other tokenizers
    get whole texts, and so do all for texts that hold the name of a special token: it becomes
    that token's id.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Regex, Tokenizer
        from tokenizers.models import BPE
        from tokenizers.pre_tokenizers import CharDelimiterSplit, Split

        self.tokenizer = Tokenizer.from_str(vocabulary)
        parts = json.loads(vocabulary)
        named = [re.escape(token["content"]) for token in parts.get("added_tokens") or []]
        self.special = re.compile("|".join(named) or "(?!)")
        split, model = parts.get("pre_tokenizer") or {}, parts["model"]
        self.by_word = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                        and split.get("use_regex", True) and not parts.get("normalizer") and model["type"] == "BPE"
                        and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
                        and not model.get("dropout")
                        and model["vocab"].keys() >= set(BYTE_CHARACTERS.values()))
        if self.by_word:
            #: The same model for words that are split and written as in the vocabulary already. Each comes once, so it keeps none.
            merges = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
            self.words = Tokenizer(BPE(model["vocab"], merges, cache_capacity=0, ignore_merges=model.get("ignore_merges", False)))
            self.words.pre_tokenizer = CharDelimiterSplit(" ")
            #: Bytes of each token: such a vocabulary writes a byte as one character.
            self.length = np.zeros(max(model["vocab"].values()) + 1, np.int64)
            self.length[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
            #: Class of each character that has occurred, else 0. The library tells it, as its Unicode version counts.
            self.classes = np.zeros(0x110000, np.uint8)
            self.outside = {k: Split(Regex(pattern), "removed") for k, pattern in CLASSES.items()}
            self._forget()

    def _forget(self) -> None:
        #: Number of each known word. The ids of word k are sizes[k] of ids, from starts[k] on.
        self.known: dict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.starts, self.sizes, self.chars = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64), 0

    def _classes_of(self, codes: np.ndarray) -> np.ndarray:
        """The class of each character."""
        found = self.classes[codes]
        if not found.all():
            new = np.unique(codes[found == 0])
            text, kinds = "".join(map(chr, new)), np.full(len(new), OTHER, np.uint8)
            for kind, outside in self.outside.items():
                inside = np.ones(len(new), bool)
                for _, (start, end) in outside.pre_tokenize_str(text):
                    inside[start:end] = False
                kinds[inside] = kind
            self.classes[new] = kinds
            found = self.classes[codes]
        return found

    def _cut(self, text: str, firsts: np.ndarray) -> np.ndarray:
        """Where the words of ``text`` begin, which holds texts that begin at ``firsts``.

        A word is a run of one class, with the space before it if there is one. Of several white
        spaces before a word the last stands alone or is that space. What follows an apostrophe
        isn't cut off, as it may belong to it ('s, 'll).
        """
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self._classes_of(codes)
        space, before = classes == SPACE, codes[:-1]
        begins = np.ones(len(codes), bool)
        begins[1:] = (classes[1:] != classes[:-1]) & (before != ord(" ")) & (before != ord("'"))
        last_space = space[:-1] & ~space[1:]
        last_space[firsts[firsts > 0] - 1] = False
        begins[:-1] |= last_space
        begins[firsts] = True
        return np.flatnonzero(begins)

    def _learn(self, words: list[bytes]) -> None:
        """Add the ids of new words: first of those that are merged as they stand, then of those with an apostrophe."""
        order = np.argsort([b"'" in word for word in words], kind="stable")
        plain = [word for word in words if b"'" not in word]
        written = BETWEEN.join(plain).decode("latin-1").translate(WRITTEN)
        ids = np.array(self.words.encode_batch_fast([written])[0].ids, np.uint32)
        ends = np.searchsorted(np.cumsum(self.length[ids]), np.cumsum([len(word) for word in plain]), "right")
        others = [found.ids for found in self.tokenizer.encode_batch_fast(
            [words[k].decode() for k in order[len(plain):]], add_special_tokens=False)]
        ends = np.append(ends, len(ids) + np.cumsum([len(own) for own in others], dtype=np.int64))
        starts, sizes = np.empty((2, len(words)), np.int64)
        sizes[order] = np.diff(ends, prepend=0)
        starts[order] = len(self.ids) + ends - sizes[order]
        self.starts, self.sizes = np.append(self.starts, starts), np.append(self.sizes, sizes)
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(others), np.uint32)])
        self.chars += sum(map(len, words))

    def encode_arrays(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as an array of unsigned 32-bit integers."""
        if not self.by_word:
            return [np.array(found.ids, np.uint32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if self.chars > KEPT_CHARS:
            self._forget()
        special = {k for k, text in enumerate(texts) if self.special.search(text)}
        plain = ["" if k in special else text for k, text in enumerate(texts)]
        ends = np.cumsum([len(text) for text in plain], dtype=np.int64)
        found = [np.empty(0, np.uint32)] * len(texts)
        if len(ends) and ends[-1]:
            text = "".join(plain)
            begins = self._cut(text, np.append(0, ends[ends < ends[-1]]))
            data = text.encode()
            characters = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
            offsets = np.append(characters[begins], len(data))
            words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            words = words.dictionary_encode()
            before = len(self.known)
            numbers = np.fromiter(map(self.known.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), np.int64)
            if len(self.known) > before:
                self._learn(list(islice(self.known, before, None)))
            ids, id_ends = _gather(self.ids, self.starts, self.sizes, numbers[words.indices.to_numpy()])
            found = np.split(ids, id_ends[np.searchsorted(begins, ends)])[:-1]
        for k in special:
            found[k] = np.array(self.tokenizer.encode(texts[k], add_special_tokens=False).ids, np.uint32)
        return found

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text."""
        return [ids.tolist() for ids in self.encode_arrays(texts)]


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this process, so that a worker's next task finds what the last one kept."""
    return TextEncoder(vocabulary)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode ``docs`` into token files under ``folder``, in ascending order of id; list the files.

    Returns ``shard, path, documents, tokens``; a file belongs to the result only if it is
    listed, so what a lost task leaves behind is never read. Null texts count as empty,
    null ids come first, rows with equal ids follow each other in the order of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches, encoder):
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            at = 0
            while at < len(ids):
                part, chars = [], 0
                while at + len(part) < len(ids) and chars < BATCH_CHARS:
                    part.append(texts[at + len(part)].as_py() or "")
                    chars += len(part[-1])
                with no_cycle_search():
                    found = encoder.encode_arrays(part)
                for k, tokens in enumerate(found):
                    yield ids[at + k], np.append(tokens, np.uint32(end_id))
                at += len(part)

    def write(batches):
        shard = TaskContext.get().partitionId()
        uri, system, path = new_file(folder, f"shard-{shard:06d}")
        with system.open_output_stream(path) as out:
            documents, tokens = write_frames(out, encoded(batches, text_encoder(vocabulary.value)))
        yield pa.RecordBatch.from_pylist([{"shard": shard, "path": uri, "documents": documents, "tokens": tokens}],
                                         pa.schema([("shard", pa.int32()), ("path", pa.string()),
                                                    ("documents", pa.int64()), ("tokens", pa.int64())]))

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return saved(rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", "text")
                 .mapInArrow(write, FILES), "token-files").where("documents > 0")


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of ``files``: ``doc_id, start, ids``.

    ``start`` counts the tokens of all documents before; ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for files in batches:
            for path, start in zip(files["path"], files["start"], strict=True):
                system, at = file_at(path)
                with system.open_input_file(at) as source:
                    rows, held = [], 0
                    for doc_id, before, ids in read_frames(source):
                        rows.append((doc_id, start + before, ids.tobytes()))
                        held += ids.nbytes
                        if held >= READ_BYTES:
                            yield frame(rows)
                            rows, held = [], 0
                    yield frame(rows)

    def frame(rows):
        rows = pd.DataFrame(rows, columns=["doc_id", "start", "ids"])
        return rows.astype({"doc_id": "Int64", "start": "int64"})

    # One row per file: the running total sees file sizes only.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return (placed.repartition(max(1, files.count()), "path")
            .mapInPandas(read, "doc_id long, start long, ids binary"))


def token_digests(documents: DataFrame) -> DataFrame:
    """Start, length and CRC-32 of each document's ids."""
    return documents.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                            F.crc32("ids").alias("ids_crc32"))
