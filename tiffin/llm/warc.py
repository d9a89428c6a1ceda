"""WARC archives: writing pages with revisit records, and a reader that salvages damaged files.

Each record is a gzip member of its own. The reader checks every record (gzip checksum,
version line, length and block digest). Where a check fails it searches for the next member,
or the next version line in an unpacked file, that starts a valid record, goes on from there,
and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.scratch import file_at, new_file, saved

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
END = b"\r\n\r\n"
READ_BYTES = 1 << 20
#: Longest head of a record that is looked for in an unpacked file.
HEAD_BYTES = 1 << 20
DATE = "2000-01-01T00:00:00Z"
_STATUS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A valid record: headers by lower-case name, and its block."""

    headers: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class Gap:
    """Bytes ``start`` to ``end`` of a file that hold no valid record, and why."""

    start: int
    end: int
    reason: str


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    headers = headers | {"WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
                         "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + END) + packer.flush()


class _Window:
    """Bytes of a seekable file from a moving start on, read as they are needed."""

    def __init__(self, source):
        self.source, self.start, self.data, self.ended = source, 0, bytearray(), False

    def need(self, size: int) -> bool:
        """Whether at least ``size`` bytes are left."""
        while len(self.data) < size and not self.ended:
            more = self.source.read(max(READ_BYTES, size - len(self.data)))
            self.data += more
            self.ended = not more
        return len(self.data) >= size

    def holds(self, mark: bytes, offset: int) -> bool:
        """Whether ``mark`` stands at ``offset``; what lies before it isn't read."""
        if offset + len(mark) <= len(self.data):
            return self.data[offset:offset + len(mark)] == mark
        at = self.source.tell()
        self.source.seek(self.start + offset)
        found = self.source.read(len(mark))
        self.source.seek(at)
        return found == mark

    def skip(self, size: int) -> None:
        del self.data[:size]
        self.start += size


def _head(data: bytes | bytearray) -> tuple[dict[str, str], int, int]:
    """Headers of the unpacked record that ``data`` starts with, and where its block starts and ends."""
    head_end = data.find(END, 0, HEAD_BYTES)
    if head_end < 0:
        raise ValueError("no end of the headers")
    lines = bytes(data[:head_end]).decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith(VERSION.decode()):
        raise ValueError("no version line")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    if not re.fullmatch(r"\d+", headers.get("content-length", "")):
        raise ValueError("no content length")
    return headers, head_end + 4, head_end + 4 + int(headers["content-length"])


def _parse(data: bytes | bytearray) -> tuple[Record, int]:
    """The unpacked record that ``data`` starts with and its length."""
    headers, start, end = _head(data)
    block = bytes(data[start:end])
    if data[end:end + 4] != END:
        raise ValueError("wrong content length")
    algorithm, _, digest = headers.get("warc-block-digest", "").partition(":")
    if algorithm == "sha1" and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest:
        raise ValueError("wrong block digest")
    return Record(headers, block), end + 4


def _read_member(window: _Window) -> tuple[Record, int]:
    """The record in the gzip member at the window's start and the member's length."""
    unpack, used, parts = zlib.decompressobj(31), 0, []
    while not unpack.eof:
        if not window.need(used + 1):
            raise ValueError("the file ends within a record")
        piece = bytes(window.data[used:used + READ_BYTES])
        try:
            parts.append(unpack.decompress(piece))
        except zlib.error as error:
            raise ValueError("damaged gzip member") from error
        if not parts[0][:len(VERSION)] == VERSION[:len(parts[0])]:
            raise ValueError("no version line")
        used += len(piece) - len(unpack.unused_data)
    data = b"".join(parts)
    record, size = _parse(data)
    if size != len(data):
        raise ValueError("wrong content length")
    return record, used


def _read_plain(window: _Window) -> tuple[Record, int]:
    """The unpacked record at the window's start and its length; a wrong length costs no reading."""
    window.need(HEAD_BYTES)
    end = _head(window.data)[2]
    if not window.holds(END, end):
        raise ValueError("wrong content length")
    window.need(end + len(END))
    return _parse(window.data)


def salvage(source) -> Iterator[Record | Gap]:
    """All valid records of an open, seekable file in order, with a :class:`Gap` for what lies between."""
    window, gap = _Window(source), None
    while window.need(1):
        window.need(len(VERSION))
        packed = window.data.startswith(MEMBER)
        try:
            if not packed and not window.data.startswith(VERSION):
                raise ValueError("no record starts here")
            record, size = _read_member(window) if packed else _read_plain(window)
        except ValueError as error:
            gap = gap or (window.start, str(error))
            window.skip(1)
            while window.need(len(VERSION)):
                starts = [at for at in (window.data.find(MEMBER), window.data.find(VERSION)) if at >= 0]
                window.skip(min(starts) if starts else len(window.data) - len(VERSION) + 1)
                if starts:
                    break
            else:
                window.skip(len(window.data))
            continue
        if gap:
            yield Gap(gap[0], window.start, gap[1])
            gap = None
        yield record
        window.skip(size)
    if gap:
        yield Gap(gap[0], window.start, gap[1])


def mark_revisits(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", smallest: int = 1000) -> DataFrame:
    """``id, url, payload, refers_to``: which stored page repeats the payload of which other.

    Of equal payloads of at least ``smallest`` bytes, the page with the largest id is stored in
    full and the others refer to it. Null payloads count as empty; a page with a null id is
    stored in full unless its payload is stored by a page that has an id.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).cast("binary").alias("payload"))
    large = F.length("payload") >= smallest
    # Small pages have a key of their own, so that the join spreads them.
    rows = rows.withColumn("digest", F.when(large, F.sha2("payload", 256)).otherwise(F.hex(F.xxhash64("id", "url", "payload"))))
    stored = (rows.where(large).groupBy("digest")
              .agg(F.max("id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("stored")), F.col("stored"))
    return rows.join(stored, "digest", "left").select("id", "url", "payload", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write rows of :func:`mark_revisits` as WARC files, one per partition; list them as ``path, records``."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uri, system, path = new_file(folder, f"pages-{TaskContext.get().partitionId():06d}.warc.gz")
        name = lambda page: "<urn:page:none>" if pd.isna(page) else f"<urn:page:{int(page)}>"
        records = 0
        with system.open_output_stream(path) as out:
            for batch in batches:
                for page, url, payload, refers_to in batch.astype({"id": "Int64", "refers_to": "Int64"}).itertuples(
                        index=False, name=None):
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    headers = {"WARC-Type": "response" if pd.isna(refers_to) else "revisit",
                               "WARC-Record-ID": name(page), "WARC-Date": DATE,
                               "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
                               "Content-Type": "application/http; msgtype=response",
                               "WARC-Payload-Digest": f"sha1:{digest}"}
                    if not pd.isna(refers_to):
                        headers |= {"WARC-Refers-To": name(refers_to),
                                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                        payload, size = b"", len(payload)
                    else:
                        size = len(payload)
                    out.write(record_bytes(headers, _STATUS % size + payload))
                    records += 1
        yield pd.DataFrame({"path": [uri], "records": [records]})

    return saved(pages.mapInPandas(write, "path string, records long"), "archives").where("records > 0")


def read_archives(files: DataFrame) -> DataFrame:
    """Records and gaps of the WARC files in column ``path`` of ``files``.

    Returns ``path, kind, page_id, url, payload, payload_bytes, payload_digest, refers_to,
    gap_start, gap_end, reason``. ``kind`` is response or revisit, or ``gap`` for a range of
    bytes without a valid record. A revisit has no payload, but the length and digest of it.
    """
    columns = ["path", "kind", "page_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to",
               "gap_start", "gap_end", "reason"]

    def page(value: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
        return int(found[1]) if found else None

    def row(path: str, item: Record | Gap) -> tuple:
        if isinstance(item, Gap):
            return path, "gap", None, None, None, None, None, None, item.start, item.end, item.reason
        head, _, payload = item.block.partition(END)
        size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
        kind, digest = item.headers.get("warc-type"), item.headers.get("warc-payload-digest", "").partition(":")[2]
        return (path, kind, page(item.headers.get("warc-record-id")), item.headers.get("warc-target-uri"),
                None if kind == "revisit" else payload, int(size[1]) if size else len(payload),
                base64.b32decode(digest).hex() if digest else None, page(item.headers.get("warc-refers-to")),
                None, None, None)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        whole = {name: "Int64" for name in ("page_id", "payload_bytes", "refers_to", "gap_start", "gap_end")}
        return pd.DataFrame(rows, columns=columns).astype(whole)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, at = file_at(path)
                rows, held = [], 0
                with system.open_input_file(at) as source:
                    for item in salvage(source):
                        rows.append(row(path, item))
                        held += len(item.block) if isinstance(item, Record) else 0
                        if held >= 8 * READ_BYTES:
                            yield frame(rows)
                            rows, held = [], 0
                yield frame(rows)

    return files.select("path").repartition(max(1, files.count()), "path").mapInPandas(
        read, "path string, kind string, page_id long, url string, payload binary, payload_bytes long, "
              "payload_digest string, refers_to long, gap_start long, gap_end long, reason string")
