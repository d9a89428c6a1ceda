"""A bit filter of bounded size: which 64-bit hashes may be in a set.

The bits are set by Spark's bitmap aggregates. The filter takes at most LARGEST_BITS / 8 bytes
whatever the set, so it can be broadcast. It never misses a member; how many others it lets
through depends on how full it is, which costs later steps work but changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALLEST_BITS, LARGEST_BITS = 1 << 20, 1 << 29
BITS_PER_MEMBER = 16


class BitFilter:
    """Bits by hash value, modulo their number."""

    def __init__(self, size: int, pages: dict[int, bytes]):
        self.mask = np.uint64(size - 1)
        self.bits = np.zeros(size // 8, np.uint8)
        for number, page in pages.items():
            self.bits[number * len(page):(number + 1) * len(page)] = np.frombuffer(page, np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False where a hash is certainly not in the set."""
        at = hashes & self.mask
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def bit_filter(hashes: DataFrame) -> BitFilter:
    """Filter of the 64-bit integers in column ``hash``."""
    size = SMALLEST_BITS
    members = hashes.count()
    while size < min(members * BITS_PER_MEMBER, LARGEST_BITS):
        size *= 2
    bit = F.col("hash").bitwiseAND(F.lit(size - 1)) + 1
    pages = hashes.groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()  # size / 8 bytes at most
    return BitFilter(size, {row["page"] - 1: bytes(row["bits"]) for row in pages})
