"""Tables of bits that tell which 64-bit hashes may belong to a large set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table has at least 64 bits per hash, within these bounds (2 and 32 MB).
LEAST_BITS, MOST_BITS = 1 << 24, 1 << 28
BITS_PER_HASH = 64


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table with the bits of all ``hashes`` set (rows with one long, ``h``, read twice).

    The set's own size decides that of the table. Above its upper bound more
    and more hashes outside the set share a bit with one inside; those inside
    are always found.
    """
    size, wanted = LEAST_BITS, min(MOST_BITS, BITS_PER_HASH * hashes.count())
    while size < wanted:
        size *= 2
    bit = F.expr(f"pmod(h, {size}L) + 1")  # buckets are numbered, and start, at 1
    rows = hashes.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow()
    table = np.zeros(size // 8, np.uint8)
    for bucket, bits in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist()):
        at = (bucket - 1) * len(bits)
        table[at:at + len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def is_set(table: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Which of the hashes ``h`` have their bit set."""
    bit = h % np.uint64(8 * len(table))
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
