"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes.

A word is a run of characters other than space and the control characters
tab to carriage return. All those are single bytes in UTF-8, so the texts are
split on their bytes. Hashes are polynomials over the bytes (or over the word
hashes, for runs of words) taken from running sums, so one pass gives the hash
of every word and of every run of ``n`` consecutive words. Such hashes of long
strings can be made to collide, so long words get one of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

WHITE = b"\t\n\x0b\x0c\r "
BLOCK_BYTES = 500_000
# Bytes from which on a word is hashed by itself.
LONG_WORD = 64

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE)] = False
_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            t = np.full(n, base, dtype=np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        if n > 4 * BLOCK_BYTES:
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal ranges hash equally anywhere."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.empty(len(values) + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


@dataclass
class Words:
    """The words of a block of texts.

    ``data`` holds the texts' bytes, one line break between texts; word ``i``
    is ``data[start[i]:end[i]]`` and belongs to text ``text[i]`` of the block.
    Text ``t`` has the words ``first[t]:first[t + 1]``.
    """

    data: bytes
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """``(index of first word, hash)`` of every run of ``n`` words inside one text."""
        m = len(self.hash) - n + 1
        if m <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:m] == self.text[n - 1:])
        return at, range_hashes(self.hash, at, at + n)


def words_of(texts: list[str | None], lower: bool = False) -> Words:
    """Split ``texts`` into words; a null text has none. ``lower`` folds A-Z only."""
    encoded = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(encoded) + b"\n"
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = _IS_WORD[raw]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[0::2], edge[1::2]
    ends_of_texts = np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)
    first = np.concatenate([[0], np.searchsorted(start, ends_of_texts)]).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[raw]
    hashes = range_hashes(values, start, end)
    for i in np.flatnonzero(end - start >= LONG_WORD).tolist():
        word = data[start[i]:end[i]]
        hashes[i] = int.from_bytes(blake2b(word.lower() if lower else word, digest_size=8).digest(), "little")
    return Words(data, start, end, text, first, hashes)


def text_blocks(texts: list[str | None], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges ``(a, b)`` of consecutive texts of about ``size`` characters together.

    Keeps the working arrays of ``words_of`` small however many rows arrive at
    once; a text longer than ``size`` is a block of its own.
    """
    a, held = 0, 0
    for b, t in enumerate(texts):
        n = len(t) if t else 0
        if held and held + n > size:
            yield a, b
            a, held = b, 0
        held += n + 1
    if a < len(texts):
        yield a, len(texts)
