"""Pack documents into training sequences of fixed length with little padding.

Each document becomes its token ids and one end id. It is cut into pieces of
full sequence length and a rest. The pieces are packed by *shortest pack
first* over the histogram of their lengths: lengths are placed from the
longest down, each into the pack that is shortest so far and still has room,
many equal packs at a time. The histogram has at most one bin per length, so
this runs on the driver at any size of the input and yields packing patterns
with a count each. The patterns are then joined back to the pieces by the rank
of each piece among those of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.llm.storage import stored
from forumsense.llm.tokens import token_ids, tokenizer_path

SEQUENCE_LENGTH = 2048
END_ID = 1

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "part long, place long")


def document_pieces(docs: DataFrame, length: int = SEQUENCE_LENGTH, end_id: int = END_ID,
                    tokenizer: str | None = None) -> DataFrame:
    """Cut every document into pieces of at most ``length`` ids.

    ``part`` is the task that made the row and ``place`` counts the pieces of
    one length within that task: together they rank the pieces of a length
    without sorting them. Store the result before using them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path(tokenizer)
        part = TaskContext.get().partitionId()
        seen = np.zeros(length + 1, dtype=np.int64)
        for batch in batches:
            out: list[list[int | None]] = [[] for _ in range(7)]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py(), path), end_id).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    n = len(piece)
                    row = (doc, start, n, zlib.crc32(piece.tobytes()), len(ids), part, int(seen[n]))
                    seen[n] += 1
                    for column, value in zip(out, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in out],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns ``(lengths, number of packs)`` for ``counts`` pieces of each length.

    The number of patterns depends on the number of different lengths, not on
    the number of pieces.
    """
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        made: list[tuple[int, tuple[int, ...], int]] = []
        while left:
            room = max((r for r, packs in by_room.items() if packs and r >= length), default=None)
            if room is None:
                # No open pack has room: fill new ones with as many of this length as fit.
                each = min(capacity // length, left)
                made.append((capacity - each * length, (length,) * each, left // each))
                left %= each
                continue
            lengths, packs = by_room[room].pop()
            each = min(room // length, max(1, left // packs))
            used = min(packs, left // each)
            if used < packs:
                by_room[room].append((lengths, packs - used))
            made.append((room - each * length, lengths + (length,) * each, used))
            left -= used * each
        for room, lengths, packs in made:
            by_room.setdefault(room, []).append((lengths, packs))
    return [p for room in sorted(by_room) for p in by_room[room]]


def pattern_slots(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows ``(first rank, first sequence, offset)`` in order of rank."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for lengths, packs in patterns:
        offset = 0
        for length in lengths:
            slots.setdefault(length, []).append((used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + packs
            offset += length
        sequence += packs
    return {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()}


def pack(docs: DataFrame, length: int = SEQUENCE_LENGTH, end_id: int = END_ID,
         tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document, with its place in a packed sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is packed as its end id alone; repeated rows are packed once
    each. Returns ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``: the piece holds the document's ids from ``start``
    and lies at ``offset`` of its sequence, without gaps.
    """
    pieces = stored(document_pieces(docs, length, end_id, tokenizer), "packing-pieces")
    per_task = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in
                 per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = pattern_slots(pack_histogram(histogram, length))

    # Rank of a piece: those of its length in earlier tasks, then its place in its own.
    before = per_task.selectExpr(
        "length", "part", "sum(n) over (partition by length order by part) - n as before")
    ranked = pieces.join(before, ["length", "part"]).withColumn(
        "rank", F.col("before") + F.col("place"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(n).to_numpy() for n in ("length", "rank"))
            sequence, offset = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
            for n in np.unique(lengths):
                rows, table = np.flatnonzero(lengths == n), slots[int(n)]
                at = np.searchsorted(table[:, 0], ranks[rows], side="right") - 1
                sequence[rows] = table[at, 1] + ranks[rows] - table[at, 0]
                offset[rows] = table[at, 2]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequence), pa.array(offset)],
                [*names, "sequence_id", "offset"])

    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank").mapInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
               "sequence_id long, offset long")
