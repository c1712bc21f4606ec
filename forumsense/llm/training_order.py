"""Write tokens in training order: shuffled once, then read front to back.

A keyed Feistel permutation gives the token sequence of every document its
slot in one global order; results outside the range are permuted again until
they fall into it (cycle walking), so no slot is given twice. Equal ranges of
slots form shards. A task writes its shard as records of equal length, filled
with the sequences in order of slot, so record ``r`` starts at byte ``r *
stride`` and a reader that remembers ``(shard, record)`` can go on from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.llm.storage import stored
from forumsense.llm.tokens import read_vocabulary, token_ids, tokenizer_path
from forumsense.llm.words import mix

RECORD_LENGTH = 2048
SHARD_DOCUMENTS = 8192
ROUNDS = 6
TOKEN_TYPE = np.dtype("<u2")


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of ``range(size)`` chosen by ``key``, applied to each of ``index``.

    ``size`` is at most 2**64. If it is above 2**63, results are less by 2**63,
    so that they fit signed numbers in the same order.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
               ^ np.uint64(key % 2**64))
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] > np.uint64(size - 1)]
    return (out ^ np.uint64(1 << 63 if size > 1 << 63 else 0)).view(np.int64)


def shard_path(folder: str, shard: int) -> str:
    return f"{folder.rstrip('/')}/shard-{shard:06d}.bin"


def write_shards(docs: DataFrame, folder: str, key: int = 0, record_length: int = RECORD_LENGTH,
                 shard_documents: int = SHARD_DOCUMENTS, tokenizer: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and write them to ``folder`` in the order chosen by ``key``.

    Returns where each document went: ``doc_id, slot, shard, first_token,
    n_tokens``, counted in tokens from the start of the shard. Every document
    ends with the tokenizer's end-of-text id, which also fills up the last
    record of a shard; a null text is that id alone. Rows with the same id
    share a slot and lie side by side. Rows without an id are spread over all
    slots by a hash of their text. Other columns are ignored.

    ``folder`` must be one that all executors reach. A task writes to a name of
    its own and renames the finished file, so a repeated task does no harm.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    seen = rows.agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least"),
                    F.max("doc_id").alias("most")).first()
    least = seen["least"] or 0
    size = max((seen["most"] or 0) - least + 1, seen["n"], 1)
    shards = max(1, -(-seen["n"] // shard_documents))
    lowest = -(1 << 63) if size > 1 << 63 else 0

    @F.pandas_udf("long")
    def slot(known: pd.Series, value: pd.Series) -> pd.Series:
        """``value`` is the id, or without one the hash of the text."""
        value = value.to_numpy(np.int64)
        from_least = value.view(np.uint64) - np.uint64(least % 2**64)
        by_hash = value.view(np.uint64) % np.uint64(min(size, 2**64 - 1))
        return pd.Series(permute(np.where(known, from_least, by_hash), size, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path(tokenizer)
        end_id = max(read_vocabulary(path)[2].values())
        store, base = fs.FileSystem.from_uri(folder)
        shard, at, out, name = None, 0, None, ""

        def finish() -> None:
            out.write(np.full(-at % record_length, end_id, TOKEN_TYPE).tobytes())
            out.close()
            store.move(name, shard_path(base, shard))

        for batch in batches:
            placed = []
            for doc, text, own_shard in zip(batch.column(0), batch.column(1), batch.column(3).to_pylist()):
                if own_shard != shard:
                    if out is not None:
                        finish()
                    shard, at = own_shard, 0
                    store.create_dir(base, recursive=True)
                    name = f"{base}/.{uuid.uuid4().hex}"
                    out = store.open_output_stream(name)
                ids = np.append(token_ids(text.as_py(), path), end_id).astype(TOKEN_TYPE)
                out.write(ids.tobytes())
                placed.append((at, len(ids)))
                at += len(ids)
            first, n = zip(*placed) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(first, pa.int64()),
                 pa.array(n, pa.int64())], ["doc_id", "slot", "shard", "first_token", "n_tokens"])
        if out is not None:
            finish()

    place = slot(F.col("doc_id").isNotNull(), F.coalesce("doc_id", F.xxhash64("text")))
    share = (F.col("slot").cast("double") - F.lit(float(lowest))) / F.lit(float(size))
    ordered = rows.withColumn("slot", place).withColumn(
        "shard", F.least(F.floor(share * shards), F.lit(shards - 1)).cast("int"))
    dealt = ordered.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot", "text")
    return stored(dealt.mapInArrow(
        write, "doc_id long, slot long, shard int, first_token long, n_tokens long"), "training-order")


def read_records(folder: str, shard: int, first: int = 0, count: int | None = None,
                 record_length: int = RECORD_LENGTH) -> np.ndarray:
    """``count`` records (all that follow, without it) from record ``first`` of a shard."""
    stride = record_length * TOKEN_TYPE.itemsize
    store, base = fs.FileSystem.from_uri(folder)
    with store.open_input_file(shard_path(base, shard)) as f:
        records = f.size() // stride - first
        if count is not None:
            records = min(records, count)
        data = f.read_at(max(0, records) * stride, first * stride)
    return np.frombuffer(data, TOKEN_TYPE).reshape(-1, record_length)
