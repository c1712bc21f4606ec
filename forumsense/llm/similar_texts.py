"""Group texts whose sets of word sequences are nearly equal.

Every text becomes the set of its sequences of ``words`` words (shingles). The
shingles are put in many global orders at once, each by a hash of its own. Two
sets of Jaccard similarity ``s`` have the same first shingle in an order with
probability ``s``. A filter asks for the same first shingle in several orders
together, which sets that share just a passage rarely pass; enough filters are
used that a pair at the threshold passes at least one but for a chance of
``MISSED``. Texts joined by a filter, directly or through others, form a
cluster, and inside clusters all pairs are compared exactly. Equal sets are
collapsed before all this, so copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.llm.components import components
from forumsense.llm.storage import stored
from forumsense.llm.words import mix, text_blocks, words_of

WORDS = 5
PERCENT = 80
ORDERS_PER_FILTER = 3
MISSED = 1e-11
# Shingles that a task compares at once; a cluster with more is dealt out in blocks.
BLOCK_SHINGLES = 250_000


def filters_needed(percent: int, orders: int = ORDERS_PER_FILTER, missed: float = MISSED) -> int:
    """How many filters miss a pair at the threshold with probability ``missed`` at most."""
    passes = (percent / 100) ** orders
    return 1 if passes >= 1 else math.ceil(math.log(missed) / math.log(1 - passes))


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(first, hashes)``: text ``t`` has the distinct ``hashes[first[t]:first[t + 1]]``, sorted.

    A-Z count as a-z. A text with fewer words than ``words`` has one shingle,
    all its words; one without words has none.
    """
    w = words_of(texts, lower=True)
    per_text = np.diff(w.first)
    at, hashes = w.runs(words)
    text = w.text[at]
    for n in range(1, words):
        at, short = w.runs(n)
        whole = per_text[w.text[at]] == n
        text, hashes = np.concatenate([text, w.text[at[whole]]]), np.concatenate([hashes, short[whole]])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    text, hashes = text[new], hashes[new]
    return np.searchsorted(text, np.arange(len(texts) + 1)), hashes


def _sketches(docs: DataFrame, words: int, filters: int, orders: int) -> DataFrame:
    """``doc_id, n_shingles, f1, f2, keys``: a fingerprint of the set, and its filter keys."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 2**63, filters * orders, dtype=np.uint64) | np.uint64(1)
    salts = rng.integers(1, 2**63, filters * orders, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in text_blocks(texts):
                first, h = shingle_sets(texts[a:b], words)
                n = np.diff(first)
                some = np.flatnonzero(n)
                prints = np.zeros((2, b - a), np.uint64)
                keys = np.zeros((b - a, filters), np.uint64)
                if len(some):
                    starts = first[:-1][some]
                    for p, salt in zip(prints, salts):
                        p[some] = np.add.reduceat(mix(h ^ salt), starts)
                    for f in range(filters):
                        key = np.full(len(some), f, np.uint64)
                        for o in range(f * orders, (f + 1) * orders):
                            key = mix(key ^ np.minimum.reduceat((h ^ salts[o]) * factors[o], starts))
                        keys[some, f] = key
                flat = pa.array(keys.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(n.astype(np.int64)),
                     pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(b - a + 1, dtype=np.int32) * filters, flat)],
                    ["doc_id", "n_shingles", "f1", "f2", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, f1 long, f2 long, keys array<long>")


def _clusters(sketches: DataFrame) -> DataFrame:
    """``node, component`` of the texts that some filter puts together."""
    buckets = sketches.select("doc_id", F.explode("keys").alias("key"))
    centres = buckets.groupBy("key").agg(F.min("doc_id").alias("v"), F.count(F.lit(1)).alias("n"))
    edges = buckets.join(centres.where("n > 1"), "key").select(F.col("doc_id").alias("u"), "v")
    return components(edges)


def _links(ids: np.ndarray, copies: np.ndarray, block: np.ndarray, texts: list[str | None],
           words: int, percent: int, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(root, links)`` of each text: its least connected id here, and how many texts it links to.

    Compares all pairs, or without ``within`` those from different blocks.
    """
    first, hashes = shingle_sets(texts, words)
    sizes = np.diff(first)
    known, numbers = np.unique(hashes, return_inverse=True)
    root = np.arange(len(ids))
    links = np.zeros(len(ids), dtype=np.int64)
    marked = np.zeros(len(known), dtype=bool)
    for i in range(len(ids) - 1):
        own = numbers[first[i]:first[i + 1]]
        marked[own] = True
        rest = first[i + 1:-1]
        shared = np.add.reduceat(marked[numbers[first[i + 1]:]].astype(np.int64), rest - first[i + 1])
        marked[own] = False
        linked = 100 * shared >= percent * (sizes[i] + sizes[i + 1:] - shared)
        if not within:
            linked &= block[i + 1:] != block[i]
        j = np.flatnonzero(linked) + i + 1
        if len(j):
            links[i] += copies[j].sum()
            links[j] += copies[i]
            joined = np.unique(root[np.append(j, i)])
            root[np.isin(root, joined)] = joined[0]
    return ids[root], links


def group_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Connect texts whose shingle sets have ``100 * shared >= percent * all``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the least ``doc_id`` that links lead to) and ``n_links`` (texts that it
    links to directly). A null text or one without words has no shingles and
    links with nothing.
    """
    filters = filters_needed(percent)
    sketches = stored(_sketches(docs, words, filters, ORDERS_PER_FILTER), "sketches")
    sets = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("f1", "f2").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.first("n_shingles").alias("size")), "shingle-sets")
    firsts = sets.select(F.col("first_id").alias("doc_id"))
    clusters = stored(_clusters(sketches.join(firsts, "doc_id", "left_semi")), "clusters").join(
        sets.select(F.col("first_id").alias("node"), "copies", "size"), "node")

    blocks = clusters.groupBy("component").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = clusters.join(blocks, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(dealt, "node").select(
        "node", "text", "copies", "block", "component",
        F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        within = key[1].as_py() == key[2].as_py()
        root, links = _links(ids, copies, block, table["text"].to_pylist(), words, percent, within)
        return pa.table({"node": ids, "root": root, "links": links})

    linked = stored(members.groupBy("component", "one", "two").applyInArrow(
        link, "node long, root long, links long"), "links")
    found = components(linked.select(F.col("node").alias("u"), F.col("root").alias("v")))
    per_set = (sets.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
               .join(linked.groupBy(F.col("node").alias("first_id")).agg(F.sum("links").alias("links")),
                     "first_id", "left")
               .select("f1", "f2", F.coalesce("component", "first_id").alias("component"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return sketches.select("doc_id", "n_shingles", "f1", "f2").join(per_set, ["f1", "f2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))
