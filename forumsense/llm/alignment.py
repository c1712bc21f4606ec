"""Align the tokens of two tokenizers and count which ids stand for the same text.

Both tokenizers cut a text into runs of bytes. Offsets where tokens of both end
cut it into groups, and tokens that share a byte are linked. Most groups are one
token on either side. For these a table made beforehand gives the id of the
second tokenizer (B) that has the same bytes as an id of the first (A), so that
they are written and counted by their A id alone, in vectors as long as the
vocabulary. Only the pairs of irregular groups are counted by a shuffle.

Neither tokenizer has tokens that reach from a word into the next, so words are
encoded once and their ids remembered. Texts with white space before a space or
at the end are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.llm.bpe_automaton import SPACE_AFTER_SPACE
from forumsense.llm.storage import stored
from forumsense.llm.tokens import plain_token_ids, read_vocabulary, tokenizer_path
from forumsense.llm.words import text_blocks

PIECES_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Words kept per task process with their ids; when full, all are dropped.
KEPT_WORDS = 400_000
BLOCK_CHARACTERS = 500_000
# Pairs whose counts every task gets; counts of rarer ones are joined.
COMMON_PAIRS = 250_000


class TokenAligner:
    def __init__(self, a_path: str, b_path: str):
        self.a_path = a_path
        ids, _, special = read_vocabulary(a_path)
        self.a_bytes = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, i in ids.items():
            self.a_bytes[i] = token
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=b_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        single = [self.pieces.is_byte(i) for i in range(len(names))]  # written as <0xHH>
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if byte else p.replace(SPACE, " ").encode()
                        for p, byte in zip(names, single)]
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in names)
        self.a_size, self.b_size = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        self.a_spaced, self.b_spaced = (np.array([t[:1] == b" " for t in x]) for x in (self.a_bytes, self.b_bytes))

        known = {t: i for byte in (True, False) for i, t in enumerate(self.b_bytes) if single[i] == byte}
        self.same = np.array([known.get(t, -1) if t else -1 for t in self.a_bytes])
        # What a token adds to the written groups: an id and the mark after it, or a whole group.
        self.written = [f"{i}{mark}" for mark in ",|" for i in range(len(self.a_bytes))]
        self.written += [f"{i}{mark}" for mark in ",;" for i in range(len(self.b_bytes))]
        self.written += [f"{a}|{b};" for a, b in enumerate(self.same.tolist())]
        self.seen: dict[str, tuple[bytes, bytes] | None] = {}

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both tokenizers, or None if their tokens do not spell the text."""
        a = plain_token_ids(" " + text, self.a_path)
        b = np.array(self.pieces.encode(text), np.uint32)
        whole = (" " + text).encode("utf-8", "surrogatepass")
        if (b"".join(map(self.a_bytes.__getitem__, a.tolist())) != whole
                or b"".join(map(self.b_bytes.__getitem__, b.tolist())) != whole):
            return None
        return a, b

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, encoded as one text; each begins at a token with a space."""
        found = self._encode(" ".join(words))
        if found is None:
            for w in words:
                one = self._encode(w)
                self.seen[w] = one and tuple(ids.tobytes() for ids in one)
            return
        cut = []
        for ids, spaced in zip(found, (self.a_spaced, self.b_spaced)):
            at, raw = [*(4 * np.flatnonzero(spaced[ids])).tolist(), 4 * len(ids)], ids.tobytes()
            cut.append([raw[i:j] for i, j in zip(at, at[1:])])
        self.seen.update(zip(words, zip(*cut)))

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """The ids of both tokenizers for every text, as bytes."""
        by_word = {i: t.split(" ") for i, t in enumerate(texts)
                   if t and self.by_word and SPACE not in t and not SPACE_AFTER_SPACE.search(" " + t)}
        seen = self.seen
        if len(seen) > KEPT_WORDS:
            seen.clear()
        if new := list(set().union(*by_word.values()).difference(seen)):
            self._learn(new)
        out = []
        for i, text in enumerate(texts):
            if i in by_word:
                found = list(map(seen.__getitem__, by_word[i]))
                out.append((b"", b"") if None in found else tuple(map(b"".join, zip(*found))))
            else:
                whole = self._encode(text) if text else None
                out.append((b"", b"") if whole is None else tuple(ids.tobytes() for ids in whole))
        return out

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """One row per text, in the columns of ``ALIGNED``."""
        encoded = self.encode(texts)
        a, b = (np.frombuffer(b"".join(side), np.uint32).astype(np.int64) for side in zip(*encoded))
        n_a, n_b = (np.array([len(ids) // 4 for ids in side]) for side in zip(*encoded))
        a_first, b_first = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        # The last token of B that each token of A touches, and whether both end there.
        last = np.searchsorted(b_end, a_end)
        closes = b_end[last] == a_end
        b_closes = np.zeros(len(b), bool)
        b_closes[last[closes]] = True
        first = np.zeros(len(a), np.int64)
        first[1:] = last[:-1] + closes[:-1]
        links = last - first + 1

        opens = np.ones(len(a), bool)
        opens[1:] = closes[:-1]
        alone = opens & closes & (links == 1)
        alone[alone] = self.same[a[alone]] == b[last[alone]]

        # Tokens in writing order: those of A in a group, then those of B.
        group, b_group = np.cumsum(closes) - closes, np.cumsum(b_closes) - b_closes
        before_b = np.searchsorted(group, b_group, side="right")
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(b_group, group)] = np.where(
            alone, a + 2 * len(self.a_bytes) + 2 * len(self.b_bytes), a + closes * len(self.a_bytes))
        in_alone = np.zeros(len(b), bool)
        in_alone[last[alone]] = True
        order[np.arange(len(b)) + before_b] = np.where(
            in_alone, -1, b + 2 * len(self.a_bytes) + b_closes * len(self.b_bytes))
        written = [""] * len(texts)
        for t, (i, j) in enumerate(zip(a_first + b_first, (a_first + b_first)[1:])):
            if i < j:
                ids = order[i:j]
                written[t] = "".join(map(self.written.__getitem__, ids[ids >= 0].tolist()))[:-1]

        # Links with an id of the same bytes are told by the A id, all others by both ids.
        text = np.repeat(np.arange(len(texts)), n_a)
        of = np.repeat(np.arange(len(a)), links)
        to = first[of] + np.arange(len(of)) - np.repeat(np.cumsum(links) - links, links)
        same = self.same[a[of]] == b[to]
        columns = [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(text, closes, len(texts)).astype(np.int64)),
                   pa.array(np.bincount(text, links, len(texts)).astype(np.int64)), pa.array(written)]
        for chosen, code in ((same, a[of]), (~same, a[of] * len(self.b_bytes) + b[to])):
            width = len(self.a_bytes) * len(self.b_bytes)
            found, times = np.unique(text[of[chosen]] * width + code[chosen], return_counts=True)
            ends = np.searchsorted(found, np.arange(len(texts) + 1) * width).astype(np.int32)
            columns += [pa.ListArray.from_arrays(ends, pa.array(found % width)),
                        pa.ListArray.from_arrays(ends, pa.array(times))]
        return pa.RecordBatch.from_arrays(columns, ALIGNED)


ALIGNED = ["n_a", "n_b", "n_groups", "n_links", "groups", "same", "same_times", "pairs", "pair_times"]


@lru_cache(maxsize=2)
def aligner(a_path: str, b_path: str) -> TokenAligner:
    """One aligner per task process, kept from task to task."""
    return TokenAligner(a_path, b_path)


def pieces_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


def align_tokens(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """Both tokenizers' tokens of every text, aligned.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated
    rows are aligned once each. A encodes the text with a space before it, as B
    does by itself. Returns ``doc_id``, the numbers of tokens, groups and links,
    and ``groups`` as ``a1,a2|b1;a3|b2,b3``. ``same`` holds the A ids that are
    linked to the B id of the same bytes, ``pairs`` all other linked ids as
    ``a * (size of B) + b``, each once with the number of its links. Null and
    empty texts, and those that the tokens do not spell exactly, have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(tokenizer_path(tokenizer), pieces_path(pieces))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in text_blocks(texts, BLOCK_CHARACTERS):
                found = both.align(texts[a:b])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *found.columns],
                                                 ["doc_id", *ALIGNED])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "same array<long>, same_times array<long>, pairs array<long>, pair_times array<long>")


def _texts_with(aligned: DataFrame, size: int) -> np.ndarray:
    """In how many texts each A id is linked to the B id of the same bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(size, np.int64)
        for batch in batches:
            texts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        at = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(texts[at])], ["id", "n"])

    rows = aligned.select("same").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return out


def _row_sums(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """The sum of ``values``, one for each element of ``lists``, in every list."""
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


def count_links(aligned: DataFrame, tokenizer: str | None = None, pieces: str | None = None,
                common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Weigh the links of every text by how many texts of the corpus hold them.

    ``aligned`` has the columns ``same`` to ``pair_times`` of ``align_tokens``,
    which are replaced by ``count_sum``, the sum over all links of the number of
    texts where their ids are linked, and ``n_best``, the links whose number is
    the highest of their A id. Other columns stay. ``common_pairs`` bounds what
    every task gets; it changes how counts reach the texts, never the result.
    """
    spark = aligned.sparkSession
    sizes = aligner(tokenizer_path(tokenizer), pieces_path(pieces))
    a_size, b_size = len(sizes.a_bytes), len(sizes.b_bytes)
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("n")), "pair-counts")

    texts_with = _texts_with(rows, a_size)
    highest = texts_with.copy()
    most = counts.groupBy(F.expr(f"pair div {b_size}").alias("a")).agg(F.max("n").alias("n")).toArrow()
    at = most["a"].to_numpy()
    highest[at] = np.maximum(highest[at], most["n"].to_numpy())

    # Pairs in at least 2**k texts are common, for the least k with few enough of them.
    by_size = {r["k"]: r["pairs"] for r in counts.groupBy(F.floor(F.log2("n")).alias("k")).agg(
        F.count(F.lit(1)).alias("pairs")).collect()}
    k = next(k for k in range(65) if sum(n for size, n in by_size.items() if size >= k) <= common_pairs)
    common = counts.where(F.col("n") >= 2**k).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(
        (texts_with, highest, common["pair"].to_numpy(), common["n"].to_numpy()))

    kept = [c for c in rows.columns if c not in ("same", "same_times", "pairs", "pair_times")]
    link = pa.struct([("pair", pa.int64()), ("times", pa.int64())])
    schema = rows.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"),
                         F.expr("cast(null as array<struct<pair:bigint,times:bigint>>)").alias("_rare")).schema

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone, top, pairs, n = shared.value
        for batch in batches:
            same, same_times, other, other_times = (batch.column(c) for c in ("same", "same_times", "pairs", "pair_times"))
            ids, times = same.flatten().to_numpy(), same_times.flatten().to_numpy()
            total = _row_sums(times * alone[ids], same)
            best = _row_sums(times * (alone[ids] == top[ids]), same)
            ids, times = other.flatten().to_numpy(), other_times.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pairs, ids), max(0, len(pairs) - 1))
            known = pairs[at] == ids if len(pairs) else np.zeros(len(ids), bool)
            number = np.where(known, n[at], 0) if len(pairs) else np.zeros(len(ids), np.int64)
            total += _row_sums(times * number, other)
            best += _row_sums(times * (known & (number == top[ids // b_size])), other)
            ends = np.concatenate([[0], np.cumsum(_row_sums((~known).astype(np.int64), other))]).astype(np.int32)
            rare = pa.StructArray.from_arrays([pa.array(ids[~known]), pa.array(times[~known])], fields=list(link))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(best), pa.array(total), pa.ListArray.from_arrays(ends, rare)],
                schema.names)

    weighed = rows.mapInArrow(weigh, schema)
    if k == 0:  # every pair is common
        return weighed.drop("_row", "_rare")
    weighed = stored(weighed, "weighed-texts")
    tops = spark.createDataFrame(pa.table({"a": np.arange(a_size), "top": highest}))
    rare = (weighed.select("_row", F.inline("_rare")).join(counts.where(F.col("n") < 2**k), "pair")
            .join(F.broadcast(tops), F.expr(f"pair div {b_size}") == F.col("a"))
            .groupBy("_row").agg(F.sum(F.col("times") * F.col("n")).alias("_sum"),
                                 F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("_best")))
    return weighed.join(rare, "_row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)),
        "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}).drop("_row", "_rare", "_sum", "_best")
