"""Remove passages that recur anywhere in a corpus.

A word goes if it lies in a window of ``window`` consecutive words that also
starts at another place, in the same text or another.

1. Every window is represented by one short phrase in it, the one with the
   least hash, so equal windows have equal phrases at the same place. Phrases
   are counted over the whole corpus, and a table of bits notes which recur.
   Where a text says the same few words again and again, neighbouring windows
   have the same phrase at different places; these count as one range.
2. Around each recurring phrase, its context (all windows it represents) is
   collected once per different wording, and contexts are dealt out by phrase.
   A phrase that is common in many wordings, such as the edge of a licence
   text, would give one task too many: its windows are dealt out one by one.
3. Each task confirms which windows of its contexts recur, compiles the
   recurring passages into Aho-Corasick automata of bounded size, and runs the
   contexts of all texts through them to locate every occurrence.
4. The places found are joined back to the texts and cut out. Neighbouring
   windows of a common phrase are joined as one run, since texts that quote the
   same passage have the same run.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumsense.llm.bit_table import bit_table, is_set
from forumsense.llm.storage import stored
from forumsense.llm.words import Words, range_hashes, text_blocks, words_of

WINDOW = 35
PHRASE = 8
# Occurrences from which on a phrase with differing contexts is common. This only decides how
# windows are dealt out, not which of them recur.
COMMON = 1_000
# Contexts that one automaton is compiled from.
AUTOMATON_CONTEXTS = 16_000

_SPANS = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each ``width`` consecutive values is, the first one of equals."""
    best, held = np.arange(len(values)), 1
    while held < width:
        step = min(held, width - held)
        one, two = best[:-step], best[step:]
        best = np.where(values[two] < values[one], two, one)
        held += step
    return best


def phrases(w: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, first, last, places)``: each phrase that represents the windows ``first`` to ``last``.

    Windows are named by their first word. ``places`` is at how many places the
    phrase represents them.
    """
    none = np.zeros(0, np.int64)
    if len(w.hash) < window:
        return none.astype(np.uint64), none, none, none
    starts = np.flatnonzero(w.text[:len(w.text) - window + 1] == w.text[window - 1:])
    if not len(starts):
        return none.astype(np.uint64), none, none, none
    at, hashes = w.runs(phrase)
    by_place = np.full(len(w.hash) - phrase + 1, np.iinfo(np.uint64).max, np.uint64)
    by_place[at] = hashes
    chosen = _first_least(by_place, window - phrase + 1)[starts]
    h = by_place[chosen]
    new = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (starts[1:] != starts[:-1] + 1)))
    places = np.add.reduceat(np.append(True, chosen[1:] != chosen[:-1]), new, dtype=np.int64)
    return h[new], starts[new], starts[np.append(new[1:], len(starts)) - 1], places


def _recurring_phrases(texts: DataFrame, window: int, phrase: int,
                       common: int) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of bits, set where a phrase with that hash recurs, and where it is common."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).to_pylist()
            for a, b in text_blocks(column):
                w = words_of(column[a:b])
                h, first, last, places = phrases(w, window, phrase)
                if not len(h):
                    continue
                order = np.argsort(h)
                digest = (range_hashes(w.hash, first, last + window) >> np.uint64(33)).astype(np.int32)[order]
                found, at = np.unique(h[order], return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.add.reduceat(places[order], at)),
                     pa.array(np.maximum.reduceat(places[order], at)), pa.array(np.minimum.reduceat(digest, at)),
                     pa.array(np.maximum.reduceat(digest, at))], ["h", "n", "most", "low", "high"])

    found = stored(texts.mapInArrow(count, "h long, n long, most long, low int, high int").groupBy("h").agg(
        F.sum("n").alias("n"), F.max("most").alias("most"), F.min("low").alias("low"),
        F.max("high").alias("high")).where("n > 1").select(
        "h", F.expr(f"n >= {common} and (low < high or most > 1)").alias("common")), "recurring-phrases")
    return bit_table(found.select("h")), bit_table(found.where("common").select("h"))


def _one_by_one(split: np.ndarray, first: np.ndarray, last: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, first, last)``: ranges ``first`` to ``last``, those in ``split`` cut into single windows."""
    count = np.where(split, last - first + 1, 1)
    row = np.repeat(np.arange(len(first)), count)
    start = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return row, start, np.where(split[row], start, last[row])


def _as_text(codes: np.ndarray) -> str:
    """A string with one character per word number; the surrogate range is left out."""
    points = codes + 1
    return (points + 0x800 * (points >= 0xD800)).astype("<u4").tobytes().decode("utf-32-le")


def locate(contexts: list[np.ndarray], copies: np.ndarray, window: int) -> list[list[tuple[int, int]]]:
    """Ranges of words in each context that lie in recurring passages.

    ``contexts`` are word digests. All contexts of a phrase must be among
    them, so that every window is seen as often as it occurs.
    """
    sizes = np.array([len(c) for c in contexts])
    first = np.concatenate([[0], np.cumsum(sizes)])
    words = np.concatenate(contexts)
    owner = np.repeat(np.arange(len(contexts)), sizes - window + 1)
    at = np.arange(len(owner)) + owner * (window - 1)
    _, which = np.unique(range_hashes(words.astype(np.uint64) + np.uint64(1), at, at + window),
                         return_inverse=True)
    recurs = np.bincount(which, copies[owner])[which] > 1
    # Passages: windows that recur, one after another, in one context.
    edge = np.flatnonzero(np.diff(np.concatenate([[0], recurs, [0]])
                                  ) != 0) if len(owner) else np.zeros(0, np.int64)
    breaks = np.flatnonzero(recurs[1:] & recurs[:-1] & (owner[1:] != owner[:-1])) + 1
    starts = np.sort(np.concatenate([edge[0::2], breaks]))
    ends = np.sort(np.concatenate([edge[1::2], breaks])) - 1
    found: list[list[tuple[int, int]]] = [[] for _ in contexts]
    for low in range(0, len(contexts), AUTOMATON_CONTEXTS):
        high = min(len(contexts), low + AUTOMATON_CONTEXTS)
        _, numbers = np.unique(words[first[low]:first[high]], return_inverse=True)
        text, shift = _as_text(numbers), first[low]
        mine = (owner[starts] >= low) & (owner[starts] < high)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for a, b in zip(at[starts[mine]] - shift, at[ends[mine]] - shift + window):
            automaton.add_word(text[a:b], int(b - a))
        if not len(automaton):
            continue
        automaton.make_automaton()
        for c in range(low, high):
            for last, length in automaton.iter(text[first[c] - shift:first[c + 1] - shift]):
                found[c].append((last + 1 - length, last + 1))
    return found


def _runs(split: np.ndarray, row: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where runs begin: neighbouring windows that were cut from the same range make one run."""
    goes_on = split[1:] & (row[1:] == row[:-1]) & (first[1:] == first[:-1] + 1)
    return np.flatnonzero(np.append(True, ~goes_on)) if len(row) else row


def _contexts(texts: DataFrame, recurring, window: int, phrase: int, known=None) -> DataFrame:
    """Contexts of recurring phrases and what they say, or with ``known`` where they are.

    Every window of a common phrase is a context of its own, named by its hash
    in place of the phrase's. ``known`` is a table of the contexts to look for;
    neighbouring ones of a common phrase make one row, a run, with its contexts.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, common = recurring.value
        for batch in batches:
            column = batch.column(2).to_pylist()
            for a, b in text_blocks(column):
                w = words_of(column[a:b])
                h, first, last, _ = phrases(w, window, phrase)
                keep = is_set(table, h)
                h, first, last = h[keep], first[keep], last[keep]
                split = is_set(common, h)
                row, first, last = _one_by_one(split, first, last)
                last, split = last + window, split[row]
                context = range_hashes(w.hash, first, last)
                if known is None:
                    h = np.where(split, context, h[row])
                    _, at, n = np.unique(context, return_index=True, return_counts=True)
                    digests = (w.hash >> np.uint64(32)).astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(h[at].view(np.int64)), pa.array(context[at].view(np.int64)), pa.array(n),
                         pa.array([digests[i:j].tobytes() for i, j in zip(first[at], last[at])],
                                  pa.binary())], ["phrase", "context", "n", "words"])
                else:
                    keep = is_set(known.value, context)
                    split, row, first, last, context = (x[keep] for x in (split, row, first, last, context))
                    begin = _runs(split, row, first)
                    edges = np.append(begin, len(row))
                    first, last = first[begin], last[edges[1:] - 1]
                    t = pa.array(w.text[first] + a)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(t), batch.column(1).take(t),
                         pa.array(range_hashes(w.hash, first, last).view(np.int64)),
                         pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(context.view(np.int64))),
                         pa.array(first - w.first[w.text[first]])],
                        ["id_key", "text_key", "run", "contexts", "at"])

    return texts.mapInArrow(collect, "phrase long, context long, n long, words binary" if known is None
                            else "id_key long, text_key long, run long, contexts array<long>, at long")


def _moved(by: str) -> Column:
    """All ``spans`` of a group in one list, each moved by column ``by``."""
    return F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(
        (s["a"] + F.col(by)).alias("a"), (s["b"] + F.col(by)).alias("b")))))


def cut(text: str, spans: list[tuple[int, int]]) -> tuple[str, int, int]:
    """``(text without the words in spans, words, words removed)``; other white space stays."""
    w = words_of([text])
    n = len(w.hash)
    change = np.zeros(n + 1, np.int64)
    for a, b in spans:
        change[a] += 1
        change[b] -= 1
    gone = np.cumsum(change)[:n] > 0
    if not gone.any():
        return text, n, 0
    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    parts, at = [], 0
    for a, b in zip(edge[0::2], edge[1::2]):
        parts.append(w.data[at:w.start[a]])
        at = w.start[b] if b < n else len(w.data) - 1
    parts.append(w.data[at:-1])
    return b"".join(parts).decode("utf-8", "surrogatepass"), n, int(gone.sum())


def remove_repeats(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE,
                   common: int = COMMON) -> DataFrame:
    """Cut recurring passages out of ``text`` and add ``n_words`` and ``n_removed``.

    ``docs`` has ``doc_id`` and ``text``; other columns stay, except that
    ``n_words`` and ``n_removed`` are replaced. Windows are judged on the given
    texts, not on what is left of them, and no copy is spared. Texts with fewer
    words than ``window`` and null texts stay as they are. ``common`` changes
    how the work is dealt out, never the result.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    keys = [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key"),
            F.xxhash64("text").alias("text_key")]
    texts = docs.where("text is not null").select(*keys, "text")
    table = spark.sparkContext.broadcast(_recurring_phrases(texts.select("text"), window, phrase, common))

    wordings = _contexts(texts, table, window, phrase).groupBy("phrase", "context").agg(
        F.sum("n").alias("n"), F.first("words").alias("words"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0

        def located(t: pa.Table) -> pa.RecordBatch:
            found = locate([np.frombuffer(c, "<u4") for c in t["words"].to_pylist()],
                           t["n"].to_numpy(), window)
            at = [i for i, spans in enumerate(found) if spans]
            spans = [[{"a": a, "b": b} for a, b in found[i]] for i in at]
            return pa.RecordBatch.from_arrays(
                [t["context"].take(pa.array(at, pa.int64())).combine_chunks(), pa.array(spans, _SPANS)],
                ["context", "spans"])

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= AUTOMATON_CONTEXTS:
                # All contexts of a phrase stay together; those of the last one may go on.
                t = pa.Table.from_batches(held)
                phrase_of = t["phrase"].to_numpy()
                whole = int(np.searchsorted(phrase_of, phrase_of[-1]))
                if whole:
                    yield located(t.slice(0, whole))
                held = t.slice(whole).to_batches()
                rows = t.num_rows - whole
        if rows:
            yield located(pa.Table.from_batches(held))

    passages = stored(wordings.repartition("phrase").sortWithinPartitions("phrase").mapInArrow(
        confirm, "context long, spans array<struct<a:long,b:long>>"), "repeated-passages")
    known = spark.sparkContext.broadcast(bit_table(passages.select(F.col("context").alias("h"))))
    places = stored(_contexts(texts, table, window, phrase, known), "places")
    table.destroy()
    known.destroy()
    # Stored, so that Spark can split the join below where one run is in very many texts.
    runs = stored(places.groupBy("run").agg(F.first("contexts").alias("contexts")).select(
        "run", F.posexplode("contexts").alias("nth", "context")).join(passages, "context").groupBy("run").agg(
        _moved("nth").alias("spans")), "repeated-runs")
    per_text = places.select("id_key", "text_key", "run", "at").join(runs, "run").groupBy(
        "id_key", "text_key").agg(_moved("at").alias("_spans"))

    at = docs.columns.index("text")
    schema = docs.select("*", F.lit(0).cast("long").alias("n_words"),
                         F.lit(0).cast("long").alias("n_removed")).schema

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(None, 0, 0) if text is None else cut(text, [(s["a"], s["b"]) for s in spans or ()])
                    for text, spans in zip(batch.column(at).to_pylist(), batch.column(-1).to_pylist())]
            text, n, gone = zip(*rows) if rows else ((), (), ())
            columns = batch.columns[:-1]
            columns[at] = pa.array(text, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n, pa.int64()), pa.array(gone, pa.int64())], schema.names)

    return docs.select("*", *keys).join(per_text, ["id_key", "text_key"], "left").select(
        *docs.columns, "_spans").mapInArrow(remove, schema)
