"""Score texts for quality with boosted trees over statistics of each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumsense.llm.boosted_trees import BoostedTrees, fit
from forumsense.llm.words import text_blocks, words_of

# Most labelled texts that a classifier is fitted on; of more, those with the
# smallest hash of their id are taken.
FITTED_ROWS = 20_000
KEEP_FROM = 0.7

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), np.isin(_BYTES, list(b".,;:")),
    np.isin(_BYTES, list(b"!?")), np.isin(_BYTES, list(b"#*$%&|<>@=_~^+\\/{}[]")), _BYTES == 10,
    _BYTES >= 128]).astype(np.float64)
STATISTICS = ("log_bytes", "log_words", "capitals", "digits", "stops", "marks", "symbols", "line_breaks",
              "beyond_ascii", "word_length", "different_words", "most_frequent_word", "repeats_in_a_row",
              "different_triples", "words_per_line")


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` per text; mostly shares, so that length matters little."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for a, b in text_blocks(texts):
        w = words_of(texts[a:b])
        raw = np.frombuffer(w.data, dtype=np.uint8)
        sizes = np.array([len((t or "").encode("utf-8", "surrogatepass")) for t in texts[a:b]])
        starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        triple_at, triple = w.runs(3)
        triple_text = w.text[triple_at]
        triple_first = np.searchsorted(triple_text, np.arange(b - a + 1))
        for t in range(b - a):
            size, words = sizes[t], w.hash[w.first[t]:w.first[t + 1]]
            row, n = out[a + t], len(words)
            row[0], row[1] = np.log1p(size), np.log1p(n)
            if not n:
                continue
            counts = np.bincount(raw[starts[t]:starts[t] + size], minlength=256)
            row[2:9] = _CLASSES @ counts / size
            in_words = (w.end[w.first[t]:w.first[t + 1]] - w.start[w.first[t]:w.first[t + 1]]).sum()
            per_word = np.unique(words, return_counts=True)[1]
            triples = triple[triple_first[t]:triple_first[t + 1]]
            row[9:] = (in_words / n, len(per_word) / n, per_word.max() / n,
                       (words[1:] == words[:-1]).mean() if n > 1 else 0,
                       len(np.unique(triples)) / len(triples) if len(triples) else 1,
                       n / (counts[10] + 1))
    return out


def held_out(doc_id: Column) -> Column:
    """A repeatable quarter of all ids, never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_classifier(docs: DataFrame, labels: DataFrame, most_rows: int = FITTED_ROWS) -> BoostedTrees:
    """Learn ``labels.quality`` from the texts of at most ``most_rows`` labelled documents.

    Held-out ids, ids with differing labels and null labels are left out. Only
    the text is looked at, and only its statistics reach the driver.
    """
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
                          & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("_other"))
             .where("label = _other").select("doc_id", "label")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    width = len(STATISTICS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = statistics(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(rows.tolist(), pa.list_(pa.float64()))],
                ["doc_id", "label", "x"])

    rows = texts.select("doc_id", "text", F.col("label").cast("int")).mapInArrow(
        measure, "doc_id long, label int, x array<double>").toArrow().sort_by("doc_id")
    x = np.array(rows["x"].to_pylist()).reshape(-1, width)
    return fit(x, rows["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, from 0 to 1: how likely a text is a good one.

    Works on any table with ``text``; other columns are passed through, except
    a ``score`` of its own, which is replaced. Null and empty texts are scored
    by the model like all others.
    """
    docs = docs.drop("score")
    at = docs.columns.index("text")
    schema = docs.select("*", F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.probability(statistics(batch.column(at).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], schema.names)

    return docs.mapInArrow(run, schema)

