"""Benchmark passages in texts against a brute-force search on small made-up tables."""

import hashlib
import random
import re

from forumsense.llm import contamination, queries
from forumsense.session import fresh_dir

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def _brute_force(texts, items):
    """``(words, words hit, items found)`` of every text."""
    windows = {}
    for item, text in items:
        w = _words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(item)
    out = []
    for text in texts:
        w, hit, found = _words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


def _tables(seed):
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(12)] + ["Ünï", "É", "x y", "A", "a"]

    def text(low, high):
        return rnd.choice([" ", ", ", "\n"]).join(rnd.choices(vocabulary, k=rnd.randint(low, high)))

    items = [(i, text(8, 30)) for i in range(8)] + [(8, "Rare pair"), (9, "lonely"), (10, "one two three four"),
             (11, ""), (12, None), (None, "no name " * 6), (3, text(12, 12)), (13, "same " * 12)]
    texts = ["", None, "lonely", "rare-PAIR!", "two rare", "pair", "same " * 30, "no name " * 8, " . ", "one two three four five"]
    for _ in range(60):
        parts = [text(0, 25)] + [t or "" for _, t in rnd.choices(items, k=rnd.randint(0, 2))]
        rnd.shuffle(parts)
        texts.append(" ".join(parts)[rnd.randint(0, 20):])
    return texts + texts[-3:], items


def test_passages_equal_brute_force(spark):
    for seed in (1, 2):
        texts, items = _tables(seed)
        docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)],
                                     "doc_id long, text string, words string, window_id int").repartition(3)
        benchmark = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, window string")
        got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"])
               for r in contamination.find_benchmark(docs, benchmark).collect()}
        assert got == dict(enumerate(_brute_force(texts, items)))
        assert sum(hit > 0 for _, hit, _ in got.values()) > 10
    assert {r["n_hit"] for r in contamination.find_benchmark(docs, benchmark.limit(0)).collect()} == {0}
    assert contamination.find_benchmark(docs.limit(0), benchmark).count() == 0


def test_repeated_rows_are_judged_once_each(spark):
    docs = spark.createDataFrame([(1, "the rare pair"), (1, "the rare pair"), (None, "rare pair"), (None, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([("b", "rare pair"), ("b", "rare pair"), ("a", "Rare Pair")], "item_id string, text string")
    got = [tuple(r) for r in contamination.find_benchmark(docs, benchmark).collect()]
    assert sorted(got, key=str) == [(1, 3, 2, ["a", "b"]), (1, 3, 2, ["a", "b"]), (None, 0, 0, []), (None, 2, 2, ["a", "b"])]


def test_verdict_columns(spark):
    folder = fresh_dir(spark, "test-contamination")
    spark.createDataFrame([(1, "alpha beta"), (2, "gamma"), (3, None)], "doc_id long, text string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(10, "beta"), (9, "alpha beta")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.find_benchmark_passages(spark, folder).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert got == {1: (2, 2, 2, hashlib.sha256(b"10,9").hexdigest(), True), 2: (1, 0, 0, nothing, False),
                   3: (0, 0, 0, nothing, False)}
