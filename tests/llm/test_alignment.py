"""Token alignment and link counts against plain Python on small made-up texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from forumsense.llm import alignment, queries
from forumsense.session import fresh_dir

# Made-up texts for the tests, with odd white space, characters of several bytes and strings of special tokens.
TEXTS = ["", None, " x", "a  b", "x ", "▁ y", "<|endoftext|> z <s>", "\n", "a\n\nb c", "日本語 テキスト 😀é",
         "====== == = ====", "a\tb \t c", "ab" * 50 + " " + "=-" * 30, "\x00 a", "don't we'll 123 4567", "don't we'll 123 4567"]


@pytest.fixture(scope="module")
def files(tokenizer):
    return tokenizer, os.path.join(os.path.dirname(tokenizer), alignment.PIECES_FILE)


def _texts():
    rnd = random.Random(1)
    parts = [" ", "a", "the", "=", "==", "\n", "é", "中", "1", "ab ", " th", "o", " under", "stand"]
    return TEXTS + ["".join(rnd.choices(parts, k=rnd.randint(1, 30))) for _ in range(300)]


def _aligned(texts, files):
    """``(n_a, n_b, groups, links)`` of every text, token by token."""
    a_tokenizer, b_tokenizer = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_tokenizer.encode_special_tokens = True
    sizes = alignment.aligner(*files)
    for text in texts:
        a = a_tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tokenizer.encode(text) if text else []
        spelt = [b"".join(x[i] for i in ids) for x, ids in ((sizes.a_bytes, a), (sizes.b_bytes, b))]
        if not text or spelt != [(" " + text).encode()] * 2:
            yield 0, 0, "", Counter()
            continue
        spans = []
        for ids, of in ((a, sizes.a_bytes), (b, sizes.b_bytes)):
            at, side = 0, []
            for i in ids:
                side.append((at, at + len(of[i]), i))
                at += len(of[i])
            spans.append(side)
        links = Counter((i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e)
        groups, start = [], 0
        for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < end) for side in spans))
            start = end
        yield len(a), len(b), ";".join(groups), links


def test_groups_and_counts_equal_brute_force(spark, files):
    texts = _texts()
    want = list(_aligned(texts, files))
    texts_with = Counter(pair for *_, links in want for pair in links)
    highest = {}
    for (a, _), n in texts_with.items():
        highest[a] = max(n, highest.get(a, 0))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, groups string").repartition(3)
    for common in (alignment.COMMON_PAIRS, 20, 0):  # rare pairs are counted by a join
        got = {r["doc_id"]: r for r in alignment.count_links(
            alignment.align_tokens(docs, *files), *files, common_pairs=common).collect()}
        assert len(got) == len(texts)
        for i, (n_a, n_b, groups, links) in enumerate(want):
            r = got[i]
            assert (r["n_a"], r["n_b"], r["groups"]) == (n_a, n_b, groups)
            assert r["n_groups"] == (groups.count(";") + 1 if groups else 0) and r["n_links"] == links.total()
            assert r["count_sum"] == sum(n * texts_with[pair] for pair, n in links.items())
            assert r["n_best"] == sum(n for pair, n in links.items() if texts_with[pair] == highest[pair[0]])
    assert alignment.count_links(alignment.align_tokens(docs.limit(0), *files), *files).count() == 0


def test_words_are_forgotten_when_there_are_too_many(files, monkeypatch):
    texts = [t for t in _texts() if t]
    whole = alignment.TokenAligner(*files).align(texts)
    monkeypatch.setattr(alignment, "KEPT_WORDS", 5)
    small = alignment.TokenAligner(*files)
    assert [r for i in range(0, len(texts), 7) for r in small.align(texts[i:i + 7]).to_pylist()] == whole.to_pylist()


def test_digest_column(spark, files):
    folder = fresh_dir(spark, "test-alignment")
    spark.createDataFrame([(1, "hello"), (2, ""), (3, None)], "doc_id long, text string").write.parquet(
        f"{folder}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.align_tokenizers(spark, folder).collect()}
    (_, _, groups, _), = _aligned(["hello"], files)
    assert got[1]["groups_sha256"] == hashlib.sha256(groups.encode()).hexdigest()
    assert [tuple(got[i])[1:] for i in (2, 3)] == [(0, 0, 0, 0, 0, 0, "")] * 2
