"""Token ids, the BPE automaton, packing and the training order."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from forumsense.llm import packing, training_order
from forumsense.llm.bpe_automaton import codec, encode_and_decode
from forumsense.llm.tokens import token_ids
from forumsense.session import fresh_dir

# Made-up texts for the tests, with odd white space, letters and special tokens.
TEXTS = ["", None, "hello world", " two  spaces\n\n end ", "a" * 300, "don't  we'll\tsay 12³ ½ é中😀",
         "<|endoftext|>x <|endoftext|>", "\u00a0\u2003x", "the cat sat on the mat. " * 500, "hello world"]


def _docs(spark, texts):
    rows = [(i, t, 0, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, offset string")


def _random_texts(n):
    rnd = random.Random(5)
    parts = ["a", "aa", "the", " ", "  ", "\n", "é", "'s", "<|endoftext|>", "1", "中", "ing", "==", "!", "ba"]
    return ["".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(n)]


def test_ids_and_automaton_equal_the_tokenizers_library(tokenizer):
    reference, own = Tokenizer.from_file(tokenizer), codec(tokenizer)
    for text in [t for t in TEXTS if t is not None] + _random_texts(2000):
        ids = reference.encode(text, add_special_tokens=False).ids
        joined, n, decoded = own.round_trip(text)
        assert joined == ",".join(map(str, ids)) and n == len(ids)
        assert decoded == reference.decode(ids, skip_special_tokens=False)
        assert token_ids(text, tokenizer).tolist() == ids


def test_a_very_long_run_of_white_space_is_encoded_whole(tokenizer):
    # Made-up text with more white space in a row than the fast splitter can take.
    text = "<|endoftext|>start" + " \n" * 600_000 + "end 12"
    ids = token_ids(text, tokenizer)
    assert ids.dtype == np.uint32
    assert ids.tolist() == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
    assert Tokenizer.from_file(tokenizer).decode(ids.tolist(), skip_special_tokens=False) == text


def test_encode_and_decode_keeps_every_row(spark, tokenizer):
    rows = encode_and_decode(_docs(spark, TEXTS), tokenizer).collect()
    assert {r["doc_id"]: r["decoded"] for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert encode_and_decode(_docs(spark, []), tokenizer).count() == 0


def test_packing_holds_every_id_once(spark, tokenizer):
    length = 64
    rows = packing.pack(_docs(spark, TEXTS), length, tokenizer=tokenizer).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(by_doc) == list(range(len(TEXTS)))
    for doc, pieces in by_doc.items():
        ids = np.append(token_ids(TEXTS[doc], tokenizer), packing.END_ID).astype("<u4")
        at = 0
        for r in sorted(pieces, key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n
        assert at <= length
    assert packing.pack(_docs(spark, []), tokenizer=tokenizer).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_places_all_lengths(seed):
    rnd = random.Random(seed)
    counts = dict(Counter(rnd.choices(range(1, 65), k=rnd.choice([1, 7, 400, 5000]))))
    patterns = packing.pack_histogram(dict(counts), 64)
    placed = Counter()
    for lengths, packs in patterns:
        assert packs > 0 and sum(lengths) <= 64
        for n in lengths:
            placed[n] += packs
    assert placed == counts
    if sum(counts.values()) >= 400:
        assert sum(k * v for k, v in counts.items()) > 0.95 * 64 * sum(p for _, p in patterns)


def test_permutation_gives_each_slot_once():
    for size in (1, 2, 3, 100, 4097):
        slots = training_order.permute(np.arange(size), size, key=3)
        assert sorted(slots) == list(range(size))
    assert (training_order.permute(np.arange(100), 100, 3) != training_order.permute(np.arange(100), 100, 4)).any()


def test_training_order_round_trip(spark, tokenizer):
    texts = TEXTS + _random_texts(60)
    docs = _docs(spark, texts).union(_docs(spark, ["no id"]).selectExpr("cast(null as long)", "text", "length", "offset"))
    folder = fresh_dir(spark, "test-shards")
    rows = training_order.write_shards(docs, folder, key=9, record_length=32, shard_documents=20,
                                       tokenizer=tokenizer).collect()
    assert len(rows) == len(texts) + 1 and len({r["shard"] for r in rows}) > 1
    for r in rows:
        text = "no id" if r["doc_id"] is None else texts[r["doc_id"]]
        record, skip = divmod(r["first_token"], 32)
        ids = training_order.read_records(folder, r["shard"], record, record_length=32).ravel()
        assert ids[skip:skip + r["n_tokens"] - 1].tolist() == token_ids(text, tokenizer).tolist()
        assert ids[skip + r["n_tokens"] - 1] == 50256
    order = sorted(rows, key=lambda r: (r["shard"], r["first_token"]))
    assert [r["slot"] for r in order] == sorted(r["slot"] for r in rows)


def test_ids_that_lie_far_apart_and_rows_without_an_id(spark, tokenizer):
    assert sorted(training_order.permute(np.arange(5, dtype=np.uint64), 2**64, 3)) != list(range(5))
    ids = [-9 * 10**18, 9 * 10**18, 2**63 - 1, -(2**63), 0] + [None] * 200
    docs = spark.createDataFrame([(d, f"text {i}", "x") for i, d in enumerate(ids)], "doc_id long, text string, slot string")
    for rows in (docs, docs.where("doc_id is null"), docs.where("doc_id = 0 or doc_id is null")):
        folder = fresh_dir(spark, "test-far-shards")
        placed = training_order.write_shards(rows, folder, record_length=32, shard_documents=20, tokenizer=tokenizer).collect()
        assert len(placed) == rows.count()
        shards = Counter(r["shard"] for r in placed)
        assert len(shards) > 5 and max(shards.values()) < 60
        order = sorted(placed, key=lambda r: (r["shard"], r["first_token"]))
        assert [r["slot"] for r in order] == sorted(r["slot"] for r in placed)
    assert training_order.write_shards(docs.limit(0), fresh_dir(spark, "test-no-shards"), tokenizer=tokenizer).count() == 0
