"""The stages from raw documents to packed sequences, on small made-up tables."""

import random

import pytest

import corpus_pipeline
from forumsense.llm.tokens import token_ids
from forumsense.session import fresh_dir


def _text(seed, n=60):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def test_one_row_of_each_group_of_copies_keeps_its_text(spark):
    # Made-up texts: copies under one id, without an id, under different ids, and near copies.
    same_id, no_id, other_ids, mixed, single = map(_text, range(5))
    rows = [(1, same_id), (1, same_id), (None, no_id), (None, no_id), (None, no_id), (7, other_ids), (5, other_ids),
            (None, mixed), (9, mixed + " end"), (1, single), (None, None), (None, None), (3, ""), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    expected = [(1, same_id), (None, no_id), (5, other_ids), (9, mixed + " end"), (1, single),
                (None, None), (None, None), (3, ""), (3, "")]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert sorted(map(str, map(tuple, cut.collect()))) == sorted(map(str, expected))


def _with_labels(spark, labels):
    folder = fresh_dir(spark, "test-pipeline")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_labels_that_match_no_document_are_an_error(spark):
    docs = spark.createDataFrame([(i, _text(i)) for i in range(8)], "doc_id long, text string")
    for labels in [], [(100 + i, 1) for i in range(8)]:
        folder = _with_labels(spark, labels)
        with pytest.raises(ValueError, match="quality label"):
            corpus_pipeline.keep_good_texts(spark, docs, folder)
        assert corpus_pipeline.keep_good_texts(spark, docs.limit(0), folder).count() == 0


def test_columns_named_like_those_of_an_operator_keep_their_values(spark):
    # Made-up texts: sentences are good, symbols are not.
    rows = [(i, f"The committee met on day {i} and talked about plans for the town." if i % 2 else "$$ ## % " * 9,
             f"s{i}", i + 1000, i + 2000, f"r{i}", f"k{i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Score string, n_words long, n_removed long, "
                                       "_row string, id_key string")
    folder = _with_labels(spark, [(i, i % 2) for i in range(200)])
    good = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert good.columns == docs.columns and sorted(map(tuple, good.collect())) == rows[1::2]
    for stage in corpus_pipeline.keep_one_of_similar, corpus_pipeline.cut_repeated_passages:
        kept = stage(spark, docs.where("doc_id % 2 = 1"), folder)
        assert kept.columns == docs.columns
        found = [tuple(r) for r in kept.collect()]
        assert found and set(found) <= set(rows)


def test_secrets_are_replaced_and_lengths_brought_up_to_date(spark):
    # Made-up credentials for the test.
    docs = spark.createDataFrame([(1, "my password: hunter2hunter ok", 99), (2, None, 7), (3, "", 5), (2, "plain", 5)],
                                 "doc_id long, text string, n_chars long")
    got = sorted(map(tuple, corpus_pipeline.redact_secrets(spark, docs, "").collect()), key=str)
    assert got == [(1, "my [assign] ok", 14), (2, "plain", 5), (2, None, None), (3, "", 0)]


def test_all_stages_together(spark, tokenizer):
    # Made-up documents: good ones are sentences, bad ones symbols; some are copies, share a passage or hold a credential.
    passage = _text(1000, 50)
    good = {i: f"The committee met on day {i} and talked about plans. {_text(i)}" for i in range(1, 200, 2)}
    good[3] += " " + passage
    good[5] += " " + passage
    good[7] += " token=abcdefgh1234"
    rows = [(i, good.get(i, "$$ ## % " * 9), None) for i in range(200)] + [(501, good[9], 1), (503, good[9] + " end", 1)]
    folder = _with_labels(spark, [(i, i % 2) for i in range(200)])
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == set(good)
    ids = {r["doc_id"]: r["doc_tokens"] for r in packed}
    without = good | {3: good[3].removesuffix(" " + passage), 5: good[5].removesuffix(" " + passage),
                      7: good[7].replace("token=abcdefgh1234", "[assign]")}
    for i, text in without.items():
        assert abs(ids[i] - 1 - len(token_ids(text, tokenizer))) <= 1  # a space may stay behind
