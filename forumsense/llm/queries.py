"""The jobs of this package over a folder of tables, one function of ``(spark, data_dir)`` each.

``data_dir`` holds ``documents``, ``pages``, ``embeddings``, ``benchmark`` and
``labels`` as Parquet. Every job works on whole tables and whole texts. Digest columns let two
runs be compared without storing the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumsense.llm import (alignment, bpe_automaton, contamination, nearest, packing, quality_classifier, quality_rules,
                            repeated_passages, secrets, similar_texts, training_order, url_reputation)
from forumsense.llm.words import WHITE
from forumsense.session import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids in packed sequences of 2048: one row per piece."""
    return packing.pack(_table(spark, data_dir, "documents"))


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(kinds))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds and all spans."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    base = [r.kind for r in secrets.BASE_RULES]
    counts = [F.size(_of_kinds([k])).cast("long").alias(f"n_{k}") for k in base]
    return found.select(
        "doc_id", *counts,
        F.sha2(_joined_spans(_of_kinds(base)), 256).alias("base_sha256"),
        _joined_spans(F.col("spans")).alias("spans"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the latest policy."""
    judged = quality_rules.apply_policy(quality_rules.ledger(_table(spark, data_dir, "documents")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails(quality_rules.BASE).alias("base_failed"), "kept", "failed")


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    coded = bpe_automaton.encode_and_decode(_table(spark, data_dir, "documents"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict, by rule or by its host's reputation."""
    pages, labels = _table(spark, data_dir, "pages"), _table(spark, data_dir, "labels")
    judged = url_reputation.judge_pages(
        pages.select("page_id", "url"), url_reputation.outcomes_of_labels(pages, labels))
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_bound")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document recurs elsewhere, and a digest of the words that are left."""
    kept = repeated_passages.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    white = WHITE.decode()
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), white, " " * len(white)),
                                   " "), "")
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def write_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as binary token shards in a shuffled order, and where each one lies."""
    return training_order.write_shards(_table(spark, data_dir, "documents"),
                                       fresh_dir(spark, "token-shards"), key=20240229)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by a classifier that never saw the held-out ids."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit_classifier(docs, _table(spark, data_dir, "labels"))
    return quality_classifier.score(docs, model).select(
        "doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= quality_classifier.KEEP_FROM).cast("int").alias("predicted"))


def group_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by sharing nine tenths of their three-word sequences."""
    return similar_texts.group_similar(_table(spark, data_dir, "documents"), words=3, percent=90)


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens under two tokenizers, aligned, and how usual its links are."""
    aligned = alignment.align_tokens(_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = contamination.find_benchmark(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
