"""Turn raw documents into packed training sequences, one stage after another.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept. Its result is written as Parquet and read again, so a stage
that fails can be repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumsense.llm import packing, quality_classifier, repeated_passages, secrets, similar_texts
from forumsense.llm.storage import stored


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, if there is one, brought up to date with ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _plainly_named(docs: DataFrame) -> DataFrame:
    """``docs`` with columns other than ``doc_id`` and ``text`` named by their place.

    Operators replace columns that are named like those they add; under these
    names all keep their values.
    """
    return docs.toDF(*(c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on ``labels``, rejects.

    Raises ``ValueError`` if there are documents but none to learn from: without
    labelled texts the classifier would reject every document.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality_classifier.fit_classifier(docs, labels)
    if not model.fitted_rows and not docs.isEmpty():
        raise ValueError("no document outside the held-out ids has a quality label to learn from")
    plain = _plainly_named(docs)
    good = quality_classifier.score(plain, model).where(F.col("score") >= quality_classifier.KEEP_FROM)
    return good.select(*plain.columns).toDF(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: one with the least id.

    Rows are told apart by a number of their own, so copies that share an id or
    have none count as copies too. Texts without words are no copies and stay.
    """
    plain = _plainly_named(docs)
    rows = stored(plain.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    groups = similar_texts.group_similar(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*plain.columns).toDF(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of all documents.

    Null, empty and short texts stay as they are. Repeated rows count as
    different documents, so all their passages go; the stage before keeps one.
    """
    plain = _plainly_named(docs)
    return _with_length(repeated_passages.remove_repeats(plain).select(*plain.columns).toDF(*docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by their kind; null and empty texts stay as they are."""
    return _with_length(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences of equal length.

    A null or empty text is packed as its end id alone, repeated rows once each.
    """
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
