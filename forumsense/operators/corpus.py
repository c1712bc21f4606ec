"""Text jobs over a comment table: parsed text and n-gram columns.

Bodies can be up to ~150,000 characters, and a staged input may arrive as a
few large row groups, so callers that feed a single large file should spread
the rows first (``spread``) to use every core.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.functions import text as T
from forumsense.sources.files import read_json


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over ``partitions`` (default: the shuffle setting)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)


def clean_comments(df: DataFrame, text_col: str = "body",
                   out: str = "parsed_text", ascii: bool = False) -> DataFrame:
    """Add the parsed text of ``text_col`` (NULL in, NULL out)."""
    source = T.ascii_only(text_col) if ascii else F.col(text_col)
    return df.withColumn(out, T.clean_text(source))


def add_ngram_columns(df: DataFrame, text_col: str = "body", ascii: bool = False,
                      keep_text: bool = True) -> DataFrame:
    """Add ``parsed_text``, ``unigrams``, ``bigrams``, ``trigrams`` and ``ngrams``.

    The words are materialised as their own column first, so the n-gram lambdas
    read them instead of splitting the text again for each element, and trigrams
    are made from bigrams.
    """
    df = clean_comments(df, text_col, ascii=ascii)
    df = df.withColumn("_words", T.words(T.tokens("parsed_text")))
    df = df.withColumn("_pairs", T.longer_ngrams("_words", "_words", 2))
    df = (df.withColumn("unigrams", T.joined("_words"))
            .withColumn("bigrams", T.joined("_pairs"))
            .withColumn("trigrams", T.joined(T.longer_ngrams("_pairs", "_words", 3)))
            .drop("_words", "_pairs"))
    df = df.withColumn("ngrams", T.ngram_terms("unigrams", "bigrams", "trigrams"))
    if not keep_text:
        df = df.drop("parsed_text", "unigrams", "bigrams", "trigrams")
    return df


def add_ngrams(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Add only the ``ngrams`` bag of terms (what the models consume)."""
    return add_ngram_columns(df, text_col, keep_text=False)


def clean_json_corpus(spark, path: str, field: str = "body", key: str = "id") -> DataFrame:
    """Clean a JSON-lines corpus (plain or bzip2) read straight from files.

    Each record's ``field`` has its non-ASCII characters dropped, then gets
    ``parsed_text``, ``unigrams``, ``bigrams`` and ``trigrams``; ``key`` is
    kept when the records have it.
    """
    records = read_json(spark, path)
    cols = [c for c in (key, field) if c in records.columns]
    out = add_ngram_columns(spread(records.select(*cols)), field, ascii=True)
    return out.select(*[c for c in cols if c != field], "parsed_text", "unigrams", "bigrams",
                      "trigrams")
