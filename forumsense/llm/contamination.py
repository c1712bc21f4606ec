"""Find passages of benchmark items in a corpus by a prefix-filtered set join.

An item is cut into windows of ten consecutive words; a shorter item is one
window. Every window is also a set of shingles, its runs of three words. A text
that holds the window holds all of them, so it is enough to look for one: the
prefix of the set when shingles are put in order of rarity in the corpus. Places
of that shingle are candidates. Its position in the window and the length of
both must leave room for the window, and the words around it must equal the
window's. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumsense.llm.storage import stored
from forumsense.operators.sizing import broadcast_if_small

WINDOW = 10
SHINGLE = 3
LETTERS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def words(text: str) -> Column:
    """The words of a text column: runs of ASCII digits and letters, A-Z as a-z, and all of U+0080 up."""
    plain = F.translate(F.coalesce(text, F.lit("")), LETTERS + BETWEEN_WORDS, SMALL + " " * len(BETWEEN_WORDS))
    return F.array_remove(F.split(plain, " "), "")


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, window``: the words of every window of every item."""
    items = benchmark.select("item_id", words("text").alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(window))
    return items.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - size + 1), lambda i: F.slice("w", i, size))).alias("window"))


def _shingle(of: str, at: Column, size: int | Column) -> Column:
    """The hash of ``size`` words from position ``at`` (from 0)."""
    return F.xxhash64(F.slice(of, at + 1, F.lit(size) if isinstance(size, int) else size))


def _text_shingles(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Add a row for every shingle of each text, ``at`` its position; texts without words keep one row."""
    places = texts.select("*", F.posexplode_outer("words").alias("at", "_word")).drop("_word")
    if len(sizes) == 1:
        return places.withColumn("shingle", _shingle("words", F.col("at"), sizes[0]))
    return places.withColumn("shingle", F.explode(F.array(*[_shingle("words", F.col("at"), s) for s in sizes])))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """How much of every text lies in passages of benchmark items, and of which items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns a row per row of ``docs``:
    ``doc_id, n_words, n_hit`` (words inside any occurrence of a window) and
    ``items``, the ids of the items found, as sorted strings. Null and empty
    texts have no words and items without words occur nowhere. Items that share
    an id count as one; words of an item without an id are hit, but it is not
    listed. With an empty benchmark nothing is hit.
    """
    found = item_windows(benchmark, window)
    windows = stored(found.groupBy("window").agg(F.count(F.lit(1)).alias("copies")).select(
        F.monotonically_increasing_id().alias("window_id"), "window"), "benchmark-windows")
    holders = stored(found.join(windows, "window").select("window_id", "item_id").distinct(), "window-items")

    size = F.least(F.size("window"), F.lit(shingle))
    parts = windows.withColumn("size", size).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("size"))))
    parts = stored(parts.withColumn("shingle", _shingle("window", F.col("offset"), F.col("size"))), "window-shingles")
    sizes = sorted(r["size"] for r in parts.select("size").distinct().collect()) or [shingle]  # at most ``shingle``

    texts = docs.select("doc_id", words("text").alias("words"))
    known = broadcast_if_small(parts.select("shingle").distinct())
    counts = (_text_shingles(texts, sizes).select("shingle").join(known, "shingle", "left_semi")
              .groupBy("shingle").agg(F.count(F.lit(1)).alias("n")))
    # The rarest shingle of each window. One that the corpus lacks rules its windows out.
    rarest = stored(parts.join(counts, "shingle", "left").groupBy("window_id").agg(F.min(F.struct(
        F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset", "window")).alias("p")).where("p.n > 0").select(
        "window_id", F.col("p.shingle").alias("prefix"), F.col("p.offset").alias("offset"),
        F.col("p.window").alias("window")), "window-prefixes")

    # Only the words around a place go on, as many as a window can need on either side.
    around = F.greatest(F.col("at") - (window - 1), F.lit(0))
    places = _text_shingles(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "words"), sizes).select(
        "row", "doc_id", F.size("words").alias("n_words"), "at", "shingle", around.alias("from"),
        F.slice("words", around + 1, 2 * window - 1).alias("near"))
    start, length = F.col("at") - F.col("offset"), F.size("window")
    occurs = ((F.col("shingle") == F.col("prefix")) & (start >= 0) & (start + length <= F.col("n_words"))
              & (F.slice("near", F.greatest(start - F.col("from"), F.lit(0)) + 1, length) == F.col("window")))
    # The first place of a text stays without a match too, so that every text is in the result.
    matches = stored(places.join(broadcast_if_small(rarest), occurs, "left").where(
        "window_id is not null or coalesce(at, 0) = 0").select(
        "row", "doc_id", "n_words", "window_id",
        F.when(F.col("window_id").isNotNull(), F.struct(start.alias("a"), (start + length).alias("b"))).alias("span")),
        "benchmark-matches")

    per_text = matches.join(broadcast_if_small(holders), "window_id", "left").groupBy("row", "doc_id", "n_words").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    hit = F.aggregate("spans", nothing, lambda s, x: F.struct(
        (s["n"] + F.greatest(x["b"] - F.greatest(x["a"], s["end"]), F.lit(0))).alias("n"),
        F.greatest(s["end"], x["b"]).alias("end")))
    return per_text.select(F.col("doc_id").cast("long"), F.col("n_words").cast("long"),
                           hit["n"].cast("long").alias("n_hit"), "items")
