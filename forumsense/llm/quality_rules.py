"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per text. The ledger keeps the measurements and
one number whose bits say which rules failed. A policy is a set of rules, so a
new version of it, or the effect of leaving a rule out, is read from the
ledger without touching the texts again. All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name and failing condition of each rule; a rule's bit is its position here, so
# append new ones at the end.
RULES = (
    ("too_few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("odd_word_length", "word_chars > 25 * n_words"),
    ("shouting", "2 * n_capitals > word_chars"),
)
BASE = ("too_few_words", "repeated_passages")
# Versions of the policy; the latest is the default.
POLICIES = {
    "1": BASE,
    "2": (*BASE, "many_symbols", "repeated_lines", "odd_word_length", "shouting"),
}
LATEST = "2"

WINDOW = 8
SYMBOLS = "#*$%&|<>"
WHITE = "\t\n\x0b\x0c\r "
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BITS = {name: 1 << i for i, (name, _) in enumerate(RULES)}


def _without(text: str, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements that the rules compare.

    Words are runs of characters other than space and tab to carriage return.
    ``n_repeat_words`` counts the words inside windows of eight words that the
    text holds twice or more. ``n_dup_lines`` counts lines with a word that
    equal an earlier line. A null text has no words and no lines.
    """
    one_line = F.translate("text", WHITE, " " * len(WHITE))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    words = texts.select(
        "doc_id",
        F.array_remove(F.split(one_line, " "), "").alias("words"),
        F.filter(F.split("text", "\n"),
                 lambda line: F.length(F.translate(line, WHITE, "")) > 0).alias("lines"),
        F.length("text").alias("chars"),
        _without("text", WHITE).alias("word_chars"),
        _without("text", SYMBOLS).alias("plain_chars"),
        _without("text", CAPITALS).alias("small_chars"))
    hashed = words.select(
        "doc_id", F.size("words").alias("n_words"), "word_chars",
        (F.col("chars") - F.col("plain_chars")).alias("n_symbols"),
        (F.col("chars") - F.col("small_chars")).alias("n_capitals"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    counted = hashed.columns[:-1]
    windows = hashed.select(*counted, F.when(F.col("n_words") >= WINDOW, F.slice(
        F.transform("hashes", lambda h, i: F.xxhash64(
            h, *[F.get("hashes", i + k) for k in range(1, WINDOW)])),
        F.lit(1), F.col("n_words") - (WINDOW - 1))).alias("windows"))
    # Windows in order of hash, only for texts that hold one twice.
    ordered = windows.select(*counted, F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ).alias("o"))
    repeated = ordered.select(*counted, F.sort_array(F.transform(
        F.filter("o", lambda w, k: (w["h"] == F.get("o", k - 1)["h"]).eqNullSafe(True)
                 | (w["h"] == F.get("o", k + 1)["h"]).eqNullSafe(True)),
        lambda w: w["i"])).alias("at"))
    # Each repeated window covers eight words, or those up to the next one.
    covered = F.aggregate(
        F.transform("at", lambda a, k: F.least(F.lit(WINDOW), F.coalesce(
            F.get("at", k + 1) - a, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return repeated.select("doc_id", *[F.col(c).cast("long").alias(c) for c in counted[1:]],
                           F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def mask(rules: tuple[str, ...]) -> int:
    return sum(_BITS[r] for r in rules)


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements and ``failed``, whose bits name the rules that a text fails.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Repeated
    rows are judged once each; a null or empty text fails ``too_few_words``.
    """
    bits = [F.when(F.expr(condition), F.lit(_BITS[name])).otherwise(F.lit(0))
            for name, condition in RULES]
    return measure(docs).withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def fails(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails any of ``rules``."""
    return F.col("failed").bitwiseAND(F.lit(mask(rules))) != 0


def apply_policy(judged: DataFrame, version: str = LATEST) -> DataFrame:
    """Add ``kept``: the text passes every rule of that version of the policy."""
    return judged.withColumn("kept", ~fails(POLICIES[version]))


def ablations(judged: DataFrame, version: str = LATEST) -> DataFrame:
    """For each rule of a policy: texts that fail it, and those that only it removes.

    ``removed_alone`` is what the policy would keep if that rule were left
    out. The ledger shrinks to a count per combination of bits first.
    """
    policy = F.lit(mask(POLICIES[version]))
    combinations = (judged.groupBy(F.col("failed").bitwiseAND(policy).alias("bits"))
                    .agg(F.count(F.lit(1)).alias("texts")))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(_BITS[r]).cast("long").alias("bit"))
                                for r in POLICIES[version]])).alias("r")
    per_rule = combinations.select("bits", "texts", rules)
    fails_it = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return per_rule.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(fails_it, F.col("texts"))), F.lit(0)).alias("removed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("texts"))),
                   F.lit(0)).alias("removed_alone"))
