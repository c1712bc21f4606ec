"""Hand-traced cleaning and n-gram cases."""

import re

import pytest

from forumsense.functions import text as T
from forumsense.operators.corpus import add_ngram_columns

# (input, parsed text)
CLEAN_CASES = [
    ("  Hello,\n\tWorld! ", "hello , world !"),
    ("a b", "a b"),
    ("see [this](http://x.co/a) now", "see this now"),
    ("go www.x.co now", "go now"),
    ("httpd rocks", "rocks"),
    ("HTTP://X.CO y", "http : x . co y"),
    ("and/or x", "and/or x"),
    ("x and/or", "x andor"),
    ("and/or, x", "andor , x"),
    ("a/b/c d", "ab/c d"),
    ("naïve café ok", "naïve caf ok"),
    ("don’t go", "don’t go"),
    ("a &amp; b", "a amp ; b"),
    ("[deleted]", "deleted"),
    ("-foo bar- 'baz' end-", "foo bar baz end-"),
    ("a well-known fact", "a well-known fact"),
    ("Don't don't I'm cat's", "dont don't im cats"),
    ("rock'n'roll", "rockn'roll"),
    ("dont", "dont"),
    ("'tis the ol way", "'tis the 'ol way"),
    ("pi is 3.14", "pi is 3 . 14"),
    ("", ""),
    # a rule changes only the place where it matched
    ("-known well-known", "known well-known"),
    ("t's it's", "ts it's"),
    ("and/or andor x", "and/or andor x"),
    # one pass over specials: several accents in one word are all dropped
    ("résumé ok", "rsum ok"),
    ("ééa la x", "a la x"),
    ("a\\d c", "a\\d c"),
    (None, None),
    ("x\u001fy z\u0085w", "x y z w"),
    ("\U0001F600 fine \U0001F600", "fine"),
    # word edges are ASCII: a kept accent does not extend the contraction
    ("o'clock\u00e9a x", "o'clock\u00e9a x"),
    ("can't\u00e9 x", "can't x"),
    ("can't\u00e9t x", "can't\u00e9t x"),
]

# (input, unigrams, bigrams, trigrams, ngrams)
NGRAM_CASES = [
    ("A b c, d e", "a b c d e", "a_b b_c d_e", "a_b_c",
     ["a", "b", "c", "d", "e", "a_b", "b_c", "d_e", "a_b_c"]),
    ("a - b", "a - b", "a_- -_b", "a_-_b", ["a", "-", "b", "a_-", "-_b", "a_-_b"]),
    ("no no", "no no", "no_no", "", ["no", "no", "no_no", ""]),
    ("Hi", "hi", "", "", ["hi", "", ""]),
    ("?!", "", "", "", ["", "", ""]),
    ("", "", "", "", ["", "", ""]),
    (None, None, None, None, None),
]


def test_contraction_list_size():
    assert len(T.CONTRACTIONS) == 87
    assert len(set(T.CONTRACTIONS)) == 87


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEAN_CASES)], "i int, body string")
    got = dict(df.select("i", T.clean_text("body").alias("p")).collect())
    for i, (raw, want) in enumerate(CLEAN_CASES):
        assert got[i] == want, (raw, got[i], want)


def test_ngram_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(NGRAM_CASES)], "i int, body string")
    rows = {r["i"]: r for r in add_ngram_columns(df).collect()}
    for i, (raw, uni, bi, tri, terms) in enumerate(NGRAM_CASES):
        r = rows[i]
        assert (r["unigrams"], r["bigrams"], r["trigrams"]) == (uni, bi, tri), raw
        assert r["ngrams"] == terms, raw


def test_elisions_side_by_side(spark):
    cases = {"a tis tis b": "a 'tis 'tis b", "ol tis ol x": "'ol 'tis 'ol x", "tisane ol": "tisane ol",
             "see http and www. there": "see http and www . there"}
    rows = spark.createDataFrame([(k,) for k in cases], "body string")
    got = {r["body"]: r["p"] for r in rows.select("body", T.clean_text("body").alias("p")).collect()}
    assert got == cases


def test_ascii_first(spark):
    df = spark.createDataFrame([("na\u00efve plan\u00a0x",)], "body string")
    r = add_ngram_columns(df, ascii=True).first()
    assert r["parsed_text"] == "nave planx"


def test_no_python_in_text_plan(spark):
    df = spark.createDataFrame([("a b",)], "body string")
    plan = add_ngram_columns(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("seed", range(3))
def test_ngrams_never_span_marks(spark, seed):
    import random
    rnd = random.Random(seed)
    alphabet = ["a", "b", "c", ",", ".", "!", " ", " ", "-", "'", "x/y"]
    bodies = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(200)]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    for r in add_ngram_columns(df).collect():
        for gram in (r["bigrams"] + " " + r["trigrams"]).split():
            for part in gram.split("_"):
                assert part not in T.MARKS
        toks = r["parsed_text"].split()
        words = [t for t in toks if t not in T.MARKS]
        assert r["unigrams"] == " ".join(words)
        pairs = [f"{a}_{b}" for a, b in zip(toks, toks[1:]) if a not in T.MARKS and b not in T.MARKS]
        assert r["bigrams"] == " ".join(pairs)


def test_clean_json_corpus_from_files(spark):
    import tempfile
    from forumsense.operators.corpus import clean_json_corpus
    folder = tempfile.mkdtemp(prefix="json-corpus-") + "/in"
    rows = [("a", "Naïve plan, ok!"), ("b", None), ("c", "see www.x.co now")]
    spark.createDataFrame(rows, "id string, body string").write.option("compression", "bzip2").json(folder)
    got = {r["id"]: r for r in clean_json_corpus(spark, folder).collect()}
    assert got["a"]["parsed_text"] == "nave plan , ok !"
    assert (got["a"]["unigrams"], got["a"]["bigrams"]) == ("nave plan ok", "nave_plan")
    assert got["b"]["parsed_text"] is None
    assert got["c"]["parsed_text"] == "see now"
    assert all(ord(ch) < 128 for r in got.values() for ch in (r["parsed_text"] or ""))


def test_cleaner_agrees_with_duckdb_on_random_text(spark):
    import random
    import duckdb
    from forumsense.plans.duckdb_sql import clean_sql
    # Upper-case dotted I and Greek sigma are left out: the two engines lower-case them differently.
    atoms = ["a", "B", "z", "9", "_", " ", "  ", "\t", "\n", "\u00a0", "\u2003", "\u3000", "\x1c",
             "\x85", "\u200b", "\u00e9", "\u00ef", "\u00df", "\U0001F600", "\u2019", "'", "-", "--",
             ".", ",", ";", ":", "!", "?", "/", "&gt;", "&amp;", "http://x.y/z", "www.a.b", "HTTP://Q",
             "don't", "Don't", "can't", "o'clock", "tis", "ol", " tis ", " ol ", "rock'n'roll", "we'd've",
             "x/y", "3.14", "(", ")", "[", "]", "\\", "$1", "*"]
    rnd = random.Random(5)
    rows = [(i, "".join(rnd.choice(atoms) for _ in range(rnd.randint(0, 25)))) for i in range(2000)]
    got = dict(spark.createDataFrame(rows, "i int, body string")
               .select("i", T.clean_text("body")).collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, body VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", rows)
    want = dict(con.sql(f"SELECT i, {clean_sql('body')} FROM t").fetchall())
    bad = [(rows[i][1], got[i], want[i]) for i in got if got[i] != want[i]]
    assert not bad, bad[:3]


def test_special_characters_are_tested_without_ranges():
    # Java tests a negated class with ranges range by range, at every character of a text.
    assert not [p for p, _ in T.CLEANING_STEPS if re.search(r"\[\^[^\]]*\w-\w", p)]
