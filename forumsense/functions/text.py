"""Comment text cleaning and n-grams as native Spark expressions.

``clean_text`` turns a raw comment body into lower-case word and punctuation
tokens separated by single spaces. The steps, in order:

1. every run of white space (Unicode, plus the file/group/record/unit
   separators) becomes one space, then the ends are trimmed;
2. ``http`` and the rest of its non-space run is deleted, then ``www.``
   likewise (case-sensitive, also inside a word);
3. special characters (anything but ASCII letters, digits, space and
   ``_.,;:!?'-``) are deleted, except one that follows a word character and
   is followed by word characters running up to a space (``and/or x``);
4. one ``-`` or ``'`` that opens a word or closes it before a space is dropped;
5. the apostrophe of ``word'word`` is dropped unless the match is one of the
   listed contractions, compared case-sensitively (``Don't`` -> ``Dont``);
6. the whole words ``tis`` and ``ol`` followed by a space get a leading ``'``;
7. tokens are runs of characters other than space and ``.,!?;:``, or one such
   mark, joined by single spaces;
8. the result is lower-cased.

Unigrams, bigrams and trigrams are then read from the tokens: a mark token
(one of ``.,;:!?``) is never part of an n-gram and breaks the chain, so no
bigram or trigram spans punctuation.

Everything runs as regular-expression and array expressions in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contractions that keep their apostrophe in step 5, as listed (87 values).
CONTRACTIONS = (
    "'tis", "ain't", "amn't", "aren't", "can't", "could've", "couldn't", "didn't",
    "doesn't", "don't", "hadn't", "hasn't", "haven't", "he'd", "he'll", "he's", "how'd",
    "how'll", "how's", "i'd", "i'll", "i'm", "i've", "isn't", "it'd", "it'll", "it's",
    "mightn't", "might've", "mustn't", "must've", "needn't", "o'clock", "'ol", "oughtn't",
    "shan't", "she'd", "she'll", "she's", "should've", "shouldn't", "somebody's",
    "someone's", "something's", "that'll", "that's", "that'd", "there'd", "there're",
    "there's", "they'd", "they'll", "they're", "they've", "wasn't", "we'd", "wed've",
    "we'll", "we're", "we've", "weren't", "what'd", "what'll", "what're", "what's",
    "what've", "when's", "where'd", "where's", "where've", "who'd", "whod've", "who'll",
    "who're", "who's", "who've", "why'd", "why're", "why's", "won't", "would've",
    "wouldn't", "y'all", "you'd", "you'll", "you're", "you've",
)

# The six punctuation marks that stand as tokens of their own.
MARKS = (".", ",", ";", ":", "!", "?")

# Spelt with \w and single characters: Java tests ranges such as a-z one by one, which is several times slower.
_SPECIAL = r"[^\w.,;:!? '\-]"
# Only contractions shaped word'word can be the match of step 5.
KEPT_CONTRACTIONS = "|".join(re.escape(v) for v in CONTRACTIONS if re.fullmatch(r"\w+'\w+", v))

# (pattern, replacement) pairs of steps 1 to 6, applied in this order.
# Step 3 matches only at a special character: it is deleted unless a word
# character precedes it and word characters up to a space follow. Step 5 looks
# ahead for an apostrophe before trying the contraction list, so words without
# one cost a single check; its word edges are explicit ASCII look-arounds,
# because Java's \b also counts non-ASCII letters as word characters.
CLEANING_STEPS = (
    (r"(?U)[\s\x1c-\x1f]+", " "),
    (r"http\S+", ""),
    (r"www\.\S+", ""),
    (r"(?=" + _SPECIAL + r")(?:(?<!\w)" + _SPECIAL + "|" + _SPECIAL + r"(?!\w+ ))", ""),
    (r"(^| )[-'](\w)", "$1$2"),
    (r"(\w)[-'] ", "$1 "),
    (r"(?<!\w)(?=\w+')(?:(" + KEPT_CONTRACTIONS + r")(?!\w)|(\w+)'(\w+))", "$1$2$3"),
    (r"(?<![^ ])(tis|ol)(?= )", "'$1"),
)
TOKEN_PATTERN = r"[^ .,!?;:]+|[.,!?;:]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_only(c: str | Column) -> Column:
    """Delete every character outside ASCII."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")


def clean_text(c: str | Column) -> Column:
    """The parsed text of a body: lower-case tokens joined by single spaces."""
    text = _col(c)
    for i, (pattern, replacement) in enumerate(CLEANING_STEPS):
        text = F.regexp_replace(text, pattern, replacement)
        if i == 0:
            text = F.trim(text)
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    return F.lower(F.array_join(tokens, " "))


def tokens(parsed: str | Column) -> Column:
    """Tokens of a parsed text (``['']`` for an empty text)."""
    return F.split(_col(parsed), " ")


def words(toks: str | Column) -> Column:
    """The tokens with NULL in place of every mark and of an empty token.

    Store it as a column before n-grams are made of it.
    """
    return F.transform(_col(toks), lambda t: F.when((t != F.lit("")) & ~t.isin(*MARKS), t))


def longer_ngrams(ngrams: str | Column, word_col: str, n: int) -> Column:
    """N-grams of ``n`` words from those of one word fewer, at the place of their first word.

    ``word_col`` names a column made by ``words``; its words are the 1-grams. An
    n-gram that would span a mark or the end is NULL.
    """
    return F.transform(_col(ngrams), lambda t, i: F.concat(t, F.lit("_"), F.get(F.col(word_col), i + (n - 1))))


def joined(ngrams: str | Column) -> Column:
    """N-grams in order, repeats kept, joined by single spaces; NULL ones are left out."""
    return F.array_join(_col(ngrams), " ")


def ngram_terms(uni: str | Column, bi: str | Column, tri: str | Column) -> Column:
    """Unigrams, bigrams, then trigrams as one array of terms.

    The three strings are joined by spaces and split on every single space, so
    each empty order contributes one ``''`` term (``'Hi'`` gives
    ``['hi', '', '']``): the model can learn "no trigram" as a feature.
    """
    space = F.lit(" ")
    return F.split(F.concat(_col(uni), space, _col(bi), space, _col(tri)), " ", -1)
