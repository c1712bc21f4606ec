"""The results of the jobs in ``forumsense.plans.jobs`` stated as DuckDB SQL.

Each constant is named after the job whose result it states, over views
``comments``, ``submissions``, ``hand_labels`` and ``state_names``. The tests
run both engines on the same tables and compare. The text rules are stated
with DuckDB's own regular-expression dialect (RE2): white space is spelled
out as the Unicode separators plus the control characters Java's Unicode
``\\s`` also matches, and replacements use ``\\1``.
"""

from __future__ import annotations

from forumsense.functions.text import KEPT_CONTRACTIONS, MARKS

_SPECIAL = r"[^A-Za-z0-9_.,;:!? '\-]"
_TOKEN = r"[^ .,!?;:]+|[.,!?;:]"
# RE2 has no look-around. Where two matches can share a space, a step is stated twice.
_ELISION = (r"(^| )(tis|ol) ", r"\1'\2 ")
_STEPS = (
    (r"[\s\pZ\x0b\x1c-\x1f\x85]+", " "),
    (r"http\S+", ""),
    (r"www\.\S+", ""),
    (r"(\w" + _SPECIAL + r"\w+ )|" + _SPECIAL, r"\1"),
    (r"(^| )[-'](\w)", r"\1\2"),
    (r"(\w)[-'] ", r"\1 "),
    (r"\b(" + KEPT_CONTRACTIONS + r")\b|(\w+)'(\w+)", r"\1\2\3"),
    _ELISION, _ELISION,
)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def clean_sql(expr: str) -> str:
    """DuckDB expression of the parsed text of ``expr``."""
    out = expr
    for i, (pattern, replacement) in enumerate(_STEPS):
        out = f"regexp_replace({out}, {_q(pattern)}, {_q(replacement)}, 'g')"
        if i == 0:
            out = f"trim({out})"
    return f"lower(array_to_string(regexp_extract_all({out}, {_q(_TOKEN)}, 0), ' '))"


_MARK_LIST = ", ".join(_q(m) for m in MARKS)


def _is_word(x: str) -> str:
    return f"(coalesce({x} <> '' AND {x} NOT IN ({_MARK_LIST}), false))"


def unigrams_sql(tk: str) -> str:
    return f"array_to_string(list_filter({tk}, lambda x: {_is_word('x')}), ' ')"


def _grams_sql(tk: str, n: int) -> str:
    nxt = [f"{tk}[i + {k}]" for k in range(1, n)]
    ok = " AND ".join([_is_word("x")] + [_is_word(e) for e in nxt])
    joined = " || '_' || ".join(["x"] + nxt)
    return (f"array_to_string(list_filter(list_transform({tk}, lambda x, i: "
            f"CASE WHEN {ok} THEN {joined} END), lambda y: y IS NOT NULL), ' ')")


def bigrams_sql(tk: str) -> str:
    return _grams_sql(tk, 2)


def trigrams_sql(tk: str) -> str:
    return _grams_sql(tk, 3)


def _text_ctes(source: str, body: str = "body", cols: str = "id", sfx: str = "") -> str:
    """CTEs p, t, g, n (plus ``sfx``): parsed text, tokens, n-gram strings, terms."""
    p, t, g, n = (f"{x}{sfx}" for x in "ptgn")
    return f"""
{p} AS (SELECT {cols}, {clean_sql(body)} AS parsed_text FROM {source}),
{t} AS (SELECT *, string_split(parsed_text, ' ') AS tk FROM {p}),
{g} AS (SELECT *, {unigrams_sql('tk')} AS unigrams, {bigrams_sql('tk')} AS bigrams,
             {trigrams_sql('tk')} AS trigrams FROM {t}),
{n} AS (SELECT *, string_split(unigrams || ' ' || bigrams || ' ' || trigrams, ' ') AS ngrams FROM {g})"""


_LABELLED = """lab AS (SELECT c.id, c.body, l.labeldjt FROM comments c
             JOIN hand_labels l ON c.id = l.Input_id WHERE c.body IS NOT NULL)"""


def _unit(expr: str) -> str:
    return f"(CAST(('0x' || substr(md5({expr}), 1, 8)) AS BIGINT) / 4294967296.0)"


INGEST_COMMENTS = """
SELECT * FROM comments
WHERE id IS NOT NULL AND link_id IS NOT NULL AND created_utc IS NOT NULL AND body IS NOT NULL"""

INGEST_SUBMISSIONS = """
SELECT * FROM submissions
WHERE id IN (SELECT id FROM submissions WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)"""

INGEST_HAND_LABELS = """
SELECT Input_id, labeldjt, coalesce(labeldjt IN ('1', '-1', '0'), false) AS valid FROM hand_labels"""

STAGE_RAW_INPUTS = """
SELECT 'comments' AS table_name, count(*) AS rows, 12 AS columns FROM comments
UNION ALL SELECT 'submissions', count(*), 8 FROM submissions
UNION ALL SELECT 'hand_labels', count(*), 2 FROM hand_labels"""

LATEST_COMMENT_VERSIONS = """
SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1"""

CLEAN_COMMENT_TEXT = "WITH" + _text_ctes("comments") + "\nSELECT id, parsed_text FROM p"

CLEAN_JSON_CORPUS = ("WITH a AS (SELECT id, regexp_replace(body, '[^\\x00-\\x7F]', '', 'g') AS body "
                     "FROM comments)," + _text_ctes("a") +
                     "\nSELECT id, parsed_text, unigrams, bigrams, trigrams FROM g")

COMMENT_UNIGRAMS = "WITH" + _text_ctes("comments") + "\nSELECT id, unigrams FROM g"
COMMENT_BIGRAMS = "WITH" + _text_ctes("comments") + "\nSELECT id, bigrams FROM g"
COMMENT_TRIGRAMS = "WITH" + _text_ctes("comments") + "\nSELECT id, trigrams FROM g"
NGRAM_TERMS = "WITH" + _text_ctes("comments") + "\nSELECT id, ngrams FROM n"

LABELLED_NGRAMS = ("WITH " + _LABELLED + "," + _text_ctes("lab", cols="id, labeldjt") +
                   "\nSELECT id, labeldjt, ngrams FROM n")

# Exact while the labelled corpus has no more distinct terms than the vocabulary cap.
FIT_VOCABULARY = ("WITH " + _LABELLED + ", lab2 AS (SELECT row_number() OVER () AS rid, * FROM lab),"
                  + _text_ctes("lab2", cols="rid") + """,
x AS (SELECT rid, unnest(ngrams) AS term FROM n)
SELECT term, count(*) AS occurrences, count(DISTINCT rid) AS documents FROM x GROUP BY term""")

TRAINING_SETS = ("WITH " + _LABELLED + "," + _text_ctes("lab", cols="id, labeldjt") + """
SELECT id, p.polarity, CASE WHEN labeldjt = p.code THEN 1 ELSE 0 END AS label,
       list_sort(list_distinct(ngrams)) AS terms
FROM n CROSS JOIN (VALUES ('positive', '1'), ('negative', '-1')) AS p(polarity, code)""")

VECTORIZE_COMMENTS = ("WITH " + _LABELLED + "," + _text_ctes("lab", cols="id") + """,
vocab AS (SELECT DISTINCT unnest(ngrams) AS term FROM n),
cb AS (SELECT id, retrieved_on, body FROM comments WHERE body IS NOT NULL),"""
                      + _text_ctes("cb", cols="id, retrieved_on", sfx="2") + """,
x AS (SELECT DISTINCT id, retrieved_on, unnest(list_distinct(ngrams)) AS term FROM n2)
SELECT id, retrieved_on, term FROM x WHERE term IN (SELECT term FROM vocab)""")

POLARITY_LABELS = """
SELECT Input_id, labeldjt,
       CASE WHEN labeldjt = '1' THEN 1 ELSE 0 END AS positive,
       CASE WHEN labeldjt = '-1' THEN 1 ELSE 0 END AS negative
FROM hand_labels"""

DROP_SARCASM_AND_QUOTES = """
SELECT * FROM comments
WHERE body IS NOT NULL AND NOT contains(body, '/s') AND NOT starts_with(body, '&gt;')"""

SAMPLE_COMMENTS = f"""
SELECT * FROM comments WHERE {_unit("'sample:' || id")} < 0.02"""

SPLIT_LABELLED_ROWS = "WITH " + _LABELLED + f"""
SELECT id, p.polarity, CASE WHEN labeldjt = p.code THEN 1 ELSE 0 END AS label,
       CASE WHEN {_unit("'split-' || p.polarity || ':' || id")} < 0.5 THEN 'train' ELSE 'test' END AS half
FROM lab CROSS JOIN (VALUES ('positive', '1'), ('negative', '-1')) AS p(polarity, code)"""

JOIN_LABELS = """
SELECT c.id, c.body, l.labeldjt FROM comments c JOIN hand_labels l ON c.id = l.Input_id"""

JOIN_SUBMISSIONS = """
SELECT c.id AS comment_id, substr(c.link_id, 4) AS link_id, c.created_utc, c.body,
       c.author_flair_text, c.score AS comment_score, s.id AS submission_id, s.title,
       s.score AS submission_score
FROM comments c JOIN submissions s ON substr(c.link_id, 4) = s.id"""

RESTRICT_TO_REGIONS = """
SELECT id, retrieved_on, author_flair_text AS state FROM comments
WHERE author_flair_text IN (SELECT value FROM state_names)"""

STRIP_ID_PREFIX = "SELECT id, link_id, substr(link_id, 4) AS story_id FROM comments"

COMMENT_DAY = """
SELECT id, created_utc, CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS DATE) AS day
FROM comments"""

LABEL_DISTRIBUTION = """
SELECT labeldjt AS label_value, count(*) AS rows, count(DISTINCT Input_id) AS distinct_ids
FROM hand_labels GROUP BY labeldjt"""

CONFLICTING_LABELS = """
SELECT Input_id, list_sort(list_distinct(list(labeldjt) FILTER (WHERE labeldjt IS NOT NULL))) AS label_values,
       count(*) AS rows
FROM hand_labels GROUP BY Input_id HAVING count(DISTINCT labeldjt) >= 2"""

LABEL_JOIN_COVERAGE = """
WITH ids AS (SELECT DISTINCT id FROM comments),
cls AS (SELECT l.Input_id,
               CASE WHEN e.id IS NOT NULL THEN 'matched' WHEN n.id IS NOT NULL THEN 'near'
                    ELSE 'missing' END AS class
        FROM hand_labels l LEFT JOIN ids e ON l.Input_id = e.id
        LEFT JOIN ids n ON lower(trim(l.Input_id)) = n.id)
SELECT class, count(*) AS label_rows, count(DISTINCT Input_id) AS distinct_ids FROM cls GROUP BY class"""

ORPHAN_COMMENTS = """
SELECT link_id, count(*) AS rows, count(DISTINCT id) AS comment_ids FROM comments c
WHERE c.link_id IS NULL OR NOT EXISTS (SELECT 1 FROM submissions s WHERE s.id = substr(c.link_id, 4))
GROUP BY link_id"""

FLAIR_VALUES_OUTSIDE_REGIONS = """
SELECT author_flair_text AS flair, count(*) AS rows,
       coalesce(lower(trim(author_flair_text)) IN (SELECT lower(trim(value)) FROM state_names), false)
         AS trimmed_case_match
FROM comments
WHERE author_flair_text IS NULL OR author_flair_text NOT IN (SELECT value FROM state_names)
GROUP BY author_flair_text"""

STALE_RECRAWL_BODIES = """
WITH per_id AS (
  SELECT id, arg_max(body, retrieved_on) AS latest_body, arg_max(link_id, retrieved_on) AS latest_link,
         max(CASE WHEN body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]') THEN 1 ELSE 0 END)
           AS had_text,
         count(*) AS n
  FROM comments GROUP BY id)
SELECT substr(latest_link, 4) AS story_id, count(*) AS comments, sum(n) AS rows FROM per_id
WHERE latest_body IN ('[deleted]', '[removed]') AND had_text = 1
GROUP BY substr(latest_link, 4)"""

# Job name -> SQL stating its result.
BY_JOB = {
    "ingest_comments": INGEST_COMMENTS,
    "ingest_submissions": INGEST_SUBMISSIONS,
    "ingest_hand_labels": INGEST_HAND_LABELS,
    "stage_raw_inputs": STAGE_RAW_INPUTS,
    "latest_comment_versions": LATEST_COMMENT_VERSIONS,
    "clean_comment_text": CLEAN_COMMENT_TEXT,
    "clean_json_corpus": CLEAN_JSON_CORPUS,
    "comment_unigrams": COMMENT_UNIGRAMS,
    "comment_bigrams": COMMENT_BIGRAMS,
    "comment_trigrams": COMMENT_TRIGRAMS,
    "ngram_terms": NGRAM_TERMS,
    "labelled_ngrams": LABELLED_NGRAMS,
    "fit_vocabulary": FIT_VOCABULARY,
    "training_sets": TRAINING_SETS,
    "vectorize_comments": VECTORIZE_COMMENTS,
    "polarity_labels": POLARITY_LABELS,
    "drop_sarcasm_and_quotes": DROP_SARCASM_AND_QUOTES,
    "sample_comments": SAMPLE_COMMENTS,
    "split_labelled_rows": SPLIT_LABELLED_ROWS,
    "join_labels": JOIN_LABELS,
    "join_submissions": JOIN_SUBMISSIONS,
    "restrict_to_regions": RESTRICT_TO_REGIONS,
    "strip_id_prefix": STRIP_ID_PREFIX,
    "comment_day": COMMENT_DAY,
    "label_distribution": LABEL_DISTRIBUTION,
    "conflicting_labels": CONFLICTING_LABELS,
    "label_join_coverage": LABEL_JOIN_COVERAGE,
    "orphan_comments": ORPHAN_COMMENTS,
    "flair_values_outside_regions": FLAIR_VALUES_OUTSIDE_REGIONS,
    "stale_recrawl_bodies": STALE_RECRAWL_BODIES,
}
