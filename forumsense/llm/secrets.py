"""Find secrets in texts through a trigram inverted index.

Each rule is a regular expression. From its parsed form a Boolean query over
trigrams (three consecutive characters, in lower case) is derived that every
matching text must satisfy. Each task indexes its block of texts: for every
trigram that some query asks for, the list of the texts holding it. A rule's
query intersects and unites these posting lists, and the rule runs only on the
texts that remain. A rule without mandatory trigrams runs on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.llm.words import text_blocks


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern``, from left to right without overlap.

    A match counts if its ``group`` (0: all of it) has at least ``least``
    characters.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


BASE_RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", least=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
# Public token formats with a fixed beginning.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # Starts only where a run of its characters does, and never gives characters back: linear in any text.
    Rule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
)
RULES = BASE_RULES + MORE_RULES

# A query is None (every text may match) or a set of alternatives; each
# alternative is a set of trigrams that must all occur.
Query = frozenset[frozenset[str]] | None
# Sets of strings kept exactly while a pattern is read; larger ones are given up.
MOST_STRINGS = 32


def _all_of(a: Query, b: Query) -> Query:
    if a is None or b is None:
        return b if a is None else a
    both = frozenset(x | y for x in a for y in b)
    return both if len(both) <= MOST_STRINGS else min(a, b, key=len)


def _any_of(queries: list[Query]) -> Query:
    return None if any(q is None for q in queries) else frozenset().union(*queries)


def _trigrams(strings: set[str]) -> Query:
    """Every text holding one of ``strings`` satisfies the result."""
    if not strings or min(map(len, strings)) < 3:
        return None
    return frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)


def _read(items) -> tuple[Query, set[str] | None]:
    """``(query, exact strings)`` of a parsed sequence; the strings are None if too many."""
    query: Query = None
    run: set[str] = {""}
    exact = True

    def end_run(then: set[str]) -> None:
        nonlocal query, run, exact
        query, run, exact = _all_of(query, _trigrams(run)), then, False

    for op, arg in items:
        name = str(op)
        part: set[str] | None = None
        inner: Query = None
        if name == "LITERAL":
            part = {chr(arg).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg) and len(arg) <= 8:
            part = {chr(c).lower() for _, c in arg}
        elif name == "SUBPATTERN":
            inner, part = _read(arg[-1])
        elif name == "BRANCH":
            read = [_read(branch) for branch in arg[1]]
            strings = [s for _, s in read]
            part = None if any(s is None for s in strings) else set().union(*strings)
            inner = _any_of([_all_of(q, _trigrams(s) if s else None) for q, s in read])
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, what = arg
            once, strings = _read(what)
            if least == 0:
                part = {""} | strings if most == 1 and strings is not None else None
            else:
                inner = _all_of(once, _trigrams(strings) if strings else None)
                part = strings if least == most == 1 else None
        elif name == "AT":
            part = {""}
        query = _all_of(query, inner)
        if part is not None and len(run) * len(part) <= MOST_STRINGS:
            run = {a + b for a in run for b in part}
        else:
            end_run(part if part is not None else {""})
    return (query, run) if exact else (_all_of(query, _trigrams(run)), None)


def trigram_query(rule: Rule) -> Query:
    """The trigrams that a text must hold to match ``rule``, or None."""
    query, strings = _read(re._parser.parse(rule.pattern))
    return _all_of(query, _trigrams(strings) if strings else None)


_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def _code(trigram: str) -> int:
    a, b, c = trigram.encode("ascii")
    return a << 16 | b << 8 | c


class TrigramIndex:
    """Posting lists of a block of texts for the trigrams in ``wanted``."""

    def __init__(self, texts: list[str], wanted: np.ndarray):
        """``wanted`` flags the trigram codes to index."""
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        b = _FOLD[np.frombuffer(b"\0\0".join(encoded) + b"\0\0", dtype=np.uint8)]
        codes = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        at = np.flatnonzero(wanted[codes])
        text = np.searchsorted(np.cumsum([len(e) + 2 for e in encoded]), at, side="right")
        pairs = np.unique(codes[at].astype(np.int64) << 32 | text)
        found, first = np.unique(pairs >> 32, return_index=True)
        lists = np.split(pairs & 0xFFFFFFFF, first[1:])
        self.postings = dict(zip(found.tolist(), lists)) if len(pairs) else {}
        self.size = len(texts)

    def texts_with(self, query: Query) -> list[int]:
        if query is None:
            return list(range(self.size))
        none = np.zeros(0, dtype=np.int64)
        found = [reduce(np.intersect1d, (self.postings.get(_code(t), none) for t in together))
                 for together in query]
        return np.unique(np.concatenate(found)).tolist()


class Scanner:
    """The rules, compiled, with their trigram queries."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.plan = [(i, r, r.compiled(), trigram_query(r)) for i, r in enumerate(rules)]
        self.wanted = np.zeros(1 << 24, dtype=bool)
        asked = {t for _, _, _, q in self.plan if q for together in q for t in together}
        self.wanted[[_code(t) for t in asked]] = True

    def spans(self, texts: list[str | None]) -> list[list[dict]]:
        """``kind, start, end`` of the secrets of each text."""
        texts = [t or "" for t in texts]
        out: list[list[dict]] = []
        for a, b in text_blocks(texts):
            block = texts[a:b]
            index = TrigramIndex(block, self.wanted)
            found: list[list] = [[] for _ in block]
            for i, rule, pattern, query in self.plan:
                for t in index.texts_with(query):
                    found[t] += [(m.start(), i, rule.kind, m.end()) for m in pattern.finditer(block[t])
                                 if len(m[rule.group]) >= rule.least]
            out += [[{"kind": k, "start": s, "end": e} for s, _, k, e in sorted(x)] for x in found]
        return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of every text: ``doc_id, spans``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, repeated
    rows are searched once each, and a null or empty text has no secrets.
    ``spans`` is an array of ``kind, start, end`` in characters, the end
    exclusive, by start and then in the order of ``rules``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            spans = scanner.spans(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def redact(text: str | None, spans: list[dict]) -> str | None:
    """``text`` with ``[kind]`` in place of every span; overlapping spans become one."""
    if text is None or not spans:
        return text
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at:s["start"]], f"[{s['kind']}]"]
        at = max(at, s["end"])
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind; all else stays as it is."""
    names = docs.columns
    at = names.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            columns = batch.columns
            columns[at] = pa.array(map(redact, texts, scanner.spans(texts)), pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(replace, docs.schema)
