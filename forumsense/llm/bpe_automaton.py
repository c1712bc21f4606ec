"""Byte-level BPE as a deterministic automaton over token labels.

States are tokens (the last one read) plus a start state, and an arc labelled
``b`` leaves state ``a`` exactly when ``a b`` can stand side by side in a BPE
encoding. The automaton starts with one state per byte and all arcs. Each
merge ``(u, v) -> uv``, in order of rank, adds a gadget: arcs labelled ``uv``
to wherever ``v`` led after ``u``, and no arc ``v`` after ``u`` any more. An
encoding is then the only path that spells the word.

With 50,000 merges the finished table would have billions of arcs, so the
gadgets that decide an arc are followed when the arc is first needed, and the
answer is kept in the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumsense.llm.tokens import SPLIT, read_vocabulary, tokenizer_path

START = -1
NEVER = 1 << 60
# Stretches, and words, kept per task process with their encoding; when full, all are dropped.
KEPT_STRETCHES = 400_000
SPACE_AFTER_SPACE = re.compile(r"\s(?: |\Z)")


class MergeAutomaton:
    def __init__(self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.ids = ids
        self.labels = {i: t for t, i in ids.items()}
        self.size = {i: len(t) for t, i in ids.items()}
        # Length of the longest label that starts with these three bytes.
        self.length_from: dict[bytes, int] = {}
        for t in ids:
            self.length_from[t[:3]] = max(len(t), self.length_from.get(t[:3], 0))
        self.shorter: dict[int, int | None] = {}
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        # The merge that made each token: its two parts and its rank.
        self.parts: dict[int, tuple[int, int, int]] = {}
        for r, (a, b) in enumerate(merges):
            self.parts.setdefault(ids[a + b], (ids[a], ids[b], r))
        self.arcs: dict[tuple[int, int], bool] = {}
        self.reachable: dict[int, bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens at the right (1) or left (0) end of ``token`` while it is built up.

        Each comes with the rank of the merge that takes it up, from the whole
        token (never taken up) down to its outermost byte.
        """
        edge = self.edges[side].get(token)
        if edge is None:
            made = self.parts.get(token)
            edge = [(token, NEVER)]
            if made is not None:
                (part, _), *deeper = self._edge(made[side], side)
                edge += [(part, made[2]), *deeper]
            self.edges[side][token] = edge
        return edge

    def _survives(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether no merge gadget of rank under ``before`` removes ``b`` after ``a``.

        A merge joins the two where they meet if both its parts lie there when
        its turn comes. At equal rank the merge further left goes first: it
        takes up the left part before, and the right part only after.
        """
        rank, right_ends = self.rank, self._edge(a, 1)
        for v, v_until in self._edge(b, 0):
            for u, u_until in right_ends:
                r = rank.get((u, v))
                if r is not None and r < before and r < u_until and r <= v_until:
                    return False
        return True

    def _is_reachable(self, token: int) -> bool:
        """Whether the merges ever produce ``token`` from its own bytes."""
        known = self.reachable.get(token)
        if known is None:
            made = self.parts.get(token)
            known = made is None or (self._is_reachable(made[0]) and self._is_reachable(made[1])
                                     and self._survives(*made))
            self.reachable[token] = known
        return known

    def arc(self, state: int, token: int) -> bool:
        known = self.arcs.get((state, token))
        if known is None:
            known = self._is_reachable(token) and (state == START or self._survives(state, token))
            self.arcs[state, token] = known
        return known

    def _longest_label(self, word: bytes, at: int) -> int | None:
        """The longest label that ``word`` has at ``at``."""
        end = at + self.length_from.get(word[at:at + 3], 3)
        ids = self.ids
        while end > at:
            token = ids.get(word[at:end])
            if token is not None:
                return token
            end -= 1
        return None

    def _shorter_label(self, token: int) -> int | None:
        """The longest label that ``token`` starts with, other than itself."""
        shorter = self.shorter.get(token, START)
        if shorter == START:
            label = self.labels[token]
            found = (self.ids.get(label[:n]) for n in range(len(label) - 1, 0, -1))
            self.shorter[token] = shorter = next((t for t in found if t is not None), None)
        return shorter

    def encode(self, word: bytes) -> list[int]:
        """The labels on the path that spells ``word``.

        Longer labels are tried first. The start of a word has only one
        encoding, so a position that led nowhere is never entered again.
        """
        whole = self.ids.get(word)
        if whole is not None and self.arc(START, whole):
            return [whole]
        arcs, size, n = self.arcs, self.size, len(word)
        path: list[int] = []
        dead: set[int] = set()
        at, state = 0, START
        token = self._longest_label(word, 0)
        while at < n:
            while token is not None:
                if at + size[token] not in dead:
                    known = arcs.get((state, token))
                    if known or known is None and self.arc(state, token):
                        break
                token = self._shorter_label(token)
            else:
                if not path:
                    raise ValueError(f"no path spells {word!r}")
                dead.add(at)
                last = path.pop()
                at -= size[last]
                state = path[-1] if path else START
                token = self._shorter_label(last)
                continue
            path.append(token)
            at += size[token]
            state = token
            token = self._longest_label(word, at)
        return path

    def decode(self, tokens: list[int]) -> bytes:
        """The arc labels of ``tokens``, one after another."""
        return b"".join(map(self.labels.__getitem__, tokens))


class TextCodec:
    """Encodes and decodes whole texts; remembers the stretches it has seen.

    A text is taken apart at its spaces first. Each stretch, with the space
    before it, splits into words by itself as long as no white space stands
    before a space or at the end; other texts are split into words as a whole.
    """

    def __init__(self, path: str):
        ids, merges, self.special = read_vocabulary(path)
        self.automaton = MergeAutomaton(ids, merges)
        self.automaton.labels |= {i: t.encode() for t, i in self.special.items()}
        self.words = regex.compile(SPLIT)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # stretch after a space -> (ids joined by commas, number of ids, bytes of their labels)
        self.seen: dict[str, tuple[str, int, bytes]] = {}
        self.paths: dict[str, tuple[int, ...]] = {}

    def _encode(self, text: str) -> tuple[str, int, bytes]:
        path: list[int] = []
        for w in self.words.findall(text):
            labels = self.paths.get(w)
            if labels is None:
                if len(self.paths) > KEPT_STRETCHES:
                    self.paths.clear()
                labels = self.paths[w] = tuple(self.automaton.encode(w.encode("utf-8")))
            path += labels
        return ",".join(map(str, path)), len(path), self.automaton.decode(path)

    def _stretches(self, text: str) -> list[tuple[str, int, bytes]]:
        if SPACE_AFTER_SPACE.search(text):
            return [self._encode(text)]
        first, *others = text.split(" ")
        head = [self._encode(first)] if first else []
        seen = self.seen
        try:
            return head + list(map(seen.__getitem__, others))
        except KeyError:
            if len(seen) > KEPT_STRETCHES:
                seen.clear()
            for s in others:
                if s not in seen:
                    seen[s] = self._encode(" " + s)
            return head + list(map(seen.__getitem__, others))

    def round_trip(self, text: str) -> tuple[str, int, str]:
        """``(ids joined by commas, number of ids, text decoded from the ids)``."""
        found: list[tuple[str, int, bytes]] = []
        pieces = self.special_split.split(text) if any(s in text for s in self.special) else [text]
        for piece in pieces:
            if piece in self.special:
                i = self.special[piece]
                found.append((str(i), 1, self.automaton.decode([i])))
            elif piece:
                found += self._stretches(piece)
        if not found:
            return "", 0, ""
        ids, counts, labels = zip(*found)
        return ",".join(ids), sum(counts), b"".join(labels).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> TextCodec:
    """One codec per task process, kept from task to task."""
    return TextCodec(path)


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add the ids of every text and the text that they decode to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null
    text is an empty one, which has no ids. Returns ``doc_id, n_tokens, ids,
    decoded``; ``ids`` are decimal and joined by commas.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(tokenizer_path(tokenizer))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [c.round_trip(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([r[1] for r in rows], pa.int64()),
                     pa.array([r[0] for r in rows]), pa.array([r[2] for r in rows])],
                    ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids string, decoded string")
