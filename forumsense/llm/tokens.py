"""Token ids of whole texts, from the vocabulary file of a public byte-level BPE tokenizer.

The file is the JSON format of the ``tokenizers`` library. Its path is a
parameter; without one, ``byte_bpe_50k.json`` in the folder named by the
environment variable ``TOKENIZER_DIR`` is used. Texts are split and merged by
``tiktoken``, which gives the same ids several times faster. It cannot split a
text with about a million white-space characters in a row; such a text is left
to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

FILE_NAME = "byte_bpe_50k.json"
# How byte-level BPE splits a text before merging: endings such as 's, letters, digits,
# other characters, and white space, of which the last one goes with what follows.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
         r"|\s++$|\s+(?!\S)|\s")


def tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], FILE_NAME)


def byte_of_character() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return ({chr(b): b for b in plain}
            | {chr(0x100 + i): b for i, b in enumerate(others)})


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int]]:
    """``(bytes -> id, merges in rank order, special token -> id)`` of a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    of = byte_of_character()

    def raw(token: str) -> bytes:
        return bytes(of[c] for c in token)

    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
    return ids, [(raw(a), raw(b)) for a, b in pairs], special


@lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    ids, _, special = read_vocabulary(path)
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ids, special_tokens=special)


@lru_cache(maxsize=4)
def slow_tokenizer(path: str, special_as_text: bool = False) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The ids (uint32) of a text; a null text is an empty one."""
    try:
        return encoding(path).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # the split pattern ran out of stack
        return np.array(slow_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def plain_token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text in which the strings of special tokens are text like any other."""
    try:
        return encoding(path).encode_to_numpy(text, disallowed_special=())
    except ValueError:  # the split pattern ran out of stack
        return np.array(slow_tokenizer(path, True).encode(text, add_special_tokens=False).ids, np.uint32)
