"""Token ids of whole texts by a byte-level BPE of the tokenizers library.

A byte-level BPE splits a text into pre-tokens before it merges bytes, and
always starts a new one at a space that a visible character follows. The text
can therefore be cut into words there, and each distinct word and pre-token
encoded once per worker: natural text repeats most of them.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex

WORD_START = re.compile(r" (?=\S)")
#: The split pattern of the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: the
    byte's own if it is visible in Latin-1, else the next from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Remembered(dict):
    """What `make` gives for each key; emptied when it holds `most` keys."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value


class WordEncoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids.

    `of_pre_token` gives the ids of one match of the split pattern. At most
    `remember` words and as many pre-tokens are kept.
    """

    def __init__(self, of_pre_token: Callable[[str], bytes], remember: int = 500_000):
        split, pre_tokens = regex.compile(PATTERN).findall, Remembered(of_pre_token, remember)
        self.ids = lambda text: b"".join([pre_tokens[x] for x in split(text)])
        self.words = Remembered(lambda word: self.ids(" " + word), remember)

    def encode(self, text: str) -> bytes:
        first, *rest = WORD_START.split(text)
        return self.ids(first) + b"".join([self.words[w] for w in rest])


def text_encoder(definition: str, remember: int = 500_000) -> Callable[[str], bytes]:
    """The ids of a text by a tokenizer of the tokenizers library, given as
    JSON. Strings of special tokens inside a text are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    parts = json.loads(definition)
    pre = parts.get("pre_tokenizer") or {}
    if (parts.get("normalizer") is None and parts["model"]["type"] == "BPE" and pre.get("type") == "ByteLevel"
            and not pre.get("add_prefix_space") and pre.get("use_regex", True)):
        merge, characters = tokenizer.model.tokenize, byte_characters()

        def of_pre_token(word: str) -> bytes:
            return array("I", [x.id for x in merge(word.encode().decode("latin-1").translate(characters))]).tobytes()

        return WordEncoder(of_pre_token, remember).encode
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Callable[[str], bytes]:
    """One encoder per Python worker, kept between its tasks."""
    return text_encoder(definition)
