"""Token ids of whole texts, by the byte-level vocabulary of a public tokenizer."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: White space as the tokenizer's splitter knows it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LATIN = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u02af"
#: Stretches between which the splitter always parts, so each has its own ids wherever it stands:
#: a word of Latin letters before ASCII that isn't a letter, what lies between white space, white space.
STRETCH = re.compile(f" ?[{LATIN}]++(?=[\\0-@\\[-`{{-\\x7f]|$)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: How the tokenizer splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stretches remembered by one worker.
REMEMBERED = 150_000


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[str, int]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder(dict):
    """Encodes texts to little-endian 32-bit ids, remembering stretches seen before.

    The ids equal those of the ``tokenizers`` library for the same file. New
    stretches go through a faster byte-pair merger over the same vocabulary.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        self.special = [token["content"] for token in vocabulary["added_tokens"]]
        byte = _byte_characters()
        ranks = {bytes(byte[c] for c in word): i for word, i in vocabulary["model"]["vocab"].items() if word not in self.special}
        self.ranks = ranks
        self.merger = tiktoken.Encoding("merger", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of each id; none for special tokens."""
        known = {i: token for token, i in self.ranks.items()}
        return [known.get(i, b"") for i in range(max(known) + 1 + len(self.special))]

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[stretch] = array("I", self.merger.encode_ordinary(stretch)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):  # special tokens also part white space
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        """The same, with special tokens' strings as plain text."""
        return b"".join(map(self.__getitem__, STRETCH.findall(text)))
