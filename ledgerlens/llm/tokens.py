"""Byte-level BPE ids as packed bytes, with a bounded per-worker cache of word encodings."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space next to a space, or at either end: there a word boundary is not a token boundary.
_UNEVEN_SPACE = re.compile(r"\s | \s|^\s|\s$")
# The split pattern overflows its stack at about a million white-space characters in a row.
_LONG_SPACE = 10_000
_SPACE = re.compile(r"\s\s+")
# The text that the vocabulary holds as one token of its own.
_END_TEXT = "<|endoftext|>"
_LOADED: dict[str, tiktoken.Encoding | Tokenizer] = {}


def load_encoding(tokenizer_dir: str, name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    """The encoding of a rank file, read once per worker process."""
    path = os.path.join(tokenizer_dir, name)
    if path not in _LOADED:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _LOADED[path] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _LOADED[path]


def load_tokenizer(tokenizer_dir: str, name: str = "byte_bpe_50k.json") -> Tokenizer:
    """The same vocabulary as a whole tokenizer: slower, but for every text."""
    path = os.path.join(tokenizer_dir, name)
    if path not in _LOADED:
        _LOADED[path] = Tokenizer.from_file(path)
    return _LOADED[path]


class PackedEncoder(dict):
    """Encodes text to little-endian unsigned 32-bit ids.

    The split pattern never joins a word to the one before it when a single
    space parts them, so a text's ids are its words' ids in a row.  Words are
    looked up in this dict; at most ``limit`` of them are remembered.  Texts
    with very long white space, or with a token that the vocabulary adds to the
    pattern's, go through the whole tokenizer.
    """

    def __init__(self, tokenizer_dir: str, limit: int = 200_000):
        super().__init__()
        self.encoding, self.tokenizer_dir, self.limit = load_encoding(tokenizer_dir), tokenizer_dir, limit

    def __missing__(self, word: str) -> bytes:
        packed = self._pack(" " + word)
        if len(self) < self.limit and len(word) < 40:
            self[word] = packed
        return packed

    def _pack(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if _END_TEXT in text or len(text) > _LONG_SPACE and any(
                m.end() - m.start() > _LONG_SPACE for m in _SPACE.finditer(text)):
            ids = load_tokenizer(self.tokenizer_dir).encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        if _UNEVEN_SPACE.search(text):
            return self._pack(text)
        first, *rest = text.split(" ")
        return self._pack(first) + b"".join(map(self.__getitem__, rest))
