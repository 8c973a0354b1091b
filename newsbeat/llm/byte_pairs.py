"""Byte-level byte-pair vocabularies, read from the JSON files of the ``tokenizers`` library."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import regex
from tokenizers import Tokenizer

# How byte-level vocabularies split a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Libraries differ in the Unicode version that tells letters from symbols.  In these ranges (Latin, Greek,
# Cyrillic, common punctuation, kana, Han, Hangul) all agree; other texts are split by the vocabulary's own library.
AGREED = regex.compile(
    r"[\x00-\u0530\u2010-\u2027\u3001-\u3029\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3]*")

# Bytes that stand for themselves in the vocabulary; the others are written as the characters from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: chr(b) for b in PRINTABLE} | {
    b: chr(0x100 + i) for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


@dataclass(frozen=True)
class BytePairs:
    """A vocabulary as JSON text: it is sent to the executors, so only the driver needs the file."""

    source: str

    @classmethod
    def read(cls, path: str) -> BytePairs:
        found = cls(Path(path).read_text("utf-8"))
        splitter = json.loads(found.source)["pre_tokenizer"]
        if splitter != splitter | {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        return found

    @cached_property
    def ranks(self) -> dict[tuple[str, str], int]:
        """Rank of each pair of symbols that can be merged; the lowest goes first."""
        return {tuple(pair): rank for rank, pair in enumerate(json.loads(self.source)["model"]["merges"])}

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        """The bytes of each id, special tokens left out."""
        byte_of = {c: b for b, c in BYTE_CHARACTERS.items()}
        return {i: bytes(map(byte_of.__getitem__, token)) for token, i in json.loads(self.source)["model"]["vocab"].items()}

    @cached_property
    def special(self) -> list[str]:
        return [t["content"] for t in json.loads(self.source)["added_tokens"]]

    @cached_property
    def library(self) -> Tokenizer:
        """The library's own tokenizer, which reads special tokens as ordinary text."""
        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.encode_special_tokens = True
        return tokenizer
