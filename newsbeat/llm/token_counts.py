"""Count the tokens of texts by byte-pair merging, without making any token ids.

A word starts as one symbol per byte.  Adjacent symbols are merged, always the
pair of lowest rank and of equal ones the first, until no pair of the vocabulary
is left.  Each merge makes one symbol out of two, so the count is the number of
bytes minus the number of merges.  Pairs wait in a heap and symbols are linked to
their neighbours, so a word of n bytes takes n log n steps, however long it is.

Words do not merge with each other, and most of them repeat, so each task counts a
word once and remembers it.  Null and empty texts have no tokens.  A special token
of the vocabulary written out in a text counts as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsbeat.llm.byte_pairs import AGREED, BYTE_CHARACTERS, WORDS, BytePairs

REMEMBERED = 300_000  # words a task remembers before it starts afresh
LONGEST = 100         # longer words rarely repeat and are not remembered


def merged_size(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when all pairs have been merged."""
    size = left = len(symbols)
    symbols = [*symbols, ""]  # no pair holds an empty symbol
    after, before = list(range(1, size + 2)), list(range(-1, size))
    waiting = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(waiting)
    while waiting:
        rank, i = heappop(waiting)
        j = after[i]
        if not symbols[i] or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has been merged since
        symbols[i] += symbols[j]
        symbols[j] = ""
        after[i] = after[j]
        before[after[j]] = i
        left -= 1
        for x, y in ((before[i], i), (i, after[i])):
            if x >= 0 and (new := ranks.get((symbols[x], symbols[y]))) is not None:
                heappush(waiting, (new, x))
    return left


class _Sizes(dict):
    """Tokens of each word seen, counted when it is first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        size = merged_size([BYTE_CHARACTERS[b] for b in word.encode()], self.ranks)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = size
        return size


def token_count(text: Column, vocabulary: BytePairs) -> Column:
    """Number of tokens of a text, as a long."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, sizes = regex.compile(WORDS), _Sizes(vocabulary.ranks)
        special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or "(?!)")

        def split(part: str) -> list[str]:
            if AGREED.fullmatch(part):
                return words.findall(part)
            pieces = vocabulary.library.pre_tokenizer.pre_tokenize_str(part)
            return [part[start:end] for _, (start, end) in pieces]

        def tokens(text: str | None) -> int:
            parts = special.split(text or "")
            return len(parts) - 1 + sum(sizes[word] for part in parts for word in split(part))

        for texts in batches:
            yield texts.map(tokens)

    return count(text)
