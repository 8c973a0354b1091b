"""Align two tokenizers' tokens of the same text, and tell how typical each pairing is.

Both tokenizers cut a text into pieces of bytes.  Where a piece of the one ends at the
same byte as a piece of the other, both id lists can be cut.  These places are the keys
that two dictionaries, from end to index, have in common; sorted, they slice both lists
into groups.  Inside a group, a pair of tokens is linked if its bytes overlap.

No token runs from a word into the white space behind it, save for carriage returns.  So texts
without those are cut there, and each task aligns a stretch once, however often it returns.  Pairs are counted
over all documents, and each document learns how often its links occur: a link is typical if
no other first id is linked to its second id more often.

Documents are worked off in chunks.  A chunk ends at ``CHUNK_STRETCHES`` different stretches,
``CHUNK_LENGTH`` stretches in all or ``CHUNK_TEXT`` characters of alignments, so a task's memory
does not grow with its share of the documents.  Only the different pairs of a chunk are joined
with their counts.

The first tokenizer is a byte-level byte-pair vocabulary, the second a sentencepiece model;
both read a text as if a space stood before it.  Null and empty texts have no tokens, and
neither have texts that the pieces of one tokenizer do not spell out byte by byte.
Repeated documents are aligned and counted one by one.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, chain, compress, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsbeat.llm.byte_pairs import AGREED, WORDS, BytePairs
from newsbeat.session import fresh_dir

TOKENS = ["n_a", "n_b", "n_groups"]

CHUNK_STRETCHES = 300_000
CHUNK_LENGTH = 5_000_000
CHUNK_TEXT = 30_000_000
PORTION = 5_000_000  # characters of alignments handed on at once

# A word with the white space before it; that at the end of a text stays with the last word.
SPACES = r"\t-\r \x85\xa0"
STRETCH = re.compile(rf"[{SPACES}]+(?:[^{SPACES}]+(?:[{SPACES}]+\Z)?)?")

Group = tuple[tuple[int, ...], tuple[int, ...]]


class Tokenizers:
    """Both tokenizers, as the contents of their files; executors do not need the files."""

    def __init__(self, byte_pair_file: str, piece_file: str):
        self.pairs = BytePairs.read(byte_pair_file)
        self.pieces = Path(piece_file).read_bytes()

    @cached_property
    def first_bytes(self) -> dict[int, bytes]:
        return self.pairs.token_bytes

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        ranks = {token: i for i, token in self.first_bytes.items()}
        return tiktoken.Encoding("byte pairs", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def second_bytes(self) -> dict[int, bytes]:
        def spelled(piece: str) -> bytes:
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

        return {i: spelled(self._model.id_to_piece(i)) for i in range(self._model.get_piece_size())}

    @cached_property
    def sizes(self) -> tuple[list[int], list[int]]:
        """Number of bytes of each id."""
        first, second = self.first_bytes, self.second_bytes
        return tuple([len(t.get(i, b"")) for i in range(max(t) + 1)] for t in (first, second))

    @cached_property
    def _separable(self) -> bool:
        inside = re.compile(rf"[^▁{SPACES}](?!\r)[▁{SPACES}]")
        return not any(inside.search(self._model.id_to_piece(i)) for i in range(self._model.get_piece_size()))

    def cut(self, text: str) -> list[str]:
        """Stretches that both tokenizers encode as they would inside the text; each begins with white space."""
        separable = self._separable and "\r" not in text and AGREED.fullmatch(text)
        return STRETCH.findall(" " + text) if separable else [" " + text]

    def encode(self, stretches: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Ids of both tokenizers for each stretch, and whether the second one spells it out; the first always does."""
        if AGREED.fullmatch("".join(stretches)):
            first = list(map(self._fast.encode_ordinary, stretches))
        else:
            first = [self.pairs.library.encode(s, add_special_tokens=False).ids for s in stretches]
        # The model puts a space before all that it encodes.
        pieces = self._model.encode([s[1:] if s[0] == " " else s for s in stretches], num_threads=1)
        second = [ids if s[0] == " " else ids[1:] for s, ids in zip(stretches, pieces)]
        spelled = self.second_bytes.__getitem__
        return first, second, [b"".join(map(spelled, ids)) == s.encode() for s, ids in zip(stretches, second)]


def groups(first: list[int], second: list[int], first_size: list[int], second_size: list[int]) -> tuple[list[Group], list[int]]:
    """Both id lists, cut wherever tokens of both end at the same byte, and these ends."""
    first_at = {end: i for i, end in enumerate(accumulate(map(first_size.__getitem__, first)), 1)}
    second_at = {end: i for i, end in enumerate(accumulate(map(second_size.__getitem__, second)), 1)}
    first, second, found, i, k = tuple(first), tuple(second), [], 0, 0
    common = sorted(first_at.keys() & second_at.keys())
    for end in common:
        j, m = first_at[end], second_at[end]
        found.append((first[i:j], second[k:m]))
        i, k = j, m
    return found, common


def links(group: Group, first_size: list[int], second_size: list[int]) -> list[tuple[int, int]]:
    """The pairs of tokens in a group whose bytes overlap."""
    first, second = group
    found, i, k = [(first[0], second[0])], 0, 0
    ahead = first_size[first[0]] - second_size[second[0]]
    while ahead:  # both end together only at the end of the group
        if ahead < 0:
            i += 1
            ahead += first_size[first[i]]
        else:
            k += 1
            ahead -= second_size[second[k]]
        found.append((first[i], second[k]))
    return found


class _Described(dict):
    """Groups as text and as links, each ``first << 32 | second``; most groups return in many stretches."""

    def __init__(self, sizes: tuple[list[int], list[int]]):
        super().__init__()
        self.sizes = sizes

    def __missing__(self, group: Group) -> tuple[str, list[int]]:
        text = "|".join(",".join(map(str, ids)) for ids in group)
        self[group] = text, [a << 32 | b for a, b in links(group, *self.sizes)]
        return self[group]


class _Chunk:
    """Numbers the different stretches of some documents, and keeps tokens, alignment and links of each."""

    def __init__(self, name: int, tokenizers: Tokenizers):
        self.name, self.tokenizers = name, tokenizers
        self.numbers: dict[str, int] = {}
        self.texts: list[str] = []
        # Flat arrays: Python's garbage collector would visit each of as many small lists again and again.
        self.tokens, self.links, self.link_sizes = [array("i") for _ in range(3)], array("q"), array("i")
        self.used: list[np.ndarray] = []
        self.held = self.length = 0
        self.described = _Described(tokenizers.sizes)

    def _number(self, stretches: list[str]) -> list[int]:
        """Number of each stretch, -1 for those that a tokenizer does not spell out."""
        numbers = self.numbers
        new = list(dict.fromkeys([s for s in stretches if s not in numbers]))
        if new:
            first, second, spelled = self.tokenizers.encode(new)
            numbers.update(zip(compress(new, spelled), count(len(self.texts))))
            numbers.update((stretch, -1) for stretch, ok in zip(new, spelled) if not ok)
            self._describe(*([list(compress(of_each, spelled)) for of_each in (new, first, second)]))
        return list(map(numbers.__getitem__, stretches))

    def _describe(self, stretches: list[str], first: list[list[int]], second: list[list[int]]) -> None:
        """Keep what belongs to new stretches.  Both tokenizers end with each of them, so all are cut into groups at once."""
        found, ends = groups(list(chain.from_iterable(first)), list(chain.from_iterable(second)), *self.tokenizers.sizes)
        described = list(map(self.described.__getitem__, found))
        lasts = np.searchsorted(ends, np.cumsum([len(s.encode()) for s in stretches], dtype=np.int64), side="right")
        starts = np.concatenate([[0], lasts])[:-1]
        texts = [text for text, _ in described]
        self.texts += [";".join(texts[i:k]) for i, k in zip(starts.tolist(), lasts.tolist())]
        link_ends = np.cumsum([0, *[len(linked) for _, linked in described]])
        self.links.extend(chain.from_iterable([linked for _, linked in described]))
        self.link_sizes.extend((link_ends[lasts] - link_ends[starts]).tolist())
        for held, of_each in zip(self.tokens, (map(len, first), map(len, second), (lasts - starts).tolist())):
            held.extend(of_each)
        self.held += sum(map(len, texts)) + len(texts)

    def align(self, text: str | None) -> tuple[np.ndarray, str]:
        """Numbers of a text's stretches and its alignment."""
        at = self._number(self.tokenizers.cut(text)) if text else []
        if -1 in at:  # only the whole text can tell whether it is spelled out
            at = self._number([" " + text])
        if -1 in at:
            at = []
        self.used.append(np.array(at, np.int32))
        self.length += len(at)
        return self.used[-1], ";".join(map(self.texts.__getitem__, at))

    @property
    def full(self) -> bool:
        return len(self.numbers) >= CHUNK_STRETCHES or self.length >= CHUNK_LENGTH or self.held >= CHUNK_TEXT

    def close(self) -> pa.RecordBatch:
        """One row: the different pairs with their number of links, and where each stretch's links are among them."""
        sizes = np.array(self.link_sizes, np.int32)
        pairs, place = np.unique(np.array(self.links, np.int64), return_inverse=True)
        used = np.bincount(np.concatenate([np.zeros(0, np.int32), *self.used]), minlength=len(sizes))
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, place, np.repeat(used, sizes))
        return _stored(chunk=[self.name], pairs=[pairs], times=[times], places=[place.astype(np.int32)], sizes=[sizes],
                       **{name: [np.array(held)] for name, held in zip(TOKENS, self.tokens)})


# Rows are either a document with the numbers of its stretches, or a chunk with its pairs and what each stretch has.
_STORED = pa.schema([("chunk", pa.int64()), ("doc_id", pa.int64()), ("alignment", pa.string()), ("stretches", pa.list_(pa.int32())),
                     ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())),
                     ("sizes", pa.list_(pa.int32())), *[(name, pa.list_(pa.int32())) for name in TOKENS]])


def _stored(**columns: list) -> pa.RecordBatch:
    """Rows with null in all other columns."""
    nothing = [None] * len(columns["chunk"])
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, nothing), f.type) for f in _STORED], schema=_STORED)


def _align_all(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """A row for each document, with the numbers of its stretches, and one for each chunk of documents."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = _Chunk(TaskContext.get().partitionId() << 32, tokenizers)
        for batch in batches:
            rows, waiting = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                at, alignment = chunk.align(text.as_py())
                rows.append((chunk.name, doc_id, alignment, at))
                waiting += len(alignment)
                if chunk.full:
                    yield chunk.close()
                    chunk = _Chunk(chunk.name + 1, tokenizers)
                if waiting >= PORTION:
                    yield _stored(**dict(zip(_STORED.names, zip(*rows))))
                    rows, waiting = [], 0
            if rows:
                yield _stored(**dict(zip(_STORED.names, zip(*rows))))
        yield chunk.close()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, from_arrow_schema(_STORED))


def _add_counts(key: tuple, rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Links of each document of a chunk, summed up from the counts of the chunk's pairs."""
    whole = rows.filter(pc.is_valid(rows["pairs"]))
    docs = rows.filter(pc.is_null(rows["pairs"]))

    def flat(column: pa.ChunkedArray) -> np.ndarray:
        return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks] or [np.zeros(0, int)])

    sizes, places = flat(whole["sizes"]), flat(whole["places"])
    order = np.argsort(counts["pair"].to_numpy())  # the chunk's pairs are stored in this order
    ends = np.concatenate([[0], np.cumsum(sizes)])
    ids = flat(docs["stretches"])
    doc_ends = np.concatenate([[0], np.cumsum(pc.list_value_length(docs["stretches"]).to_numpy())])

    def per_doc(of_stretch: np.ndarray) -> pa.Array:
        total = np.concatenate([[0], np.cumsum(of_stretch[ids], dtype=np.int64)])
        return pa.array(total[doc_ends[1:]] - total[doc_ends[:-1]], pa.int64())

    def per_stretch(of_pair: pa.ChunkedArray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(of_pair.to_numpy()[order][places], dtype=np.int64)])
        return running[ends[1:]] - running[ends[:-1]]

    return pa.table({
        "doc_id": docs["doc_id"], "alignment": docs["alignment"], **{name: per_doc(flat(whole[name])) for name in TOKENS},
        "n_links": per_doc(sizes), "n_best": per_doc(per_stretch(counts["best"])), "count_sum": per_doc(per_stretch(counts["count"]))})


def align_documents(docs: DataFrame, tokenizers: Tokenizers, keep: Column | None = None) -> DataFrame:
    """How the two tokenizers' tokens of every document match.

    Returns doc_id, the numbers of tokens ``n_a`` and ``n_b``, ``alignment``
    (the groups, as ``a1,a2|b1;a3|b2,b3``), their number ``n_groups``, the number
    of links ``n_links``, of typical ones ``n_best``, and ``count_sum``, how often
    the document's links occur in all documents.  ``keep`` can replace the alignment
    by something shorter, such as a digest, before it is stored.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "token-alignment")
    stored = _align_all(docs, tokenizers)
    if keep is not None:
        stored = stored.withColumn("alignment", keep)
    stored.write.parquet(path)
    stored = spark.read.parquet(path)
    seen = stored.filter("pairs is not null").select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("x")) \
        .select(F.col("chunk").alias("of"), F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    counts = seen.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("second", F.col("pair").bitwiseAND(0xFFFFFFFF))
    # One row per id of the second vocabulary.
    highest = counts.groupBy("second").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    counted = seen.drop("times").join(counts, "pair")
    return stored.drop("times").groupBy("chunk").cogroup(counted.groupBy("of")).applyInArrow(
        _add_counts, "doc_id long, alignment string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long")
