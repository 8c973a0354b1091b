"""Remove passages that an earlier document already holds, by relative Lempel-Ziv parsing.

Every document is written as factors: stretches copied from earlier documents,
and single words in between.  A factor must have ``WINDOW`` words or more; its
words are removed.  Earlier means a smaller doc_id.

The reference is all documents.  Its index holds, for each run of ``WINDOW``
words, the earliest document with that run, and is dealt into blocks by the
hash of the run, so every document is compared with every block by sending
each of its runs to the one block that could hold it.  The parse then goes
through a document from left to right: a run found in the index opens a
factor, which grows as long as the following runs lead to the same earlier
document.  Where a factor ends, the runs across its boundary are looked up like
all others, so a passage that continues in another document is not missed.

Documents are dealt into batches of about ``BATCH_BYTES``.  A batch asks each
block once for all its runs and asks for a repeated run only once, so however
many documents share a passage, a block hears of it once per batch.

Runs are compared by 64-bit hashes: among n runs of the corpus a given run is
taken for another with a chance of n / 2**64.

Null and empty texts have no words.  Documents without an id are neither
earlier nor later than others: they are returned whole and removed from none.
Rows that share an id are not earlier than each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
BATCH_BYTES = 8 << 20
CHUNK_BYTES = 1 << 20

IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93   # any odd numbers serve


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


def _stretch_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of codes[start:end], equal for equal contents wherever they stand."""
    def powers(b: int) -> np.ndarray:
        steps = np.full(len(codes) + 1, b, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(base)[:-1], out=total[1:])
    return _mix((total[ends] - total[starts]) * powers(pow(base, -1, 1 << 64))[starts])


class Runs(NamedTuple):
    """The runs of a batch: per run its hash, document (place in the batch) and first word there."""

    hashes: np.ndarray
    owner: np.ndarray
    start: np.ndarray


def runs(texts: list[bytes]) -> Runs:
    """All runs of ``WINDOW`` words inside the texts."""
    parts, first, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            parts.append(_chunk_runs(texts[first:i + 1], first))
            first, size = i + 1, 0
    if not parts:
        return Runs(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Runs(*map(np.concatenate, zip(*parts)))


def _chunk_runs(texts: list[bytes], first: int) -> Runs:
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < WINDOW:
        return Runs(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    words = _stretch_hashes(BYTE_CODES[data], starts, ends, BYTE_BASE)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    owner = np.searchsorted(begins, starts, "right") - 1
    at = np.arange(len(words) - WINDOW + 1)
    at = at[owner[at] == owner[at + WINDOW - 1]]
    first_word = np.searchsorted(owner, np.arange(len(texts)))
    return Runs(_stretch_hashes(words, at, at + WINDOW, WORD_BASE), owner[at] + first, at - first_word[owner[at]])


class Batch:
    """Documents of one batch in order of their ids, and their distinct runs dealt to blocks."""

    def __init__(self, table: pa.Table, blocks: int):
        order = np.argsort(table.column("doc_id").to_numpy(), kind="stable")
        self.ids = table.column("doc_id").to_numpy()[order]
        self.texts = [table.column("text")[i].as_py() or b"" for i in order.tolist()]
        self.runs = runs(self.texts)
        # The first of equal runs stands in the earliest document.
        self.hashes, self.first, self.same = np.unique(self.runs.hashes, return_index=True, return_inverse=True)
        block = ((self.hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        self.edges = np.searchsorted(block, np.arange(blocks + 1))

    def asked(self, block: int) -> np.ndarray:
        """Places of the block's runs among the distinct ones, in order of the text."""
        low, high = self.edges[block:block + 2]
        return low + np.argsort(self.first[low:high])

    def owners(self) -> np.ndarray:
        return self.ids[self.runs.owner[self.first]]


def _ask(table: pa.Table, blocks: int) -> pa.Table:
    """One row per block with the runs of the batch that belong there, and their documents."""
    batch, number = Batch(table, blocks), table.column("batch")[0].as_py()
    owners, out = batch.owners(), []
    for block in range(blocks):
        at = batch.asked(block)
        if len(at):
            docs, counts = np.unique(owners[at], return_counts=True)
            out.append((number, block, batch.hashes[at].tobytes(), docs.tobytes(), counts.astype(np.int32).tobytes()))
    return pa.table([pa.array(c, t) for c, t in zip(
        zip(*out) if out else [()] * 5, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
        names=["batch", "block", "hashes", "docs", "counts"])


def _answer(table: pa.Table) -> pa.Table:
    """For the runs that each batch asked about, the earliest document in the corpus, where it is an earlier one."""
    rows = table.to_pylist()
    hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows])
    docs = np.concatenate([np.repeat(np.frombuffer(r["docs"], np.int64), np.frombuffer(r["counts"], np.int32)) for r in rows])
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    earliest = np.empty_like(docs)
    earliest[order] = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff([*starts, len(docs)]))
    out, end = [], 0
    for r in rows:
        begin, end = end, end + len(r["hashes"]) // 8
        at = np.flatnonzero(earliest[begin:end] < docs[begin:end])
        if len(at):
            out.append((r["batch"], r["block"], at.astype(np.int32).tobytes(), earliest[begin:end][at].tobytes()))
    return pa.table([pa.array(c, t) for c, t in zip(
        zip(*out) if out else [()] * 4, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
        names=["batch", "block", "places", "sources"])


def factors(starts: np.ndarray, sources: np.ndarray) -> list[dict]:
    """Greedy parse of one document: from its copied runs, in order, to the longest factors with one source."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(sources) != 0)]))
    last = np.concatenate([new[1:] - 1, [len(starts) - 1]])
    return [{"start": s, "length": e - s + WINDOW, "source": d}
            for s, e, d in zip(starts[new].tolist(), starts[last].tolist(), sources[new].tolist())]


FACTOR = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("source", pa.int64())])


def _parse(texts: pa.Table, answers: pa.Table, blocks: int) -> pa.Table:
    """Factors and what is left of every document of the batch."""
    names = ["doc_id", "n_words", "factors", "kept"]
    types = (pa.int64(), pa.int64(), pa.list_(FACTOR), pa.binary())
    if not texts.num_rows:
        return pa.table([pa.array([], t) for t in types], names=names)
    batch = Batch(texts, blocks)
    source = batch.owners()
    for r in answers.to_pylist():
        places = batch.asked(r["block"])[np.frombuffer(r["places"], np.int32)]
        source[places] = np.frombuffer(r["sources"], np.int64)
    found = source[batch.same]
    copied = np.flatnonzero(found < batch.ids[batch.runs.owner])
    edges = np.searchsorted(batch.runs.owner[copied], np.arange(len(batch.ids) + 1))
    out = []
    for i, text in enumerate(batch.texts):
        words = text.split()
        own = copied[edges[i]:edges[i + 1]]
        parsed = factors(batch.runs.start[own], found[own])
        kept, end = [], 0
        for f in parsed:
            kept += words[end:f["start"]]
            end = f["start"] + f["length"]
        out.append((int(batch.ids[i]), len(words), parsed, b" ".join(kept + words[end:])))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def remove_copied(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, ``factors`` (start, length, source) and ``kept``, the words left, of every document.

    Factors may overlap where a passage passes from one source to another.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    named = rows.filter("doc_id is not null")
    blocks = (named.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BATCH_BYTES + 1
    texts = named.withColumn("batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    asked = texts.groupBy("batch").applyInArrow(
        lambda t: _ask(t, blocks), "batch long, block long, hashes binary, docs binary, counts binary")
    answers = asked.groupBy("block").applyInArrow(_answer, "batch long, block long, places binary, sources binary")
    factor = "array<struct<start:long,length:long,source:long>>"
    parsed = texts.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        lambda t, a: _parse(t, a, blocks), f"doc_id long, n_words long, factors {factor}, kept binary")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [t.as_py().split() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(w) for w in words], pa.int64()),
                 pa.array([[] for _ in words], pa.list_(FACTOR)), pa.array([b" ".join(w) for w in words], pa.binary())],
                ["doc_id", "n_words", "factors", "kept"])

    nameless = rows.filter("doc_id is null").mapInArrow(whole, parsed.schema)
    return parsed.union(nameless).withColumn("kept", F.col("kept").cast("string"))
