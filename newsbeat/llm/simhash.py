"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: a bit is 1 if it is set in over half of the hashes
of the document's word shingles.  Documents whose fingerprints differ in at
most ``radius`` bits are linked, and linked documents form groups.

Distinct fingerprints are compared within cells.  Cut into radius + 2 bands,
two fingerprints within the radius agree on at least two whole bands, so every
pair of bands with its values names a cell, and each link meets in one.  Inside
a cell, fingerprints lie as vertical bit planes: one 64-bit word holds one bit
of 64 of them.  Shifting the planes compares every row with the one ``shift``
rows further; carry-save counters add up 64 distances at a time, and words in
which all distances exceed the radius are abandoned.  A crowded cell is cut
into parts that meet pair by pair in cells of their own.

A null or empty text has fingerprint 0, which is linked like any other.  Rows
with a null id belong to the group of their fingerprint but link no others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.llm.components import components
from newsbeat.session import cut_lineage

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
PART_ROWS = 4096
CHUNK_WORDS = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as an unsigned number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, CHUNK_WORDS):
        part = words[at:min(at + CHUNK_WORDS, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every document."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row j holds bit j of every value, 64 values to a word, with a spare word at the end."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    words = len(values) // 64 + 2
    planes = np.zeros((64, words * 8), np.uint8)
    packed = np.packbits(bits, axis=1, bitorder="little")
    planes[:, :packed.shape[1]] = packed
    return planes.view(np.uint64)


def near_rows(planes: np.ndarray, shift: int, lanes: np.ndarray, radius: int) -> np.ndarray:
    """The rows among ``lanes`` that differ from the row ``shift`` further in at most ``radius`` bits."""
    live = np.unique(lanes >> 6)
    skip, bits = divmod(shift, 64)
    # Counters start so high that the first distance beyond the radius carries out of the top one.
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    counters = [np.full(len(live), full if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    wanted = np.zeros(planes.shape[1] * 64, np.uint8)
    wanted[lanes] = 1
    beyond = ~np.packbits(wanted, bitorder="little").view(np.uint64)[live]
    for first in range(0, 64, 8):
        own = planes[first:first + 8, live]
        other = planes[first:first + 8, live + skip]
        if bits:
            other = (other >> np.uint64(bits)) | (planes[first:first + 8, live + skip + 1] << np.uint64(64 - bits))
        for carry in own ^ other:
            for d in range(digits):
                counters[d], carry = counters[d] ^ carry, counters[d] & carry
            beyond |= carry
        keep = beyond != full
        if not keep.all():
            live, beyond, counters = live[keep], beyond[keep], [c[keep] for c in counters]
            if not len(live):
                return live
    word, bit = np.nonzero(np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return live[word] * 64 + bit


def forest(cells: np.ndarray, values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that join each cell's near fingerprints into groups, without listing all pairs.

    Rows are sorted by cell.  A pair is passed on only while its rows are not joined already.
    """
    planes, root = bit_planes(values), np.arange(len(values))
    lanes = np.arange(len(values) - 1)
    shift = 1
    while len(lanes := lanes[cells[lanes] == cells[lanes + shift]]):
        a = near_rows(planes, shift, lanes, radius)
        b = a + shift
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        if len(a):
            yield a, b
            while (root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, root[a], low)
                np.minimum.at(root, root[b], low)
                while (root != root[root]).any():
                    root = root[root]
        shift += 1
        lanes = lanes[lanes + shift < len(values)]


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cell numbers, fingerprints and ids of sorted rows, never cutting a cell."""
    left = None
    for batch in batches:
        key, a, b, value, doc = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        rows = np.stack([key, a, b, value, doc])
        if left is not None:
            rows = np.concatenate([left, rows], axis=1)
        new = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(0)) + 1
        cut = new[-1] if len(new) else 0
        left = rows[:, cut:]
        if cut:
            yield np.searchsorted(new, np.arange(cut), "right"), rows[3, :cut].view(np.uint64), rows[4, :cut]
    if left is not None and left.shape[1]:
        yield np.zeros(left.shape[1], np.int64), np.ascontiguousarray(left[3]).view(np.uint64), left[4]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) between the ids of distinct fingerprints: enough to join all near ones.

    ``prints`` has one row per fingerprint, with the id that stands for it.
    """
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    bands = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(bands, 2))]
    keys = F.array(*[F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(m)), F.lit(i)) for i, m in enumerate(signed)])
    rows = prints.select("fingerprint", "doc_id", F.explode(keys).alias("cell"))
    crowded = rows.groupBy("cell").count().filter(F.col("count") > PART_ROWS) \
        .select("cell", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.hash("fingerprint"), parts)
    others = F.when(parts == 1, F.array(F.lit(0))) \
        .otherwise(F.array_remove(F.sequence(F.lit(0), parts - 1), part))
    cells = rows.join(crowded, "cell", "left").withColumn("part", part).withColumn("other", F.explode(others)) \
        .select("cell", F.least("part", "other").cast("long").alias("low"),
                F.greatest("part", "other").cast("long").alias("high"), "fingerprint", "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, value, doc in _whole_cells(batches):
            size = np.bincount(cell)[cell]
            cell, value, doc = cell[size > 1], value[size > 1], doc[size > 1]
            if len(cell):
                for a, b in forest(cell, np.ascontiguousarray(value), radius):
                    yield pa.RecordBatch.from_arrays([pa.array(doc[a]), pa.array(doc[b])], ["a", "b"])

    return cells.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high") \
        .mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest id of the group, of every document."""
    rows = cut_lineage(fingerprints(docs, shingle_words))
    prints = cut_lineage(rows.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    groups = components(near_links(prints, radius))
    named = prints.join(groups, prints["doc_id"] == groups["node"], "left") \
        .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return rows.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group, with its columns as they came: the one with the smallest id.

    Of rows that repeat an id, one stays.  Rows without an id cannot be named in a group and all stay.
    """
    groups = near_duplicates(docs, shingle_words, radius)
    gone = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"))
    nameless = F.when(F.col("id").isNull(), F.monotonically_increasing_id())
    first = F.row_number().over(Window.partitionBy("id", "nameless").orderBy(F.lit(0)))
    return rows.join(gone, rows["id"] == gone["gone"], "left_anti") \
        .withColumn("nameless", nameless).withColumn("nth", first).filter("nth = 1").select("doc.*")
