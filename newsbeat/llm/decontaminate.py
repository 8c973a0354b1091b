"""Find benchmark items quoted in documents, by a prefix-filtered set join.

A window is ten consecutive words of an item; a shorter item is one window.  A
document quotes a window only if it holds all of its words, so it is enough to
look for one of them, and the rarest in the corpus is looked for first.  Where
that word stands in the window fixes where the quotation would have to begin and
end.  If that lies inside the document, all words are compared.

Words are runs of letters and digits; ASCII capitals are lowered.  Null and
empty texts have no words and quote nothing, and items without words are never
found.  Repeated documents are reported one by one; repeated items count once
by their id.

The benchmark is the bounded side: it is taken in blocks of at most about
``BLOCK_WORDS`` words, and every block is compared with all documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BLOCK_WORDS = 1_000_000
LETTERS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()

# Word -> windows it is the rarest word of: its place there, the window, and the items that hold it.
Index = dict[bytes, list[tuple[int, list[bytes], list[str]]]]


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def _count_words(docs: DataFrame, wanted: frozenset[bytes]) -> Counter:
    """How often each wanted word occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(shared.value.__contains__, words(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return Counter({bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()})


def _index(items: list[tuple[str, list[bytes]]], frequency: Counter) -> Index:
    holders = defaultdict(set)
    for item, ws in items:
        for i in range(max(1, len(ws) - WINDOW + 1)):
            holders[tuple(ws[i:i + WINDOW])].add(item)
    index: Index = defaultdict(list)
    for window, ids in holders.items():
        rarest = min(range(len(window)), key=lambda i: (frequency[window[i]], window[i]))
        index[window[rarest]].append((rarest, list(window), sorted(ids)))
    return dict(index)


def quotes(ws: list[bytes], index: Index) -> tuple[set[int], set[str]]:
    """Positions of the words inside quoted windows, and the items quoted."""
    hits: set[int] = set()
    found: set[str] = set()
    for at in [i for i, w in enumerate(ws) if w in index]:
        for place, window, ids in index[ws[at]]:
            start, end = at - place, at - place + len(window)
            if start >= 0 and end <= len(ws) and ws[start:end] == window:
                hits.update(range(start, end))
                found.update(ids)
    return hits, found


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Index]:
    """Indexes of the benchmark, one block after the other."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")) \
        .filter("item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // (4 * BLOCK_WORDS) + 1
    for block in range(n):
        texts = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block).collect()
        held = [(r.item, ws) for r in texts if (ws := words(bytes(r.text)))]
        yield _index(held, _count_words(docs, frozenset(w for _, ws in held for w in ws)))


def find_quotes(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, ``hits`` (positions of quoted words) and ``item_ids`` of every document."""
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("binary"))
    schema = "doc_id long, text_hash long, n_words long, hits array<int>, item_ids array<string>"

    def search(index: Index) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, hits, items = [], [], []
                for text in batch.column(2):
                    ws = words(text.as_py())
                    at, found = quotes(ws, shared.value)
                    sizes.append(len(ws))
                    hits.append(sorted(at))
                    items.append(sorted(found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                     pa.array(items, pa.list_(pa.string()))], ["doc_id", "text_hash", "n_words", "hits", "item_ids"])

        return rows.mapInArrow(scan, schema)

    found = [search(index) for index in _blocks(docs, benchmark)]
    if len(found) == 1:
        return found[0].drop("text_hash")
    # Rows that share id and text have equal findings, so they are merged over the blocks and dealt out again.
    merged = reduce(DataFrame.union, found).groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        (F.count("*") / len(found)).cast("int").alias("rows"))
    return merged.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).drop("row", "rows", "text_hash")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that quote no benchmark window, with their columns as they came."""
    text = docs.columns.index("text")
    for index in _blocks(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = pc.cast(batch.column(text), pa.binary())
                yield batch.filter(pa.array([not quotes(words(t.as_py()), shared.value)[0] for t in texts], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
