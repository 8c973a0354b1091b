"""Toxicity scores from the nearest labelled examples.

A document is compared with labelled examples by the cosine of their weighted
TF-IDF vectors.  The vectors hold every term of the examples; terms are words and
their first letters, so inflected forms still meet.  The more clearly a term's
share differs between toxic and other examples, the more it weighs, so that a few
insults count beside a long text's topic; no term's weight is zero.  The nearest
examples vote, weighted by their similarity, and a logistic curve fitted to the
examples' own votes turns the vote into a probability.  The neighbours are
returned as evidence.

The neighbours are exact: every document is compared with every example.  The
terms most examples share are multiplied as a dense matrix, the others are looked
up in an inverted index.

Examples are a bounded sample: ``MAX_EXAMPLES`` of each label.  Document
frequencies cover all documents.  Terms that no example has are left out; they
would scale all similarities of a document alike, and change neither its
neighbours nor its score.  A text that shares no term with an example, an empty or
a null one, has no neighbours and gets the score of examples without neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from newsbeat.llm.decontaminate import words
from newsbeat.session import cut_lineage

MAX_EXAMPLES = 4000
NEIGHBOURS = 15
COMMON = 512         # terms held as a dense matrix
TEXTS = 64           # texts compared at once
STEM = 5
SLICE = 8192         # terms whose document frequencies are added up together
MAX_WORDS = 500_000  # words whose places a task remembers


def terms(text: bytes | None) -> Counter:
    """Words and word beginnings of a text with their counts."""
    count = Counter(words(text))
    for word, n in list(count.items()):
        if len(word) > STEM:
            count[word[:STEM] + b"-"] += n
    return count


def sample(labels: DataFrame, per_label: int = MAX_EXAMPLES) -> DataFrame:
    """Up to ``per_label`` rows of each label, chosen by a hash of the id, and how many rows each stands for."""
    parts = []
    for value in (0, 1):
        rows = labels.filter((F.col("label") == value) & F.col("doc_id").isNotNull()).select("doc_id", "label").distinct()
        total = rows.count()
        parts.append(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
                     .withColumn("stands_for", F.lit(max(1.0, total / per_label))))
    return cut_lineage(parts[0].union(parts[1]))


def label_counts(texts: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """All terms of the examples, and how clearly the share of each differs between labels, in standard errors."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                held[label].update(terms(text.as_py()).keys())
        names = list(held[0].keys() | held[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.binary()), *[pa.array([h[n] for n in names], pa.int64()) for h in held]],
            ["term", "other", "toxic"])

    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    n0, n1 = float(sizes.get(0, 0) or 1), float(sizes.get(1, 0) or 1)
    counts = texts.select(F.col("text").cast("binary"), "label").mapInArrow(count, "term binary, other long, toxic long")
    table = counts.groupBy("term").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow().sort_by("term")
    other, toxic = (table.column(c).to_numpy() for c in ("other", "toxic"))
    both = (other + toxic) / (n0 + n1)
    return table.column("term").to_pylist(), \
        np.abs(toxic / n1 - other / n0) / np.sqrt(both * (1 - both) * (1 / n0 + 1 / n1) + 1e-12)


class Places(dict):
    """Places in the vocabulary of each word and of its beginning, counted from one and packed into one number."""

    def __init__(self, vocabulary: list[bytes]):
        super().__init__()
        self.place = {t: i for i, t in enumerate(vocabulary, 1)}

    def __missing__(self, word: bytes) -> int:
        stem = self.place.get(word[:STEM] + b"-", 0) if len(word) > STEM else 0
        self[word] = packed = self.place.get(word, 0) << 32 | stem
        return packed

    def count(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the terms of each text, in order, and their counts."""
        if len(self) > MAX_WORDS:
            self.clear()
        for text in texts:
            found = np.fromiter(map(self.__getitem__, words(text.as_py())), np.int64)
            held, n = np.unique(np.concatenate([found >> 32, found & 0xFFFFFFFF]), return_counts=True)
            yield held[held > 0] - 1, n[held > 0]


def document_frequencies(docs: DataFrame, vocabulary, size: int) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and how many documents there are.

    Every task adds up its own documents first and passes on slices of the
    vocabulary, so rows grow with the tasks, not with documents or terms.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, total = Places(vocabulary.value), np.zeros(size + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                held = [h for h, _ in places.count(batch.column(0).slice(at, TEXTS))]
                np.add.at(total, np.concatenate(held), 1)
                total[size] += len(held)
        starts = range(0, size + 1, SLICE)
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array(
            [total[s:s + SLICE].tobytes() for s in starts], pa.binary())], ["start", "n"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(n.as_py(), np.int64) for n in table.column("n"))
        return pa.table({"start": table.column("start")[:1], "n": pa.array([total.tobytes()], pa.binary())})

    slices = docs.select(F.col("text").cast("binary")).mapInArrow(tally, "start long, n binary") \
        .groupBy("start").applyInArrow(add, "start long, n binary").collect()
    total = np.zeros(size + 1, np.int64)
    for r in slices:
        total[r.start:r.start + SLICE] = np.frombuffer(r.n, np.int64)
    return total[:size], int(total[size])


def weigh(idf: np.ndarray, held, counts) -> tuple[np.ndarray, np.ndarray]:
    """Terms and weights of a TF-IDF vector of length one."""
    held = np.asarray(held, np.int64)
    weights = (1 + np.log(np.asarray(counts, float))) * idf[held]
    return held, weights / max(np.sqrt((weights ** 2).sum()), 1e-12)


@dataclass
class Neighbours:
    """Labelled vectors: a matrix of their common terms and an inverted index of the others."""

    idf: np.ndarray                         # weight of each term beside its count
    ids: np.ndarray
    labels: np.ndarray
    share: np.ndarray                       # documents each example stands for
    column: np.ndarray                      # row of a common term in the matrix, -1 for others
    matrix: np.ndarray
    starts: np.ndarray                      # where the entries of each other term begin
    places: np.ndarray
    weights: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)
    silent: float = 0.0                     # score without neighbours

    @classmethod
    def fit(cls, idf: np.ndarray, rows: list) -> Neighbours:
        """Index example rows (doc_id, term, n, label, stands_for) and fit the curve to their own votes."""
        vectors = [weigh(idf, row.term, row.n) for row in rows]
        term = np.concatenate([np.zeros(0, np.int64), *(held for held, _ in vectors)])
        weights = np.concatenate([np.zeros(0), *(w for _, w in vectors)])
        places = np.repeat(np.arange(len(rows), dtype=np.int32), [len(held) for held, _ in vectors])
        column = np.full(len(idf), -1)
        common = np.argsort(-np.bincount(term, minlength=len(idf)), kind="stable")[:COMMON]
        column[common] = np.arange(len(common))
        dense = column[term] >= 0
        matrix = np.zeros((len(common), len(rows)))
        matrix[column[term[dense]], places[dense]] = weights[dense]
        term, places, weights = term[~dense], places[~dense], weights[~dense]
        order = np.argsort(term, kind="stable")
        made = cls(idf, np.array([r.doc_id for r in rows], np.int64), np.array([r.label for r in rows], float),
                   np.array([r.stands_for for r in rows], float), column, matrix,
                   np.searchsorted(term[order], np.arange(len(idf) + 1)), places[order], weights[order])
        votes = np.array([made.vote(similar)[0] for similar in made.similarities(vectors, leave_out=True)])
        quiet = np.isnan(votes)
        made.silent = float((made.labels[quiet] @ made.share[quiet] + 0.01) / (made.share[quiet].sum() + 1))
        made.curve = _logistic(votes[~quiet], made.labels[~quiet], made.share[~quiet])
        return made

    def similarities(self, vectors: list[tuple[np.ndarray, np.ndarray]], leave_out: bool = False) -> Iterator[np.ndarray]:
        """Cosine of each vector with every example; without itself if the vectors are the examples."""
        for first in range(0, len(vectors), TEXTS):
            some = vectors[first:first + TEXTS]
            common = np.zeros((len(some), len(self.matrix)))
            for i, (held, weights) in enumerate(some):
                dense = self.column[held] >= 0
                common[i, self.column[held[dense]]] = weights[dense]
            for i, ((held, weights), similar) in enumerate(zip(some, common @ self.matrix), first):
                start = self.starts[held]
                sizes = self.starts[held + 1] - start
                entries = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                similar += np.bincount(self.places[entries], np.repeat(weights, sizes) * self.weights[entries], len(similar))
                if leave_out:
                    similar[i] = 0
                yield similar

    def nearest(self, vector: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the nearest examples, nearest first; ties by place."""
        return self._first(next(self.similarities([vector])))

    def _first(self, similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        least = np.partition(similar, -NEIGHBOURS)[-NEIGHBOURS] - 1e-11 if len(similar) > NEIGHBOURS else 0
        places = np.flatnonzero((similar >= least) & (similar > 0))
        places = places[np.lexsort((places, -similar[places].round(12)))[:NEIGHBOURS]]
        return places, similar[places]

    def vote(self, similar: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Weighted share of toxic neighbours (not a number without any), and the neighbours."""
        places, similar = self._first(similar)
        weight = similar * self.share[places]
        return (float(weight @ self.labels[places] / weight.sum()) if len(places) else np.nan), places, similar

    def score(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list[int], list[float]]]:
        """Probability, ids of the neighbours and their similarities for the term counts of each text."""
        slope, level = self.curve
        for similar in self.similarities([weigh(self.idf, *c) for c in counts]):
            vote, places, near = self.vote(similar)
            yield (float(1 / (1 + np.exp(-slope * vote - level))) if len(places) else self.silent,
                   self.ids[places].tolist(), near.round(4).tolist())


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and level of a weighted logistic curve, by Newton steps with a slight pull to zero."""
    a = np.stack([x, np.ones(len(x))], axis=1)
    beta = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-(a @ beta)))
        slope = a.T @ (weight * (y - p)) - 0.1 * beta
        beta = beta + np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, ``score``, ``neighbours`` and ``similarities`` of every document.

    ``labels`` (doc_id, label 0 or 1) is all that is learned from.
    """
    examples = sample(labels)
    texts = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id"))
    terms_held, contrast = label_counts(texts)
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(terms_held)
    frequency, total = document_frequencies(docs, vocabulary, len(terms_held))
    idf = 1 + np.log((1 + total) / (1 + frequency))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(vocabulary.value)
        for batch in batches:
            held, n = zip(*places.count(batch.column(3))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(held, pa.list_(pa.int32())),
                                              pa.array(n, pa.list_(pa.int32()))], ["doc_id", "label", "stands_for", "term", "n"])

    table = texts.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "stands_for", F.col("text").cast("binary")) \
        .mapInArrow(count, "doc_id long, label int, stands_for double, term array<int>, n array<int>").toArrow().sort_by("doc_id")
    rows = [Row(doc_id=d.as_py(), label=y.as_py(), stands_for=s.as_py(), term=t.values.to_numpy(), n=n.values.to_numpy())
            for d, y, s, t, n in zip(*table.columns)]
    model = context.broadcast(Neighbours.fit(idf * (1 + contrast), rows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(vocabulary.value)
        for batch in batches:
            found = chain.from_iterable(model.value.score(list(places.count(batch.column(1).slice(at, TEXTS))))
                                        for at in range(0, batch.num_rows, TEXTS))
            scores, ids, similar = zip(*found) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(ids, pa.list_(pa.int64())),
                 pa.array(similar, pa.list_(pa.float64()))], ["doc_id", "score", "neighbours", "similarities"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")) \
        .mapInArrow(scan, "doc_id long, score double, neighbours array<long>, similarities array<double>")
