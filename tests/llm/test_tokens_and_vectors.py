"""Token counts, token alignment and whitening against the tokenizers' own output and plain recomputation."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsbeat.llm import queries, token_alignment, token_counts, whitening
from newsbeat.llm.byte_pairs import AGREED, WORDS, BytePairs
from tests.llm import corpus

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_PAIRS, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Texts made up to contain what tokenizers treat in special ways.
ODD = ["<|endoftext|>", "a <|endoftext|><|endoftext|> b", "<s> x </s>", "▁ low line ▁", "  two  spaces \n\n\t tabs ", "a;\r\nb {\r\n", "tail\n", "c \xa0d\x1ce\x85 f", "don't we'll",
       "日本語 テキスト 안녕", "é è 🙂👍🏽 ﬁ", "\x00 \x1c \x85  ", "՘⃁ \U0001fae9", "x" * 5000, "ab1" * 3000, "١٢٣ ½ Ⅷ", "", None, " "]


@pytest.fixture(scope="module")
def data():
    rows = corpus.rows(seed=5)
    return rows + [(9000 + i, text, "en", "odd", 0) for i, text in enumerate(ODD)]


@pytest.fixture(scope="module")
def docs(spark, data):
    return corpus.with_clashes(corpus.frame(spark, data)).cache()


@pytest.fixture(scope="module")
def folder(spark, data, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    corpus.frame(spark, data).write.parquet(f"{path}/documents.parquet")
    return path


def test_words_are_split_as_by_the_library():
    import regex
    splitter, words = Tokenizer.from_file(BYTE_PAIRS).pre_tokenizer, regex.compile(WORDS)
    for c in filter(AGREED.fullmatch, map(chr, [*range(0xD800), *range(0xE000, 0x20000)])):
        text = f"a{c}a 1{c}1.{c}. {c} "
        assert [text[i:k] for _, (i, k) in splitter.pre_tokenize_str(text)] == words.findall(text), hex(ord(c))


def test_counts_equal_the_library(spark, data, folder, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    library = Tokenizer.from_file(BYTE_PAIRS)
    want = Counter()
    for d in data:
        n = len(library.encode(d[1] or "", add_special_tokens=False).ids)
        want[d[0], len((d[1] or "").encode()), n, n > 1024] += 1
    assert Counter(map(tuple, queries.token_counts(spark, folder).collect())) == want


def test_no_documents_have_no_tokens(spark):
    none = spark.createDataFrame([], corpus.SCHEMA)
    assert none.select(token_counts.token_count(F.col("text"), BytePairs.read(BYTE_PAIRS))).count() == 0
    assert token_alignment.align_documents(none, token_alignment.Tokenizers(BYTE_PAIRS, PIECES)).count() == 0


def plain_alignment(data):
    """Every document's tokens as byte ranges, and the links of ranges that overlap."""
    first, second = Tokenizer.from_file(BYTE_PAIRS), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    byte_of = {c: bytes([b]) for b, c in enumerate(map(token_counts.BYTE_CHARACTERS.get, range(256)))}

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    out = []
    for d in data:
        a = first.encode(" " + (d[1] or ""), add_special_tokens=False).ids
        b = second.encode(d[1] or "")
        tokens = [[b"".join(map(byte_of.get, first.id_to_token(i))) for i in a], [piece(i) for i in b]]
        if not d[1] or any(b"".join(t) != (" " + d[1]).encode() for t in tokens):
            out.append((d[0], [], [], "", []))
            continue
        ends = [list(accumulate(map(len, t))) for t in tokens]
        cuts = set(ends[0]) & set(ends[1])
        parts, now = [], ([], [])
        merged = sorted([(e, 0, i) for e, i in zip(ends[0], a)] + [(e, 1, i) for e, i in zip(ends[1], b)])
        for at, (end, side, i) in enumerate(merged):
            now[side].append(i)
            if end in cuts and (at + 1 == len(merged) or merged[at + 1][0] > end):
                parts.append("|".join(",".join(map(str, ids)) for ids in now))
                now = ([], [])
        pairs, k = [], 0
        for i, end in enumerate(ends[0]):
            start = ends[0][i - 1] if i else 0
            while k and ends[1][k - 1] > start:
                k -= 1
            while k < len(b) and (ends[1][k - 1] if k else 0) < end:
                if ends[1][k] > start:
                    pairs.append((a[i], b[k]))
                k += 1
        out.append((d[0], a, b, ";".join(parts), pairs))
    return out


@pytest.mark.parametrize("chunk", [150_000, 40])
def test_alignment_equals_overlaps_of_byte_ranges(spark, data, folder, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_STRETCHES", chunk)
    plain = plain_alignment(data)
    count = Counter(pair for *_, pairs in plain for pair in pairs)
    highest = defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    want = Counter()
    for doc, a, b, text, pairs in plain:
        want[doc, len(a), len(b), len(text.split(";")) if text else 0, len(pairs), sum(count[p] == highest[p[1]] for p in pairs),
             sum(count[p] for p in pairs), hashlib.sha256(text.encode()).hexdigest() if text else ""] += 1
    assert Counter(map(tuple, queries.token_alignments(spark, folder).collect())) == want


def test_alignment_keeps_its_groups(docs, data):
    got = token_alignment.align_documents(docs, token_alignment.Tokenizers(BYTE_PAIRS, PIECES)).select("doc_id", "alignment").collect()
    assert Counter(map(tuple, got)) == Counter((doc, text) for doc, _, _, text, _ in plain_alignment(data))


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)


def test_whitening_equals_a_plain_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "HOT", 20)
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(80, 20)) @ rng.normal(size=(20, 20))).astype(np.float32).tolist()
    data += [data[0]] * 60 + data[1:5]
    rows = [(i, v, 0) for i, v in enumerate(data)]
    bad = [None, [None] + data[0][1:], [float("nan")] + data[0][1:], [float("inf")] + data[0][1:], []]
    vectors(spark, rows + [(1000 + i, v, 0) for i, v in enumerate(bad)] + rows[:2]).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).collect()

    x = [tuple(int(np.floor(64 * float(c))) + 1_000_000 for c in v) for v in data]
    fit = np.array(sorted(set(x)))
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert Counter(r.vec_id for r in got) == Counter({i: 32 if i < 2 else 16 for i in range(len(data))})
    for r in got:
        value, axis = values[-r.component], axes[:, -r.component]
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert abs(r.whitened) == pytest.approx(abs((np.array(x[r.vec_id]) - np.array(sums) / n) @ axis) / value ** 0.5, abs=1e-6)
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_whitening_of_odd_rows(spark):
    rows = [(1, [1, 2], "mine"), (2, [3, 2], "mine"), (3, [1, 2], "mine"), (4, [1, 2, 3], "mine"), (5, None, "mine")]
    frame = spark.createDataFrame(rows, "id long, x array<long>, hash_a string").withColumns({c: F.lit("mine") for c in ("n", "weight", "copies", "row")})
    once, twice = (sorted((r.id, r.n, round(abs(r.whitened[0]), 6), len(r.whitened), r.hash_a, r.copies)
                          for r in whitening.whiten(frame, weigh_copies=w).collect()) for w in (False, True))
    assert once == [(i, 2, 1.0, 1, "mine", "mine") for i in (1, 2, 3)]
    assert twice == [(i, 3, size, 1, "mine", "mine") for i, size in ((1, 0.707107), (2, 1.414214), (3, 0.707107))]
    for none in (frame.filter("id = 1"), frame.filter("id = 5"), frame.limit(0)):
        assert whitening.whiten(none).count() == 0
        assert set(whitening.whiten(none).columns) == set(whitening.whiten(frame).columns)


def test_large_numbers_deviate_exactly(spark):
    rows = [(i, [2 ** 50 * i, -i, 7]) for i in range(4)]
    got = whitening.whiten(spark.createDataFrame(rows, "id long, x array<long>")).collect()
    sums = [sum(v[k] for _, v in rows) for k in range(3)]
    assert {r.id: int(r.deviation) for r in got} == {i: sum((4 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in rows}
