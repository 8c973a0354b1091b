"""Copied passages, benchmark quotes, near lines, secrets and scores against plain recomputation."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsbeat.llm import decontaminate, near_lines, quality, secret_links, substrings, toxicity
from tests.llm import corpus


@pytest.fixture(scope="module")
def data():
    return corpus.rows(seed=11)


@pytest.fixture(scope="module")
def docs(spark, data):
    return corpus.with_clashes(corpus.frame(spark, data)).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], corpus.SCHEMA)


def test_copied_passages_equal_a_window_table(docs, data, nothing, monkeypatch):
    monkeypatch.setattr(substrings, "BATCH_BYTES", 40_000)
    first, want = {}, Counter()
    split = [(d[0], (d[1] or "").encode().split()) for d in data]
    for doc, ws in split:
        for i in range(len(ws) - 12 if doc is not None else 0):
            first[tuple(ws[i:i + 13])] = min(doc, first.get(tuple(ws[i:i + 13]), doc))
    for doc, ws in split:
        gone = {k for i in range(len(ws) - 12 if doc is not None else 0)
                if first[tuple(ws[i:i + 13])] < doc for k in range(i, i + 13)}
        want[doc, len(ws), b" ".join(w for i, w in enumerate(ws) if i not in gone).decode()] += 1
    got = substrings.remove_copied(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.kept) for r in got) == want
    assert all(f["source"] < r.doc_id and f["length"] >= 13 for r in got for f in r.factors)
    assert any(r.factors for r in got) and substrings.remove_copied(nothing).count() == 0


@pytest.mark.parametrize("block_words", [1_000_000, 20])
def test_quotes_equal_a_plain_search(spark, docs, data, nothing, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    long = max((d[1] for d in data if d[1] and len(d[1]) < 900), key=len).split()
    items = [(1, " ".join(long[3:25])), (2, "Two, WORDS!"), (3, None), (4, "..."), (1, " ".join(long[3:25])),
             (None, "one"), (10, " ".join(long[10:22]) + " absent")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = Counter()
    for d in data:
        ws, hits, found = words(d[1]), set(), set()
        for item, text in items:
            iw = words(text)
            n = min(10, len(iw))
            for i in range(len(iw) - n + 1 if iw and item is not None else 0):
                for j in range(len(ws) - n + 1):
                    if ws[j:j + n] == iw[i:i + n]:
                        hits.update(range(j, j + n))
                        found.add(str(item))
        want[d[0], len(ws), tuple(sorted(hits)), tuple(sorted(found))] += 1
    got = decontaminate.find_quotes(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, tuple(r.hits), tuple(r.item_ids)) for r in got) == want
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(n for k, n in want.items() if not k[2])
    assert decontaminate.find_quotes(nothing, benchmark).count() == 0
    assert decontaminate.find_quotes(docs, benchmark.limit(0)).count() == len(data)


def test_edits_equal_the_edit_distance(spark):
    rng, rows = random.Random(3), []
    for _ in range(400):
        a = [rng.choice("abé") for _ in range(rng.randrange(1, 12))]
        b = list(a)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randrange(2)] = rng.choice(["", "a", "é"])
        rows.append(("".join(a), "".join(b) or "a"))
    got = spark.createDataFrame(rows, "a string, b string").select(
        F.levenshtein("a", "b").alias("want"), near_lines.edits_between(F.col("a"), F.col("b")).alias("got")).collect()
    assert all(r.got == (r.want if r.want <= near_lines.EDITS else None) for r in got)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            before, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, before + (x != y))
    return row[-1]


def line_classes(rows):
    """The class of every line, by comparing each line with all others."""
    places = [(doc is None, doc, at, line) for doc, text in rows if text is not None for at, line in enumerate(text.split("\n"), 1)]
    lines = sorted({p[3] for p in places})
    parent = {x: x for x in lines}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(lines):
        for b in lines[i + 1:]:
            k = min(len(a) // 10, len(b) // 10, 2)
            if abs(len(a) - len(b)) <= k and top(a) != top(b) and levenshtein(a, b) <= k:
                parent[top(a)] = top(b)
    members = {}
    for nameless, doc, at, line in places:
        members.setdefault(top(line), []).append((nameless, doc or 0, at, doc))
    first = {x: min(m) for x, m in members.items()}
    return Counter((doc, at, first[top(line)][3], first[top(line)][2], len(members[top(line)])) for _, doc, at, line in places)


@pytest.mark.parametrize("crowd", [50, 3])
def test_line_classes_equal_a_comparison_of_all_lines(spark, nothing, monkeypatch, crowd):
    monkeypatch.setattr(near_lines, "CROWD", crowd)
    rng, texts = random.Random(5), ["1\n2\n3\nYes\nNo\nTo", "7\nx\n", "", None, "Share this article\nShare this article.\nshare", " \n\t"]
    for length in (3, 8, 9, 10, 11, 18, 19, 20, 21, 22, 30, 60, 200):
        for _ in range(2):
            base = "".join(rng.choice("abcé 🙂") for _ in range(length))
            for _ in range(14):
                chars = list(base)
                for _ in range(rng.randrange(4)):
                    at = rng.randrange(len(chars))
                    chars[at:at + rng.randrange(2)] = rng.choice(["", "x", "é", "🙂"])
                texts += ["".join(chars)] * rng.choice([1, 1, 1, 3])
    rng.shuffle(texts)
    rows = [(i, t) for i, t in enumerate("\n".join(filter(None, texts[i:i + 4])) for i in range(0, len(texts), 4))]
    rows += [(1000, None), (1001, ""), (None, texts[0] or "x"), (1002, "1\n2\n3"), (1003, "x" * 5000), (1004, "x" * 4999 + "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_lines.number_classes(corpus.with_clashes(docs)).collect()
    assert Counter(map(tuple, got)) == line_classes(rows)
    assert near_lines.number_classes(nothing).count() == 0


def test_secrets_are_linked_only_beside_their_complement(spark, nothing):
    # All keys and hosts here are made up for the test.
    key, secret, host = "AKIA" + "Q7" * 8, "aB3/" * 10, "https://store.example/x"
    texts = [f"é {key} {secret} {host}", f"{secret} {host}", f"{key} {'word ' * 200} {secret}", None, "",
             "Token: 'abc' api-key=12345678 API_KEY = \"12345678\" " + "0f" * 16 + "g"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.base, r.spans) for r in secret_links.find_secrets(rows).select(
        "doc_id", *[secret_links.span_text(F.col(c)).alias(c) for c in ("base", "spans")]).collect()}
    assert got == {
        0: ("access:2:22", "access:2:22,secret:23:63,endpoint:64:87"), 1: ("", ""),
        2: ("access:0:20", "access:0:20"), 3: ("", ""), 4: ("", ""),
        5: ("assign:30:49,hex:51:83", "assign:30:49,hex:51:83")}
    assert secret_links.find_secrets(nothing).count() == 0


def test_secrets_right_behind_an_equals_sign_are_linked():
    # The settings below are made up for the test.
    key, secret, host = b"AKIA" + b"Q7" * 8, b"aB3/" * 10, b"https://store.example/x"
    text = b"AWS_ACCESS_KEY_ID=" + key + b"\nAWS_SECRET_ACCESS_KEY=" + secret + b"\nURL=" + host
    assert secret_links.parts(text) == [(18, 1, 38), (61, 3, 101), (106, 4, 129)]
    assert not [p for p in secret_links.parts(text.replace(secret, secret + b"=")) if p[1] == 3]


def test_secrets_meet_every_part_in_reach(spark):
    # All keys and hosts here are made up for the test.
    key, secret, host = "AKIA" + "Q7" * 8, "aB3/" * 10, "https://store.example/x"
    texts = [f"{'.' * 480}{key}{' ' * gap}{secret}" for gap in (500, 501)]
    texts.append(f"{key} token={'x' * 1100} {host} {key}")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secret_links.find_secrets(rows).select(
        "doc_id", secret_links.span_text(F.col("spans")).alias("spans")).collect()}
    assert got == {0: "access:480:500,secret:1000:1040", 1: "access:480:500",
                   2: "access:0:20,assign:21:1127,endpoint:1128:1151,access:1152:1172"}


def test_scores_separate_held_out_documents(spark, nothing):
    # Invented texts: one in three has words that mark it as toxic, another third is junk.
    rng, rows = random.Random(2), []
    for i in range(600):
        text = corpus.sentence(rng, 60)
        if i % 3 == 0:
            text += " " + " ".join(rng.sample(["grimble", "snorkish", "vexwort", "blightly"], 2))
        if i % 3 == 1:
            text = " ".join(w + "###" for w in text.split())
        rows.append((i, text))
    docs = spark.createDataFrame(rows + [(None, None), (601, ""), (602, None)], "doc_id long, text string")
    for operator, label in ((toxicity, lambda i: int(i % 3 == 0)), (quality, lambda i: int(i % 3 != 1))):
        labels = spark.createDataFrame([(i, label(i)) for i in range(400)] + [(None, 1), (5000, 0), (1, None)],
                                       "doc_id long, label int")
        got = operator.score_documents(docs, labels).collect()
        assert len(got) == 603 and all(0 <= r.score <= 1 for r in got)
        right = sum((r.score >= 0.3) == label(r.doc_id) for r in got if r.doc_id is not None and 400 <= r.doc_id < 600)
        assert right >= 190
        assert operator.score_documents(nothing, labels).count() == 0
        assert operator.score_documents(docs, labels.limit(0)).count() == 603


def test_rare_terms_find_a_labelled_copy(spark):
    # Invented texts: every word occurs in two examples only, too few to mark a label by itself.
    texts = [" ".join(f"w{i}x{k}" for k in range(8)) for i in range(80)]
    docs = spark.createDataFrame([(n * 100 + i, t) for n in range(3) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(n * 100 + i, i % 2) for n in range(2) for i in range(80)], "doc_id long, label int")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    assert all(got[200 + i].neighbours == [i, 100 + i] and got[200 + i].similarities == [1, 1] for i in range(80))
    assert min(got[i].score for i in range(201, 280, 2)) > 0.5 > max(got[i].score for i in range(200, 280, 2))


def test_block_index_finds_the_exact_neighbours():
    rng = random.Random(4)
    import numpy as np
    from pyspark.sql import Row

    rows = []
    for i in range(700):
        held = sorted(rng.sample(range(30), rng.randrange(1, 6)))
        rows.append(Row(doc_id=i, term=held, n=[rng.randrange(1, 4) for _ in held], label=i % 2, stands_for=1.0))
    index = toxicity.Neighbours.fit(np.linspace(1, 5, 30), rows)
    dense = np.zeros((700, 30))
    for i, r in enumerate(rows):
        held, weights = toxicity.weigh(index.idf, r.term, r.n)
        dense[i, held] = weights
    for i in range(0, 700, 50):
        _, similar = index.nearest(toxicity.weigh(index.idf, rows[i].term, rows[i].n))
        assert np.allclose(similar, np.sort(dense @ dense[i])[::-1][:toxicity.NEIGHBOURS])
