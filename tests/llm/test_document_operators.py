"""Host rules, shards, source mixtures and near-duplicate groups against plain recomputation."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from newsbeat.llm import host_rules, mixture, shards, simhash
from newsbeat.llm.components import components
from tests.llm import corpus


def words(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def data():
    return corpus.rows()


@pytest.fixture(scope="module")
def docs(spark, data):
    return corpus.frame(spark, data).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], corpus.SCHEMA)


def measures(text):
    text, ws = text or "", words(text)
    windows = [tuple(ws[i:i + 8]) for i in range(len(ws) - 7)]
    count = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if count[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(ws), sum(len(w.decode()) for w in ws), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_count(docs, data):
    got = Counter((r.doc_id, *[r[m] for m in host_rules.MEASURES], r.base_failed)
                  for r in host_rules.judge(docs).collect())
    want = Counter((d[0], *(m := measures(d[1])), m[0] < 20 or 100 * m[4] > 30 * m[0]) for d in data)
    assert got == want


def test_host_rate_is_shrunk_and_decides(spark):
    good, bad = corpus.sentence(__import__("random").Random(1), 60), "too short"
    spotted = " ".join(f"{w}#" for w in good.split())
    rows = [(i, good, "en", "fine", 0) for i in range(400)] + [(1000 + i, bad, "en", "awful", 0) for i in range(200)]
    rows += [(2000, good, "en", "awful", 0), (2001, spotted, "en", "fine", 0), (2002, bad, "en", "tiny", 0),
             (2003, good, "en", "tiny", 0)]
    got = {r.doc_id: r for r in host_rules.judge(corpus.frame(spark, rows)).collect()}
    assert not got[2000].kept, "a failing host takes its good documents with it"
    assert got[2001].kept and got[0].kept, "a trusted host keeps documents that fail only a lesser rule"
    assert got[2003].host_rate < 0.5 + 1e-9 and got[2003].kept and not got[2002].kept


def test_filters_return_input_columns(docs, nothing):
    wide = corpus.with_clashes(docs)
    for keep in (host_rules.keep_passing, simhash.drop_near_duplicates, mixture.mixed_documents):
        assert keep(wide).columns == wide.columns
        assert keep(wide).count() > 0
        assert keep(nothing).count() == 0


def test_jump_shards_move_rows_only_into_the_new_shard(spark):
    ids = spark.range(20_000).select("id")
    for n in (1, 2, 7, 8, 30):
        both = ids.select(shards.jump_shard(ids.id, n).alias("a"), shards.jump_shard(ids.id, n + 1).alias("b")).collect()
        assert {r.a for r in both} == set(range(n))
        assert all(r.b in (r.a, n) for r in both)
        moved = sum(r.b == n for r in both)
        assert abs(moved - 20_000 / (n + 1)) < 5 * (20_000 / (n + 1)) ** 0.5 + 1


def test_slots_have_no_gaps(spark, docs, nothing, tmp_path):
    rows = shards.number_slots(shards.add_shards(corpus.with_clashes(docs), 3)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(rows) == docs.count()
    assert shards.number_slots(shards.add_shards(nothing, 3)).count() == 0
    shards.write_shards(docs, str(tmp_path / "out"), 3, files_per_shard=2)
    assert spark.read.parquet(str(tmp_path / "out")).count() == docs.count()


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(free):
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                free.discard(s)
    return target


def test_mixture_meets_its_targets(docs, data, nothing):
    got = mixture.mix(docs).collect()
    sizes = defaultdict(int)
    for d in data:
        sizes[d[3]] += len(words(d[1]))
    target = plain_targets(sizes)
    taken, largest = defaultdict(int), max(r["size"] for r in got)
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((d[0], len(words(d[1]))) for d in data)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-6 * (1 + r.target)
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[r.source] += r.taken
    for s, t in taken.items():
        assert abs(t - target[s]) <= largest
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixture.mix(docs.repartition(7)).collect()))
    assert mixture.mix(nothing).count() == 0
    assert mixture.mixed_documents(docs).count() == sum(r.copies for r in got)


def plain_fingerprint(text):
    ws = words((text or "").encode().lower().decode())
    shingles = [b" ".join(ws[i:i + 3]) for i in range(max(1, len(ws) - 2))] if ws else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_simhash_groups_equal_all_pairs(docs, data, nothing):
    got = simhash.near_duplicates(docs).collect()
    prints = {t: plain_fingerprint(t) for t in {d[1] for d in data}}
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in got) == Counter((d[0], prints[d[1]]) for d in data)
    first = {}
    for d in data:
        if d[0] is not None:
            first[prints[d[1]]] = min(d[0], first.get(prints[d[1]], d[0]))
    value = {i: p for p, i in first.items()}
    group = plain_components(sorted(value), lambda a, b: (value[a] ^ value[b]).bit_count() <= 3)
    for r in got:
        p = r.fingerprint % 2**64
        assert r.component_id == (group[first[p]] if p in first else None)
    assert len({r.component_id for r in got}) < len({r.fingerprint for r in got})
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_bit_planes_find_every_near_pair(radius):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 12, dtype=np.uint64)
    values = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 12, dtype=np.uint64)) for _ in range(16)] + [base]))
    cells = np.sort(rng.integers(0, 3, len(values)))
    planes = simhash.bit_planes(values)
    for shift in (1, 5, 64, 70, len(values) - 1):
        lanes = np.flatnonzero(cells[:-shift] == cells[shift:])
        want = [i for i in lanes if (int(values[i]) ^ int(values[i + shift])).bit_count() <= radius]
        assert simhash.near_rows(planes, shift, lanes, radius).tolist() == want
    group = plain_components(range(len(values)), lambda a, b: cells[a] == cells[b]
                             and (int(values[a]) ^ int(values[b])).bit_count() <= radius)
    pairs = {(int(x), int(y)) for a, b in simhash.forest(cells, values, radius) for x, y in zip(a, b)}
    assert plain_components(range(len(values)), lambda a, b: (a, b) in pairs) == group


def test_crowded_cells_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 8)
    rows = [(i, i ^ (i >> 1)) for i in range(200)]
    links = simhash.near_links(spark.createDataFrame(rows, "doc_id long, fingerprint long"), 1)
    assert {r.component for r in components(links).collect()} == {0}


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(50)] + [(100 + i, 100) for i in range(1, 40)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{100 + i: 100 for i in range(1, 40)}, 201: 200}
