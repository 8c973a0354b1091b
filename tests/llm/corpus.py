"""A small corpus, made up for the tests, with the odd rows a real one has."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b for a in "ba ke li mo nu sé ta vo wi za".split() for b in "ra shi ton vel üx mo".split()]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


def rows(seed: int = 7, n: int = 60) -> list[tuple]:
    """Texts with copies, near copies, shared passages, repeats, nulls and repeated ids."""
    rng = random.Random(seed)
    passage = sentence(rng, 30)
    texts: list[str | None] = [None, "", " \t\n", "one", "two words", sentence(rng, 8), sentence(rng, 13),
                               "same " * 40, "  x\u0085y z", sentence(rng, 20_000)]
    while len(texts) < n:
        kind, base = rng.randrange(5), sentence(rng, rng.randrange(5, 120))
        if kind == 0:
            base = rng.choice([t for t in texts if t])[:2000]
        elif kind == 1:
            parts = rng.choice([t for t in texts if t and len(t) < 9000]).split(" ")
            parts[rng.randrange(len(parts))] = "changed"
            base = " ".join(parts)
        elif kind == 2:
            base = f"{base}\n{passage}\n{sentence(rng, 9)}"
        elif kind == 3:
            base = f"{base}\n{base}\n### | $5 <b>\n{base}"
        texts.append(base)
    out = [(i, t, "en", f"s{rng.randrange(4)}" if i % 9 else None, len(t or "")) for i, t in enumerate(texts)]
    out += [out[12], out[12], (13, "another text under a used id", "en", "s1", None),
            (None, texts[14], None, "s2", None), (None, None, None, None, None)]
    rng.shuffle(out)
    return out


def frame(spark: SparkSession, data: list[tuple]) -> DataFrame:
    return spark.createDataFrame(data, SCHEMA).repartition(3)


#: Names that operators use for columns of their own.
CLASHING = ["doc", "host", "size", "shard", "id", "measures", "cell", "kept", "count", "source_size", "hits", "copies"]


def with_clashes(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("*", *[f"'mine' as {c}" for c in CLASHING])
