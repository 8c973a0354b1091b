"""Find secrets in documents and link the parts of multipart credentials.

Three kinds are certain on their own: values assigned to a name such as
``password`` or ``api_key`` (assign), access key identifiers (access) and long
hexadecimal runs (hex).  A bare 40-character secret key and a service address
say little alone.  They are reported only when their complement stands within
``REACH`` characters in the same document: a secret needs an access identifier;
an endpoint needs an identifier and a secret or assigned value.

Positions count code points, ends are exclusive.  Null and empty texts have no
spans.  Repeated rows are reported one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.session import cut_lineage

REACH = 500

# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "secret", "endpoint")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
# An equals sign may stand before a secret, as in NAME=value; behind one it is padding of a longer value.
SECRET = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])")
ENDPOINT = re.compile(rb"""https?://[^\x00-\x20"'<>]+|[A-Za-z0-9.-]+\.amazonaws\.com""")


def parts(text: bytes | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every certain span and of every possible part of a credential."""
    text = text or b""
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
        # Both weak kinds need an identifier beside them.
        found += [(m.start(), 3, m.end()) for m in SECRET.finditer(text)]
        found += [(m.start(), 4, m.end()) for m in ENDPOINT.finditer(text)]
    found.sort()
    if text.isascii():
        return found
    place = {0: 0}
    at = 0
    for edge in sorted({e for start, _, end in found for e in (start, end)}):
        place[edge] = place[at] + len(text[at:edge].decode("utf-8", "replace"))
        at = edge
    return [(place[start], kind, place[end]) for start, kind, end in found]


def scan(docs: DataFrame) -> DataFrame:
    """doc_id and ``parts``, an array of (start, kind, end), of every document."""
    part = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "kind", "end"), p)) for p in parts(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(part))], ["doc_id", "parts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")) \
        .mapInArrow(find, "doc_id long, parts array<struct<start:int,kind:int,end:int>>")


def linked_parts(rows: DataFrame) -> DataFrame:
    """``row`` and ``linked``, the weak parts whose complement is in reach.

    An interval join: positions are cut into stretches of ``REACH`` characters.
    Each part stands in every stretch that it touches, a weak part also in those
    within ``REACH`` of it; parts that share a stretch meet, and the true distance
    decides.  So few parts fit into a stretch that no group grows with a document.
    """
    def stretches(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / REACH), F.floor(end / REACH))).alias("stretch")

    one = rows.select("row", F.explode("parts").alias("part"))
    weak = one.filter("part.kind >= 3").select(
        "row", "part", stretches(F.col("part.start") - REACH, F.col("part.end") + REACH))
    other = one.filter("part.kind in (0, 1, 3)").select(
        "row", F.col("part").alias("other"), stretches(F.col("part.start"), F.col("part.end")))
    gap = F.greatest("part.start", "other.start") - F.least("part.end", "other.end")
    near = weak.join(other, ["row", "stretch"]).filter(gap <= REACH).groupBy("row", "part").agg(
        F.bool_or(F.col("other.kind") == 1).alias("id"), F.bool_or(F.col("other.kind") != 1).alias("key"))
    return near.filter("id and (part.kind = 3 or key)").groupBy("row").agg(F.collect_list("part").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, ``base`` (certain spans) and ``spans`` (linked ones too) of every document, both in order."""
    rows = cut_lineage(scan(docs).withColumn("row", F.monotonically_increasing_id()))
    base = F.filter("parts", lambda p: p["kind"] < 3)
    return rows.join(linked_parts(rows.filter(F.exists("parts", lambda p: p["kind"] >= 3))), "row", "left").select(
        "doc_id", base.alias("base"),
        F.array_sort(F.concat(base, F.coalesce("linked", F.array().cast(rows.schema["parts"].dataType)))).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
