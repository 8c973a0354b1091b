"""Find lines that nearly repeat an earlier line, by a segment-partition edit join.

Two lines are linked if a few single characters must be inserted, deleted or replaced to
turn one into the other: one for every full ``CHARS_PER_EDIT`` characters of the shorter
line, ``EDITS`` at most.  So very short lines must be equal.  Linked lines form classes,
directly or through other lines, and each class is named after its first line in order of
doc_id and position.

A line that may take ``EDITS`` edits is split into ``EDITS`` + 1 segments.  However the edits
fall, one segment stays whole, so the shorter line of each pair is indexed by its segments and the
other one looks them up.  Length and place of a segment limit where it can stand
in the other line; only those substrings are looked up.  The pairs found are
verified exactly by a banded automaton whose states are bits: one number holds,
for each count of edits, all offsets between the lines that it can reach.
Lines that may take one edit are found by what is left of them without one character.

Classes do not need all their pairs.  Where many lines share a segment, they are compared with the
most frequent of them first, and then only with lines that are still in another class.

Every piece of text between line feeds is a line, blank ones included.  An empty text is one
empty line, a null text has none.  Repeated rows count one by one; documents without an id
come last in order.  Lines are told apart by a 64-bit hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.common import bind
from newsbeat.llm.components import components
from newsbeat.session import cut_lineage

EDITS = 2
CHARS_PER_EDIT = 10
MIN_CHARS = EDITS * CHARS_PER_EDIT  # of lines that may take all edits
CROWD = 10  # lines with the same segment that are all compared with each other

# Letters counted to tell lines apart: the first group before pairs are made, all before texts are compared.
# Less frequent letters come first, as they are counted faster.
LETTERS = ("gwybvk,-", "lhducmpf", "etaoinsr")


def _segment_chars(length: Column) -> Column:
    """Characters in each segment; lines of six successive lengths share them, so one lookup serves several lengths."""
    return 2 * F.floor(length / (2 * (EDITS + 1))).cast("int")


def _segment_key(line: Column, length: Column, chars: Column, segment: int, shift: int) -> Column:
    """Hash of a segment, moved by ``shift``.  The first half are placed from the line's start, the others from its end."""
    start = chars * segment if 2 * segment <= EDITS else length - chars * (EDITS + 1 - segment)
    return F.xxhash64(F.substring(line, start + (shift + 1), chars), F.lit(segment))


# Segments and how far each is moved to look it up.  Some whole segment has at most as many edits before it as
# there are segments before it, and at most as many behind it as there are behind it, so it has moved by no more
# than that from the nearer end of the line.
MOVES = [(s, shift) for s in range(EDITS + 1) for shift in range(-min(s, EDITS - s), min(s, EDITS - s) + 1)]
UNMOVED = [i for i, (_, shift) in enumerate(MOVES) if shift == 0]


def line_keys(line: Column, length: Column) -> Column:
    """Keys under which a line finds all lines within the edits that are not longer.

    It is itself indexed under those at the places ``UNMOVED``.
    """
    def keys(chars: Column) -> Column:
        return F.array(*[_segment_key(line, length, chars, s, shift) for s, shift in MOVES])

    own, shorter = _segment_chars(length), _segment_chars(length - EDITS)
    return F.when(own == shorter, keys(own)).otherwise(F.concat(keys(own), keys(shorter)))


def letter_counts(line: Column, letters: str) -> Column:
    """How often each of eight letters occurs, modulo 16, packed into one number."""
    counts = [F.shiftleft((F.size(F.split(line, c)) - 1).bitwiseAND(15), 4 * i)
              for i, c in enumerate(letters)]
    return reduce(Column.bitwiseOR, counts)


def counts_apart(x: Column, y: Column) -> Column:
    """By how much the packed letter counts differ at least; one edit changes two of them by one at most."""
    def count(packed: Column, i: int) -> Column:
        return F.shiftrightunsigned(packed, 4 * i).bitwiseAND(15)

    gaps = [(count(x, i) - count(y, i)).bitwiseAND(15) for i in range(8)]
    return sum((F.least(g, 16 - g) for g in gaps), F.lit(0))


def edits_between(a: Column, b: Column) -> Column:
    """Edits that turn one string into the other, null if more than ``EDITS``."""
    return bind(F.split(a, ""), lambda x: bind(F.split(b, ""), lambda y: _edits_between(x, y)))


def _edits_between(a: Column, b: Column) -> Column:
    names = [f"after{d}" for d in range(EDITS + 1)]

    def spread(levels: list[Column]) -> Column:
        # A character skipped in ``a`` moves one offset up at the cost of an edit.
        for d in range(1, len(levels)):
            levels[d] = levels[d].bitwiseOR(F.shiftleft(levels[d - 1], 1))
        return F.struct(*[level.alias(n) for level, n in zip(levels, names)])

    def step(state: Column, at: Column) -> Column:
        same = sum((F.when(F.get(a, at + k) == F.get(b, at), F.lit(1 << (k + EDITS))).otherwise(0)
                    for k in range(-EDITS, EDITS + 1)), F.lit(0))
        old = [state[n] for n in names]

        def move(matching: Column) -> Column:
            replaced = [F.lit(0), *(o.bitwiseOR(F.shiftright(o, 1)) for o in old)]
            return spread([o.bitwiseAND(matching).bitwiseOR(r) for o, r in zip(old, replaced)])

        return F.when(old[-1] == 0, state).otherwise(bind(same, move))

    start = spread([F.lit(1 << EDITS), *[F.lit(0)] * EDITS])
    goal = F.call_function("shiftleft", F.lit(1), F.size(a) - F.size(b) + EDITS)
    reached = F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start, step)
    return bind(reached, lambda r: F.coalesce(*[
        F.when(r[n].bitwiseAND(goal) != 0, F.lit(d)) for d, n in enumerate(names)]))


def split_lines(docs: DataFrame) -> DataFrame:
    """doc_id, row, position (from 1) and text of every line."""
    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")) \
        .select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("at", "line")).withColumn("at", F.col("at") + 1)


def short_links(lines: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect lines one edit apart, the shorter of which may take one edit."""
    line, length = F.col("line"), F.length("line")
    rests = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(
        F.substring(line, F.lit(1), i - 1), F.substring(line, i + 1, F.lit(MIN_CHARS))))
    short = cut_lineage(lines.filter(length.between(CHARS_PER_EDIT, MIN_CHARS)).select("line").distinct()
                        .select(F.xxhash64("line").alias("name"), length.alias("chars"), F.posexplode(rests).alias("at", "rest"))
                        .select("name", "chars", F.xxhash64("rest").alias("rest"), F.xxhash64("rest", "at").alias("key")))
    # Lines that are equal but for the character at one place are all one edit apart, so one of them connects them.
    first = short.groupBy("key").agg(F.min("name").alias("b"), F.count("*").alias("n")).filter("n > 1")
    replaced = short.join(first, "key").select(F.col("name").alias("a"), "b")
    names = short.select(F.col("name").alias("b")).distinct()
    deleted = short.filter(F.col("chars") > CHARS_PER_EDIT).join(names, F.col("rest") == F.col("b")).select(F.col("name").alias("a"), "b")
    return cut_lineage(replaced.filter("a <> b").distinct()).union(cut_lineage(deleted.distinct()))


def _near(shorter: str, longer: str) -> Column:
    """Whether two candidates can be within the edits, by their lengths and letters; equally long ones come once."""
    more = F.col(f"{longer}.chars") - F.col(f"{shorter}.chars")
    return more.between(0, EDITS) & (F.col(f"{longer}.name") != F.col(f"{shorter}.name")) \
        & (counts_apart(F.col(f"{shorter}.letters"), F.col(f"{longer}.letters")) <= 2 * EDITS)


def _pairs(found: DataFrame) -> DataFrame:
    a, b = F.col("a.name"), F.col("b.name")
    return found.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Name, text and counts of all letters of the lines with a wanted name."""
    texts = lines.select(F.xxhash64("line").alias("name"), "line").join(wanted, "name", "left_semi").distinct()
    return texts.withColumn("counts", F.array(*[letter_counts(F.col("line"), group) for group in LETTERS]))


def _letters_fit(x: Column, y: Column) -> Column:
    """Whether the counts of all letters allow two lines to be within the edits."""
    return sum((counts_apart(x[i], y[i]) for i in range(len(LETTERS))), F.lit(0)) <= 2 * EDITS


def _verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs of names whose lines are within the edits."""
    pairs = cut_lineage(pairs)
    texts = cut_lineage(_texts(lines, pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()))
    one, other = (texts.select(F.col("name").alias(name), F.col("line").alias(line), F.col("counts").alias(f"in_{line}"))
                  for name, line in (("a", "x"), ("b", "y")))
    return pairs.join(one, "a").join(other, "b").filter(_letters_fit(F.col("in_x"), F.col("in_y"))) \
        .filter(edits_between(F.col("x"), F.col("y")).isNotNull()).select("a", "b")


def long_links(lines: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect lines within all edits, both of which may take them."""
    # Only hashes and counts are stored and shuffled, not the lines.
    line, length = F.col("line"), F.length("line")
    different = cut_lineage(lines.filter(length >= MIN_CHARS).select(
        F.xxhash64("line").alias("name"), length.alias("chars"), letter_counts(line, LETTERS[0]).alias("letters"),
        line_keys(line, length).alias("keys")).groupBy("name", "chars", "letters", "keys").agg(F.count("*").alias("n")))
    keys = different.select("name", "chars", "letters", "n", F.posexplode("keys").alias("place", "key"))
    index = keys.filter(F.col("place").isin(UNMOVED))
    crowds = cut_lineage(index.groupBy("key").agg(F.count("*").alias("lines")).filter(F.col("lines") > CROWD).select("key"))
    few = index.join(crowds, "key", "left_anti").alias("a").join(keys.alias("b"), "key").filter(_near("a", "b"))

    crowded = cut_lineage(keys.join(crowds, "key", "left_semi"))
    indexed = crowded.filter(F.col("place").isin(UNMOVED))
    # The most frequent line of each crowd, among those that are indexed and those that look it up.
    line = F.struct("n", "name", "chars", "letters")
    leaders = [side.groupBy("key").agg(F.max(line).alias("x")).select("key", "x.*") for side in (indexed, crowded)]
    led = [_pairs(leaders[0].alias("a").join(crowded.alias("b"), "key").filter(_near("a", "b"))),
           _pairs(indexed.alias("a").join(leaders[1].alias("b"), "key").filter(_near("a", "b")))]
    links = cut_lineage(_verified(_pairs(few).union(led[0]).union(led[1]).distinct(), lines))
    classes = components(links).select(F.col("node").alias("name"), F.col("component").alias("class"))
    # Lines may share a segment by the thousand without being alike; the counts of all letters tell most of them apart.
    counts = cut_lineage(_texts(lines, crowded.select("name").distinct()).select("name", "counts"))
    sides = [side.join(counts, "name").join(classes, "name", "left").withColumn("class", F.coalesce("class", "name")).alias(alias)
             for side, alias in ((indexed, "a"), (crowded, "b"))]
    apart = sides[0].join(sides[1], (F.col("a.key") == F.col("b.key")) & (F.col("a.class") != F.col("b.class"))
                          & _near("a", "b") & _letters_fit(F.col("a.counts"), F.col("b.counts")))
    return links.union(cut_lineage(_verified(_pairs(apart), lines)))


def number_classes(docs: DataFrame) -> DataFrame:
    """doc_id and line_no of every line, and of the first line of its class, and the lines of the class.

    A line can be removed if another one is the first of its class.
    """
    lines = split_lines(docs)
    places = cut_lineage(lines.select("doc_id", "row", "at", F.xxhash64("line").alias("name")))
    # Spark 4.1 mixes up what it knows of the columns of stored tables in a union; taken out of a struct, they are new to it.
    links = long_links(lines).union(short_links(lines)).select(F.explode(F.array(F.struct("a", "b"))).alias("x")).select("x.a", "x.b")
    joined = components(links).select(F.col("node").alias("name"), F.col("component").alias("class"))
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row", "at")
    different = cut_lineage(places.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("lines"))
                            .join(joined, "name", "left").withColumn("class", F.coalesce("class", "name")))
    classes = different.groupBy("class").agg(F.min("first").alias("first"), F.sum("lines").alias("lines"))
    named = different.select("name", "class").join(classes, "class").drop("class")
    return places.join(named, "name").select(
        "doc_id", F.col("at").alias("line_no"), F.col("first.doc_id").alias("first_doc_id"), F.col("first.at").alias("first_line_no"),
        F.col("lines").alias("class_lines"))
