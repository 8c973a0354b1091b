"""Column functions for message and corpus text.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default English stop-word list, in its own order: 181 words, 50 of
# them with an apostrophe (those never survive tokenization).  The vectorizer
# removes exactly these words.
STOP_WORDS: list[str] = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his
    himself she her hers herself it its itself they them their theirs themselves what which
    who whom this that these those am is are was were be been being have has had having do
    does did doing a an the and but if or because as until while of at by for with about
    against between into through during before after above below to from up down in out on
    off over under again further then once here there when where why how all any both each
    few more most other some such no nor not only own same so than too very s t can will
    just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
    they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't
    wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't
    shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
    what's when's where's who's why's would
""".split()

# Separator of the word tokenizer: anything but an ASCII letter, digit or
# underscore (Java's \W without Unicode classes).
TOKEN_SEPARATOR = r"[^A-Za-z0-9_]+"

# White space that makes a text blank: U+0009..U+000D, U+001C..U+001F and the
# Unicode space separators except the no-break spaces U+00A0, U+2007, U+202F.
BLANK_CHARS = (r"\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{1680}"
               r"\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}")
BLANK_PATTERN = rf"^[{BLANK_CHARS}]*\z"

# Trimming before the sentiment request removes every character up to U+0020
# from both ends (the JVM's String.trim rule).  Patterns end with \z, not $:
# in Java regular expressions $ also matches before a final line terminator
# (U+0085, U+2028 and U+2029 among them).
CONTROL_TRIM_PATTERN = r"^[\x{0000}-\x{0020}]+|[\x{0000}-\x{0020}]+\z"

# Message tags written by the ingest program: "[NEWS name] " or "[YTB name] ".
TAG_PATTERN = r"^\[(NEWS|YTB) ([^\]]+)\] "

SNIPPET_CHARS = 512


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: str | Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(col_(c).cast("string"))


def normalize_keyword(key: str | Column) -> Column:
    """Search keyword for grouping: decoded, trimmed of white space, lower-cased.

    A null key stays null and forms its own group.
    """
    text = decode_utf8(key)
    return F.lower(F.regexp_replace(text, rf"^[\s{BLANK_CHARS}]+|[\s{BLANK_CHARS}]+\z", ""))


def is_blank(text: str | Column) -> Column:
    """True for null, empty or white-space-only text."""
    t = col_(text)
    return t.isNull() | t.rlike(BLANK_PATTERN)


def has_no_visible_char(text: str | Column) -> Column:
    """True when no character is above U+0020 (null counts as empty)."""
    t = col_(text)
    return t.isNull() | t.rlike(r"^[\x{0000}-\x{0020}]*\z")


def trim_control(text: str | Column) -> Column:
    """Remove characters up to U+0020 from both ends."""
    return F.regexp_replace(col_(text), CONTROL_TRIM_PATTERN, "")


def make_snippet(text: str | Column, n: int = SNIPPET_CHARS) -> Column:
    """Trimmed text cut to its first ``n`` code points, as sent for scoring."""
    return F.substring(trim_control(text), 1, n)


def tokenize(text: str | Column) -> Column:
    """Lower-case word tokens: split on non-word ASCII, empty pieces dropped."""
    pieces = F.split(F.lower(F.coalesce(col_(text), F.lit(""))), TOKEN_SEPARATOR)
    return F.filter(pieces, lambda t: t != "")


def remove_stop_words(tokens: str | Column) -> Column:
    """Drop default English stop words; order and repeats are kept."""
    return F.filter(col_(tokens), lambda t: ~t.isin(STOP_WORDS))


def content_tokens(text: str | Column) -> Column:
    """Tokens without stop words, as the vectorizer's first two stages give."""
    return remove_stop_words(tokenize(text))


def tag_source(text: str | Column) -> Column:
    """'NEWS' or 'YTB' for tagged messages, else null."""
    t = col_(text)
    return F.when(t.rlike(TAG_PATTERN), F.regexp_extract(t, TAG_PATTERN, 1))


def tag_name(text: str | Column) -> Column:
    """Fetcher name inside the tag, else null."""
    t = col_(text)
    return F.when(t.rlike(TAG_PATTERN), F.regexp_extract(t, TAG_PATTERN, 2))


def tag_body(text: str | Column) -> Column:
    """Text after the tag; the whole text when untagged; null stays null."""
    t = col_(text)
    return F.when(t.rlike(TAG_PATTERN), F.regexp_replace(t, TAG_PATTERN, "")).otherwise(t)


def code_points(text: str | Column) -> Column:
    """Length in Unicode code points (CR and LF count separately)."""
    return F.length(col_(text))


def has_non_ascii(text: str | Column) -> Column:
    return col_(text).rlike(r"[^\x{0000}-\x{007F}]")
