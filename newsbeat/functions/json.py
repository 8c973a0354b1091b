"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(text: str | Column) -> Column:
    """The JSON value that makes up the whole text, as a variant; null for anything else.

    ``try_parse_json`` alone reads the first value and ignores what follows it, so a
    garbled body would pass.  Here the text is parsed as the first of two elements, and the
    second one, a hash of the text, is found only if the text ends with its first value.
    Of members with the same name the last one counts (see ``session.SQL_DEFAULTS``).
    """
    t = F.col(text) if isinstance(text, str) else text
    mark = F.hex(F.xxhash64(t))
    both = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == mark, F.try_variant_get(both, "$[0]", "variant"))
