"""Folding names to plain ASCII words, with built-in functions only.

Spark has no Unicode normalisation function. What the compatibility decomposition
(NFKD) leaves of each character in ASCII is taken from Python's Unicode tables
once, and applied by translation.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
_ASCII_SPACE = "[ \\t\\n\\r\\x0B\\f]"


@lru_cache(maxsize=1)
def _folds() -> dict[str, str]:
    """The ASCII part of every other character's decomposition, where there is one."""
    others = (chr(point) for point in range(0x80, sys.maxunicode + 1) if not 0xD800 <= point < 0xE000)
    parts = ((char, unicodedata.normalize("NFKD", char).encode("ascii", "ignore").decode()) for char in others)
    return {char: part for char, part in parts if part}


def ascii_fold(c: Column) -> Column:
    """Characters replaced by the ASCII part of their decomposition; those without one stay."""
    single = {char: part for char, part in _folds().items() if len(part) == 1}
    several = {char: part for char, part in _folds().items() if len(part) > 1}
    table = F.from_json(F.lit(json.dumps(several)), "map<string,string>")
    spelt = F.array_join(F.transform(F.split(c, ""), lambda char: F.coalesce(F.try_element_at(table, char), char)), "")
    rare = F.when(F.translate(c, "".join(several), "") != c, spelt).otherwise(c)
    return F.translate(rare, "".join(single), "".join(single.values()))


def normalize_text(c: Column | str) -> Column:
    """ASCII letters, digits, underscores and single spaces; NULL gives ''.

    Applies NFKD, drops non-ASCII characters and any character that is not an
    ASCII letter, digit, underscore or white space, turns white-space runs into
    one space and trims both ends. Case is kept; the result is idempotent.
    """
    c = F.col(c) if isinstance(c, str) else c
    folded = ascii_fold(c)
    kept = F.regexp_replace(folded, "[^A-Za-z0-9_ \\t\\n\\r\\x0B\\f]", "")
    spaced = F.regexp_replace(kept, _ASCII_SPACE + "+", " ")
    return F.coalesce(F.trim(spaced), F.lit(""))
