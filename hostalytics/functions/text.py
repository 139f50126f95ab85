"""Text normalisation as native column expressions.

Spark has no Unicode decomposition function, so accents are removed with
``translate`` over a table generated at import time from Unicode's own data:
each character whose compatibility decomposition, with combining marks
dropped, is one different character maps to that character. Combining marks
already present in the text are removed by a regular expression.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    src, dst = [], []
    for code in range(0x00A0, 0x30000):
        ch = chr(code)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENT_FROM, ACCENT_TO = _accent_table()


def strip_accents(col: Column) -> Column:
    """Remove accents and combining marks; other characters stay."""
    return F.regexp_replace(F.translate(col, ACCENT_FROM, ACCENT_TO), r"\p{M}+", "")


def normalize_text(col: Column) -> Column:
    """Accents removed, lower-case, runs of white space as one space, trimmed; null becomes ''."""
    text = F.lower(strip_accents(F.coalesce(col.cast("string"), F.lit(""))))
    return F.trim(F.regexp_replace(text, r"[\s ]+", " "))


def alnum_key(col: Column) -> Column:
    """Lower-case with every character that is not a letter or digit removed (accents stay)."""
    return F.regexp_replace(F.lower(col), r"[^\p{L}\p{N}]", "")
