"""Text expressions.

Two kinds of trimming appear in the books and they differ on purpose:

* SQL ``trim`` (Spark's ``F.trim``) removes the space character only;
* ``strip_ws`` removes every Unicode white-space character from both ends, the way a
  Python ``str.strip()`` does (tabs, no-break spaces, line separators...).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters that Python's str.isspace() accepts, as a regular-expression class that both
# Java regular expressions and RE2 understand.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Category spellings that budgets fold to one canonical form (compared lower-cased).
CANONICAL_CATEGORIES = {"operating expense": "Operating expense", "cogs": "COGS"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove all Unicode white space from both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def is_blank(c) -> Column:
    """NULL, empty, or only white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def blank_to_null(c) -> Column:
    """NULL when the text is NULL, empty or only white space; otherwise the text unchanged."""
    return F.when(~is_blank(c), _col(c))


def normalize_category(c) -> Column:
    """The category key budgets compare on.

    NULL becomes '', surrounding white space is stripped, any casing of the canonical
    names maps to that name, and every other text keeps its case.
    """
    s = strip_ws(F.coalesce(_col(c), F.lit("")))
    out = None
    for folded, canonical in CANONICAL_CATEGORIES.items():
        cond = F.lower(s) == F.lit(folded)
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return out.otherwise(s)


def fold_key(c) -> Column:
    """Case- and padding-insensitive key: stripped of white space, then lower-cased."""
    return F.lower(strip_ws(c))
