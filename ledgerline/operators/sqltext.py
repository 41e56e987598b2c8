"""DuckDB spellings of the shared text rules, for the reference SQL kept beside each operator."""

from ledgerline.functions.text import WHITESPACE_CLASS


def strip_sql(x: str) -> str:
    """SQL expression removing all Unicode white space from both ends of ``x``."""
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def norm_category_sql(x: str) -> str:
    """SQL expression of the budget category key of ``x``."""
    s = strip_sql(f"coalesce({x}, '')")
    return (f"(CASE WHEN lower({s}) = 'operating expense' THEN 'Operating expense' "
            f"WHEN lower({s}) = 'cogs' THEN 'COGS' ELSE {s} END)")


def blank_sql(x: str) -> str:
    """SQL predicate: NULL, empty or only white space."""
    return f"coalesce({strip_sql(x)} = '', true)"
