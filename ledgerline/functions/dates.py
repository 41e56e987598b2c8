"""Date expressions: parsing entry dates, month keys and labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ledgerline.functions.text import strip_ws

# Accepted entry-date layouts, tried in this order, with one- or two-digit month and day:
# ISO (yyyy-MM-dd), slashed ISO (yyyy/MM/dd), then month-first (MM/dd/yyyy).
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
]

MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_entry_date(c) -> Column:
    """Stripped text -> date when it is a real calendar date in an accepted layout, else NULL."""
    s = strip_ws(_col(c))
    return F.coalesce(*[
        F.when(s.rlike(regex), F.try_to_date(s, fmt)) for regex, fmt in DATE_LAYOUTS
    ])


def month_key(c) -> Column:
    """Date -> 'yyyy-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def month_label(c) -> Column:
    """Date -> full English month name and year, e.g. 'January 2025'."""
    return F.date_format(_col(c), "MMMM yyyy")


def valid_month(c) -> Column:
    """True when the text has the form yyyy-MM (as the budget pages write months)."""
    return F.coalesce(_col(c).rlike(MONTH_PATTERN), F.lit(False))
