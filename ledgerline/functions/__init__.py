"""Column expressions shared by the operators.  All run inside the JVM (no Python UDFs)."""

from ledgerline.functions.text import strip_ws, normalize_category, fold_key, blank_to_null, is_blank
from ledgerline.functions.dates import parse_entry_date, month_key, month_label, valid_month

__all__ = [
    "strip_ws", "fold_key", "blank_to_null", "is_blank",
    
    "parse_entry_date", "month_key", "month_label", "valid_month",
]
