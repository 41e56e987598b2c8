"""Small typed tables for tests, built from Python rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from ledgerline import schemas as S


def d(text: str) -> date:
    return date.fromisoformat(text)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def m(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark, schema, rows):
    """Rows as dicts (missing columns are NULL) -> DataFrame with ``schema``."""
    names = schema.names
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)


def main(spark, rows):
    return table(spark, S.CHECKING, rows)


def card(spark, rows):
    return table(spark, S.CARD, rows)


def payroll(spark, rows):
    return table(spark, S.PAYROLL, rows)


def entries(spark, rows):
    return table(spark, S.ENTRIES, rows)


def budgets(spark, rows):
    return table(spark, S.BUDGETS, rows)


def overall(spark, rows):
    return table(spark, S.OVERALL_BUDGETS, rows)


def requests(spark, rows):
    return table(spark, S.BUDGET_REQUESTS, rows)


def lines(spark, rows):
    return table(spark, S.IMPORT_LINES, rows)
