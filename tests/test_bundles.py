"""The trend model recovers an exact line; bundle jobs carry every section they promise."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from ledgerline.operators import forecast as FC
from ledgerline.plans import entries, forecast


def test_trend_model_recovers_a_line(spark):
    # Card spend grows by 10 a month from 100; payroll is flat at 50.
    rows = [("card", date(2023, m, 15), Decimal(-(100 + 10 * (m - 1)))) for m in range(1, 7)]
    rows += [("payroll", date(2023, m, 1), Decimal(-50)) for m in range(1, 7)]
    history = spark.createDataFrame(rows, "src string, date date, amount decimal(18,2)")
    got = {(r["category"], r["k"]): r for r in FC.expense_trend_model(history, "2023-06-30").collect()}
    assert got[("Credit Card Payments", 1)]["expense"] == 160.0
    assert got[("Credit Card Payments", 3)]["expense"] == 180.0
    assert got[("Payroll/Labor", 2)]["expense"] == 50.0
    assert got[("Payroll/Labor", 1)]["month"] == "July 2023"
