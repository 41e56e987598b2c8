"""Parameter paths the default jobs do not take: year and month filters, roles, sales-only actuals."""

from __future__ import annotations

import pytest

from ledgerline.plans import entries
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("year,month,role,where", [
    (2023, 5, "sale", "year(date) = 2023 AND month(date) = 5 AND category <> 'Payroll'"),
    (2022, None, "admin", "year(date) = 2022"),
    (None, 12, "admin", "month(date) = 12"),
    (None, None, "sale", "category <> 'Payroll'"),
])
def test_entry_filters(spark, data_dir, year, month, role, where):
    root = f"{data_dir}/sf0.001"
    totals = f"""
        SELECT coalesce(sum(coalesce(balance, 0)) FILTER (WHERE entry_type = 'income'), 0) AS income,
               coalesce(sum(coalesce(balance, 0)) FILTER (WHERE entry_type = 'expense'), 0) AS expense
        FROM entries WHERE {where}"""
    assert_matches_sql(entries.entry_totals(spark, root, year, month, role), root, totals)
    listed = f"""
        SELECT id, date, entry_type, category, description, details, staff_name, coalesce(balance, 0) AS balance,
               created_at FROM entries WHERE {where}"""
    assert_matches_sql(entries.list_entries(spark, root, year, month, role), root, listed)
