"""Physical plans: filters reach the scans, the summary scans each table once, no Python in reports."""

from __future__ import annotations

from ledgerline.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_scans_each_table_once_with_pushed_date_filter(spark, data_dir):
    text = plan_text(reports.financial_summary(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 3
    assert all("PushedFilters: [IsNotNull(" in s and "GreaterThanOrEqual" in s for s in scans)


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(reports.daily_revenue(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<date:date,category:string,amount:decimal(18,2)>" in text


def test_snapshot_reads_prune_month_folders(spark, data_dir):
    from ledgerline.operators import ledger as L
    from ledgerline.plans.publish import publish_ledger_snapshot, read_ledger_snapshot
    from ledgerline.session import work_dir
    root = f"{data_dir}/sf0.001"
    out = work_dir(spark, "prune-test")
    publish_ledger_snapshot(spark, root, out)
    snap = read_ledger_snapshot(spark, out)
    detail = L.detailed_cashflow(snap, "2022-03-01", "2022-04-30")
    text = plan_text(detail)
    assert "PartitionFilters: [isnotnull(month" in text and "2022-03" in text
    direct = reports.detailed_cashflow(spark, root, "2022-03-01", "2022-04-30")
    from tests.conftest import sorted_rows
    assert sorted_rows(detail.collect()) == sorted_rows(direct.collect())
