"""Publishing jobs: the month-partitioned ledger snapshot and the exported financial report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators import ledger as L
from ledgerline.operators import reports as R
from ledgerline.plans import defaults as D
from ledgerline.session import checkpoint_root, run_id, work_dir
from ledgerline.sources import store
from ledgerline.sources.tables import Books

SNAPSHOT_SCHEMA = "source string, date date, description string, category string, amount decimal(18,2), month string"

# Oldest first; the further columns let a day with many rows be sorted by several tasks.
REPORT_ORDER = ["date", "description", "category", "amount_text"]


def _snapshot_rows(b: Books) -> DataFrame:
    ledger = L.unified_ledger(b.main, b.secondary, b.card, b.payroll)
    return ledger.withColumn("month", F.date_format("date", "yyyy-MM"))


def publish_ledger_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the unified ledger partitioned by month as a new snapshot, replacing the previous one.

    Rows are range-partitioned on month, date and the other values before the write, so each task
    writes a contiguous run of months (few files per task), and a month or a single day holding
    many rows is still split across tasks.  Readers take the newest committed snapshot, so a rerun replaces the
    table as a whole and never doubles it.  Returns the rows read back from the snapshot.
    """
    out = out or work_dir(spark, "publish_ledger_snapshot")
    rows = _snapshot_rows(Books(spark, root)).repartitionByRange(
        "month", "date", F.xxhash64("source", "description", "category", "amount"))
    store.commit_batch(spark, out, run_id(), {"ledger": rows}, partition_by={"ledger": ["month"]})
    return read_ledger_snapshot(spark, out)


def read_ledger_snapshot(spark: SparkSession, out: str) -> DataFrame:
    return store.latest_committed(spark, out, "ledger", SNAPSHOT_SCHEMA).select(
        "source", "month", "date", "description", "category", "amount")


def financial_report(spark: SparkSession, root: str, start=D.REPORT_START, end=D.REPORT_END,
                     out: str | None = None) -> DataFrame:
    """Export the report for a range: KPI section, breakdown section (amounts above 0), ledger section.

    The sections are published together as Parquet tables under ``out`` (exact values), and
    each is also exported as CSV with white space kept.  The ledger section is sorted oldest
    first by range partitioning, so its part files read in order.  Returns the ledger section.
    """
    checkpoint_root(spark)
    b = Books(spark, root)
    out = out or work_dir(spark, "financial_report")
    summary = R.financial_summary(b.main, b.card, b.payroll, start, end).checkpoint()
    kpis = summary.select("revenue", F.col("labor").alias("payroll"), "expense", "net")
    breakdown = R.expense_breakdown(summary, positive_only=True)
    ledger = L.detailed_cashflow(L.unified_ledger(b.main, b.secondary, b.card, b.payroll), start, end, ascending=True)
    section = R.report_ledger_section(ledger)
    batch = run_id()
    store.commit_batch(spark, out, batch, {"kpis": kpis, "breakdown": breakdown, "ledger": section})
    for name in ("kpis", "breakdown", "ledger"):
        path = store.committed_paths(spark, out, name)[-1]
        rows = spark.read.parquet(path)
        if name == "ledger":
            rows = rows.orderBy(*REPORT_ORDER)
        (rows.write.mode("errorifexists").option("header", "true")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(f"{out}/export/{name}/batch={batch}"))
    return read_report_ledger(spark, out)


def read_report_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The ledger section of the newest report, oldest first (file order is not kept by a scan)."""
    return store.latest_committed(spark, out, "ledger",
                                  "date string, description string, category string, amount_text string").orderBy(*REPORT_ORDER)
