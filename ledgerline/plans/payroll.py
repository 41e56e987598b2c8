"""Payroll jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import payroll as P
from ledgerline.session import run_id, work_dir
from ledgerline.sources import store
from ledgerline.sources.tables import Books


def payroll_ledger(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return P.payroll_ledger(b.payroll, b.employees)


def payroll_lifetime_totals(spark: SparkSession, root: str) -> DataFrame:
    return P.payroll_lifetime_totals(Books(spark, root).payroll)


def payroll_cost_by_month(spark: SparkSession, root: str) -> DataFrame:
    return P.payroll_cost_by_month(Books(spark, root).payroll)


def payroll_remittances(spark: SparkSession, root: str) -> DataFrame:
    return P.payroll_remittances(Books(spark, root).payroll)


def link_paychecks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish ``payroll_history`` with missing employee ids found by name, and report each such name."""
    b = Books(spark, root)
    out = out or work_dir(spark, "link_paychecks")
    store.commit_batch(spark, out, run_id(), {"payroll_history": P.with_linked_employees(b.payroll, b.employees)})
    return P.paycheck_links(b.payroll, b.employees)
