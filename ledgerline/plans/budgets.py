"""Budget jobs: listings, totals, rule checks and applying change requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators import budgets as B
from ledgerline.operators import reports as R
from ledgerline.plans import defaults as D
from ledgerline.schemas import COMPANY_BUDGETS
from ledgerline.session import run_id, work_dir
from ledgerline.sources import store
from ledgerline.sources.tables import Books


def _requests(b: Books, target: str, op: str) -> DataFrame:
    r = b.budget_requests
    return r.filter((F.col("target") == target) & (F.col("op") == op))


def budget_allocation(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return B.budget_allocation(b.overall_budgets, b.budgets)


def subcategory_budget_totals(spark: SparkSession, root: str, month=None) -> DataFrame:
    return B.subcategory_budget_totals(Books(spark, root).budgets, month)


def overall_budget_total(spark: SparkSession, root: str, as_of=D.BUDGET_AS_OF) -> DataFrame:
    return R.overall_budget_total(Books(spark, root).overall_budgets, B.month_of(as_of))


def company_budget_total(spark: SparkSession, root: str, month=None) -> DataFrame:
    return B.company_budget_total(Books(spark, root).company_budgets, month)


def list_budgets(spark: SparkSession, root: str, month=None, category=None) -> DataFrame:
    return B.list_budgets(Books(spark, root).budgets, month, category)


def list_overall_budgets(spark: SparkSession, root: str, month=None) -> DataFrame:
    return B.list_overall_budgets(Books(spark, root).overall_budgets, month)


def list_company_budgets(spark: SparkSession, root: str, month=None) -> DataFrame:
    return B.list_company_budgets(Books(spark, root).company_budgets, month)


def budget_month_window(spark: SparkSession, root: str, as_of=D.BUDGET_AS_OF) -> DataFrame:
    b = Books(spark, root)
    return B.budget_month_window(b.budgets, b.overall_budgets, as_of)


def budget_hierarchy_check(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return B.budget_hierarchy_check(b.budgets, b.overall_budgets)


def validate_budget_create(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return B.validate_budget_create(_requests(b, "budget", "create"), b.budgets, b.overall_budgets)


def validate_budget_update(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return B.validate_budget_update(_requests(b, "budget", "update"), b.budgets, b.overall_budgets)


def validate_budget_delete(spark: SparkSession, root: str, as_of=D.BUDGET_AS_OF) -> DataFrame:
    b = Books(spark, root)
    return B.validate_budget_delete(_requests(b, "budget", "delete"), b.budgets, as_of)


def validate_overall_create(spark: SparkSession, root: str, as_of=D.BUDGET_AS_OF) -> DataFrame:
    b = Books(spark, root)
    return B.validate_overall_create(_requests(b, "overall", "create"), b.overall_budgets, b.budgets, as_of)


def validate_overall_update(spark: SparkSession, root: str, as_of=D.BUDGET_AS_OF) -> DataFrame:
    b = Books(spark, root)
    return B.validate_overall_update(_requests(b, "overall", "update"), b.overall_budgets, b.budgets, as_of)


def validate_overall_delete(spark: SparkSession, root: str, as_of=D.BUDGET_AS_OF) -> DataFrame:
    b = Books(spark, root)
    return B.validate_overall_delete(_requests(b, "overall", "delete"), b.overall_budgets, as_of)


def validate_all_requests(spark: SparkSession, root: str, as_of=D.BUDGET_AS_OF) -> DataFrame:
    b = Books(spark, root)
    return B.validate_all_requests(b.budget_requests, b.budgets, b.overall_budgets, b.company_budgets, as_of)


def apply_company_budget_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the company requests; publish the new table and the verdicts together; return the table."""
    b = Books(spark, root)
    out = out or work_dir(spark, "apply_company_budget_changes")
    after, verdicts = B.apply_company_budget_changes(
        b.company_budgets, b.budget_requests.filter(F.col("target") == "company"))
    store.commit_batch(spark, out, run_id(), {"company_budgets": after, "verdicts": verdicts})
    return store.latest_committed(spark, out, "company_budgets", COMPANY_BUDGETS)


def apply_budget_changes(spark: SparkSession, root: str, as_of=D.BUDGET_AS_OF, out: str | None = None) -> DataFrame:
    """Replay category and overall requests in order; publish both tables and the verdicts together.

    Returns the verdict per request (seq, target, op, verdict).
    """
    from ledgerline.operators.budget_replay import apply_budget_changes as replay
    from ledgerline.session import checkpoint_root

    checkpoint_root(spark)
    b = Books(spark, root)
    out = out or work_dir(spark, "apply_budget_changes")
    budgets_after, overall_after, verdicts = replay(b.budgets, b.overall_budgets, b.budget_requests, as_of)
    store.commit_batch(spark, out, run_id(), {"budgets": budgets_after, "overall_budgets": overall_after,
                                              "verdicts": verdicts})
    return store.latest_committed(spark, out, "verdicts", "seq bigint, target string, op string, verdict string")
