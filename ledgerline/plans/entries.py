"""Entry jobs: mirrors, deletions, listings, the entry page and manual entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators import entries as E
from ledgerline.plans import defaults as D
from ledgerline.schemas import CHECKING, ENTRIES, PAYROLL
from ledgerline.session import checkpoint_root, run_id, work_dir
from ledgerline.sources import store
from ledgerline.sources.tables import Books
from ledgerline.sources.versions import BooksVersion, commit


def post_to_payroll(spark: SparkSession, root: str) -> DataFrame:
    return E.post_to_payroll(Books(spark, root).entries)


def post_to_checking(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return E.post_to_checking(b.entries, b.main)


def dedupe_checking_mirror(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return E.dedupe_checking_mirror(b.entries, b.main)


def delete_eligibility(spark: SparkSession, root: str, role: str = "sale", as_of=D.DELETE_AS_OF) -> DataFrame:
    return E.delete_eligibility(Books(spark, root).entries, role, as_of)


def clear_entry_details(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the entries table with details cleared, as a new committed snapshot; return it."""
    out = out or work_dir(spark, "clear_entry_details")
    batch = run_id()
    store.commit_batch(spark, out, batch, {"entries": E.clear_details(Books(spark, root).entries)})
    return store.latest_committed(spark, out, "entries", ENTRIES)


def list_entries(spark: SparkSession, root: str, year=None, month=3, role: str = "sale") -> DataFrame:
    return E.list_entries(Books(spark, root).entries, year, month, role)


def entry_totals(spark: SparkSession, root: str, year=2023, month=None, role: str = "sale") -> DataFrame:
    return E.entry_totals(Books(spark, root).entries, year, month, role)


def entry_totals_by_month(spark: SparkSession, root: str, role: str = "sale") -> DataFrame:
    return E.entry_totals_by_month(Books(spark, root).entries, role)


def available_years(spark: SparkSession, root: str) -> DataFrame:
    return E.available_years(Books(spark, root).entries)


def category_catalog(spark: SparkSession, root: str) -> DataFrame:
    return E.category_catalog(Books(spark, root).main)


def entry_options(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return E.entry_options(E.category_catalog(b.main), b.category_taxonomy)


def mirror_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return E.mirror_reconciliation(b.entries, b.payroll, b.main)


def entries_page(spark: SparkSession, root: str, year=None, month=None, role: str = "sale") -> DataFrame:
    """The entry page in long form: section entry (the filtered list), totals, years, description and detail options."""
    b = Books(spark, root)
    listed = E.list_entries(b.entries, year, month, role)
    cols = {"section": "string", "id": "bigint", "date": "date", "entry_type": "string", "category": "string",
            "description": "string", "amount": "decimal(28,2)", "year": "int", "options": "array<string>"}

    def shape(df, section, **given):
        exprs = []
        for c, t in cols.items():
            if c == "section":
                exprs.append(F.lit(section).alias(c))
            elif c in given:
                exprs.append(given[c].cast(t).alias(c))
            elif c in df.columns:
                exprs.append(F.col(c).cast(t).alias(c))
            else:
                exprs.append(F.lit(None).cast(t).alias(c))
        return df.select(*exprs)

    totals = E.entry_totals(b.entries, year, month, role)
    parts = [
        shape(listed, "entry", amount=F.col("balance")),
        shape(totals, "total", entry_type=F.lit("income"), amount=F.col("income")),
        shape(totals, "total", entry_type=F.lit("expense"), amount=F.col("expense")),
        shape(E.available_years(b.entries), "year"),
        shape(E.entry_options(E.category_catalog(b.main), b.category_taxonomy), "option",
              options=F.col("descriptions")),
        shape(E.entry_detail_options(b.category_taxonomy), "detail", options=F.col("details")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delete_entries(spark: SparkSession, root: str, requests: DataFrame, role: str = "sale",
                   as_of=D.DELETE_AS_OF, out: str | None = None) -> DataFrame:
    """Delete the requested ids; publish entries, payroll and main after deletion together.

    Returns the outcome per requested id.  The outcomes are written with the tables, so the
    returned frame reads the committed result rather than recomputing it.
    """
    b = Books(spark, root)
    out = out or work_dir(spark, "delete_entries")
    checkpoint_root(spark)
    outcomes, entries_after, payroll_after, main_after = E.delete_entries(
        b.entries, b.payroll, b.main, requests, role, as_of, materialize=True)
    store.commit_batch(spark, out, run_id(), {
        "outcomes": outcomes, "entries": entries_after, "payroll_history": payroll_after,
        "checking_account_main": main_after})
    return store.latest_committed(spark, out, "outcomes", "id bigint, outcome string")


def delete_entries_from(spark: SparkSession, books: BooksVersion, requests: DataFrame, role: str = "sale",
                        as_of=D.DELETE_AS_OF) -> BooksVersion:
    """Delete the requested ids from a version of the books, mirrors included; returns the next version.

    Its ``deletions`` table says what became of each requested id.
    """
    b = Books(spark, books)
    checkpoint_root(spark)
    outcomes, entries_after, payroll_after, main_after = E.delete_entries(
        b.entries, b.payroll, b.main, requests, role, as_of, materialize=True)
    return commit(spark, books, append={"deletions": outcomes}, replace={
        "entries": entries_after, "payroll_history": payroll_after, "checking_account_main": main_after})


def retract_mirrors(spark: SparkSession, root: str, deleted: DataFrame, out: str | None = None) -> DataFrame:
    """Remove one mirror per deleted entry; publish both ledgers and the report together."""
    b = Books(spark, root)
    out = out or work_dir(spark, "retract_mirrors")
    checkpoint_root(spark)
    report, payroll_after, main_after = E.retract_mirrors(deleted, b.payroll, b.main, materialize=True)
    store.commit_batch(spark, out, run_id(), {
        "report": report, "payroll_history": payroll_after, "checking_account_main": main_after})
    return store.latest_committed(
        spark, out, "report",
        "target string, date date, category string, description string, type string, amount decimal(18,2), "
        "requested bigint, present bigint, removed bigint")


def add_manual_entries(spark: SparkSession, root: str, forms: DataFrame, as_of=D.ENTRY_AS_OF,
                       out: str | None = None, order_col: str = "seq") -> DataFrame:
    """Append typed-in entries and their mirrors as one committed batch; return the new entries."""
    b = Books(spark, root)
    out = out or work_dir(spark, "add_manual_entries")
    new, pay, chk = E.add_manual_entries(b.entries, forms, as_of, order_col)
    batch = run_id()
    store.commit_batch(spark, out, batch, {"entries": new, "payroll_history": pay.select(
        *[F.col(c) if c in pay.columns else F.lit(None).cast(PAYROLL[c].dataType).alias(c) for c in PAYROLL.names]),
        "checking_account_main": chk.select(*CHECKING.names)})
    return store.latest_committed(spark, out, "entries", ENTRIES)


def late_entries(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return E.late_entries(Books(spark, root).entries, days)


def entry_detail_options(spark: SparkSession, root: str) -> DataFrame:
    return E.entry_detail_options(Books(spark, root).category_taxonomy)
