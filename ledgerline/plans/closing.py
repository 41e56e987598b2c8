"""Closing the books: import, correct, publish and report, each step on what the last one left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators.ledger import exclude_internal
from ledgerline.plans.entries import delete_entries_from
from ledgerline.plans.imports import import_files_into
from ledgerline.plans.publish import publish_ledger_snapshot
from ledgerline.schemas import MONEY_SUM
from ledgerline.session import work_dir
from ledgerline.sources.tables import Books
from ledgerline.sources.versions import open_books


def category_movements(ledger: DataFrame) -> DataFrame:
    """Movements and their signed total per month and category of a ledger; internal transfers are left out.

    Categories count as one when they differ in case or outer spaces.  Rows without a date or a
    category are left out; a total is NULL when no movement has an amount.
    """
    rows = exclude_internal(ledger).where("date is not null")
    return rows.groupBy(F.date_format("date", "yyyy-MM").alias("month"), F.upper(F.trim("category")).alias("category")).agg(
        F.count(F.lit(1)).alias("movements"), F.sum("amount").cast(MONEY_SUM).alias("total"))


def close_books(spark: SparkSession, inbox: str, root: str, home: str | None = None, month: str = "2024-03") -> DataFrame:
    """Import the files in ``inbox``, delete the entries dated in ``month``, publish the ledger and report from it.

    ``home`` keeps the versions of the books that start from the tables in ``root``; by default it is
    a new folder.  The deletion sees the entries just imported, the snapshot holds the ledgers
    without the deleted entries' mirrors, and the report reads the snapshot alone.
    """
    books = open_books(spark, home or work_dir(spark, "close_books"), root)
    books = import_files_into(spark, inbox, books)
    start = F.lit(f"{month}-01").cast("date")
    wrong = Books(spark, books).entries.where(F.col("date").between(start, F.last_day(start))).select("id")
    books = delete_entries_from(spark, books, wrong, role="admin")
    return category_movements(publish_ledger_snapshot(spark, books))
