"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators import categorise as C
from ledgerline.operators import payments as P
from ledgerline.operators import quality as Q
from ledgerline.plans import defaults as D
from ledgerline.schemas import CHECKING
from ledgerline.session import checkpoint_root, run_id, work_dir
from ledgerline.sources import store
from ledgerline.sources.tables import Books


def integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return Q.integrity_violations({name: getattr(b, name) for name in Q.KEYED_TABLES}, b.payroll)


def category_collisions(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    cats = (b.main.select("category").unionByName(b.secondary.select("category"))
            .unionByName(b.card.select("category")).unionByName(b.entries.select("category"))
            .unionByName(b.budgets.select("category")))
    return Q.category_collisions(cats)


def approx_category_catalog_size(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_category_catalog_size(Books(spark, root).main)


def approx_top_vendors(spark: SparkSession, root: str) -> DataFrame:
    return Q.top_vendors(Books(spark, root).card)


def internal_movements_check(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return Q.internal_movements(b.main, b.secondary, b.card)


def vendor_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    return Q.vendor_spend_by_month(Books(spark, root).card)


def cash_position(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return P.cash_position(b.main, b.secondary, b.card)


def double_payments(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return P.double_payments(b.main, b.card)


def categorise_transactions(spark: SparkSession, root: str, before=D.LEARN_BEFORE, out: str | None = None) -> DataFrame:
    """Suggest a category for every description of the operating account, learned from rows dated before ``before``.

    Publishes the account with missing categories filled in, and the suggestions, under ``out``;
    returns the suggestions.
    """
    checkpoint_root(spark)
    main, out = Books(spark, root).main, out or work_dir(spark, "categorise_transactions")
    suggested = C.suggest_categories(main.select("description"), main.where(F.col("date") < F.lit(before).cast("date"))).checkpoint()
    store.commit_batch(spark, out, run_id(), {"suggestions": suggested, "checking_account_main": C.fill_categories(main, suggested).select(*CHECKING.names)})
    return store.latest_committed(spark, out, "suggestions", "description string, category string")
