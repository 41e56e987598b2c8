"""Reading the stored tables of a books folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import TABLES
from ledgerline.sources.versions import BooksVersion


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str | BooksVersion, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference, so types are stable)."""
    paths = root.paths(name) if isinstance(root, BooksVersion) else [table_path(root, name)]
    return spark.read.schema(TABLES[name]).parquet(*paths)


class Books:
    """Lazy access to the tables of one books folder or version: ``Books(spark, root).entries``."""

    def __init__(self, spark: SparkSession, root: str | BooksVersion):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    @property
    def main(self) -> DataFrame:
        return read_table(self.spark, self.root, "checking_account_main")

    @property
    def secondary(self) -> DataFrame:
        return read_table(self.spark, self.root, "checking_account_secondary")

    @property
    def card(self) -> DataFrame:
        return read_table(self.spark, self.root, "credit_card_account")

    @property
    def payroll(self) -> DataFrame:
        return read_table(self.spark, self.root, "payroll_history")

    @property
    def employees(self) -> DataFrame:
        return read_table(self.spark, self.root, "employee_profiles")
