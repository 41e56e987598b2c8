"""Loading jobs: tab-separated dumps and Parquet folders written under older layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import OVERALL_BUDGETS, TABLES
from ledgerline.session import run_id, work_dir
from ledgerline.sources import store
from ledgerline.sources.delimited import read_dump, read_evolved

DUMP_TABLES = ["checking_account_main", "checking_account_secondary", "credit_card_account", "employee_profiles",
               "payroll_history"]


def load_ledger_dump(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load ``folder/<table>`` dumps of the five ledger tables and publish them together.

    Each dump is parsed once and written partitioned by ``loaded``: lines with the wrong
    number of fields land in ``loaded=false`` instead of the table.  Returns the loaded
    employee profiles.
    """
    out = out or work_dir(spark, "load_ledger_dump")
    tables = {name: read_dump(spark, f"{folder}/{name}", TABLES[name]) for name in DUMP_TABLES}
    store.commit_batch(spark, out, run_id(), tables, partition_by={name: ["loaded"] for name in DUMP_TABLES})
    return loaded_table(spark, out, "employee_profiles")


def loaded_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The loaded rows of a published dump table (malformed lines excluded by partition pruning)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    schema = T.StructType([*TABLES[name].fields, T.StructField("loaded", T.BooleanType())])
    return store.latest_committed(spark, out, name, schema).filter(F.col("loaded")).drop("loaded")


def read_evolved_overall_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Overall budgets from files of both layouts, read once with the current four columns."""
    return read_evolved(spark, folder, OVERALL_BUDGETS).select("id", "month", "amount", "description")
