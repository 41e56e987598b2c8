"""Versioned books: jobs see what the last one left, and of two writers of one version one wins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import entries as E
from ledgerline.plans import entries, reports
from ledgerline.session import work_dir
from ledgerline.sources import versions
from ledgerline.sources.tables import Books
from tests import builders as T


@pytest.fixture()
def home(spark):
    return work_dir(spark, "test_versions")


def _small_books(spark, folder):
    """Two stored entries with their bank rows; every other table is empty."""
    from ledgerline.schemas import TABLES
    rows = {"entries": [{"id": i, "date": T.d("2024-03-05"), "entry_type": "expense", "category": "COGS", "description": f"item {i}",
                         "staff_name": "Admin", "balance": T.m(10 * i)} for i in (1, 2)]}
    rows["checking_account_main"] = [{"date": e["date"], "transaction_id": f"TX-{e['id']}", "description": e["description"],
                                      "category": "COGS", "type": "Debit", "amount": e["balance"], "balance": T.m(0)} for e in rows["entries"]]
    for name, schema in TABLES.items():
        T.table(spark, schema, rows.get(name, [])).write.parquet(f"{folder}/{name}.parquet")


def test_every_job_reads_a_version_like_a_folder(spark, data_dir, home):
    root = f"{data_dir}/sf0.001"
    start = versions.open_books(spark, home, root)
    assert reports.financial_summary(spark, start).collect() == reports.financial_summary(spark, root).collect()
    ids = Books(spark, root).entries.where("id % 2 = 0").select("id")
    later = entries.delete_entries_from(spark, start, ids, role="admin")
    assert entries.list_entries(spark, later, role="admin").where("id % 2 = 0").count() == 0
    assert Books(spark, later).entries.count() == Books(spark, root).entries.where("id % 2 = 1").count()
    assert Books(spark, versions.open_books(spark, home, number=0, root=root)).entries.count() == Books(spark, root).entries.count()


def test_one_of_two_writers_wins(spark, data_dir, home):
    start = versions.open_books(spark, home, f"{data_dir}/sf0.001")
    row = Books(spark, start).entries.limit(1)
    won = versions.commit(spark, start, append={"entries": row})
    with pytest.raises(versions.VersionConflict):
        versions.commit(spark, start, replace={"entries": row})
    assert versions.open_books(spark, home) == won
    again = versions.commit(spark, won, replace={"entries": row})
    assert Books(spark, again).entries.count() == 1 and again.number == 2


def test_retraction_from_a_shuffled_ledger_is_exact(spark):
    """Rows are dealt at random on every evaluation, as after a lost task; exactly the chosen ones go."""
    rows = [{"date": T.d("2024-01-01"), "transaction_id": f"TX-{i % 7}" if i % 3 else None, "description": f"d{i % 5}", "category": "COGS",
             "type": "Debit", "amount": T.m(1), "balance": T.m(i % 11)} for i in range(2_000)]
    ledger = T.main(spark, rows).repartition(9).withColumn("order", F.rand()).repartition(7, "order").drop("order")
    quotas = spark.createDataFrame([("d0", 150), ("d1", 5_000), ("d2", 0)], "description string, removed long")
    first = F.coalesce(F.col("transaction_id").startswith("TX-"), F.lit(False))
    left = E.remove_first(ledger, quotas, ["description"], first)
    assert {r["description"]: r["count"] for r in left.groupBy("description").count().collect()} == {"d0": 250, "d2": 400, "d3": 400, "d4": 400}
    posted = sum(r["description"] == "d0" and r["transaction_id"] is not None for r in rows)
    assert left.where("description = 'd0' and transaction_id is not null").count() == posted - 150
    assert left.exceptAll(ledger).count() == 0
