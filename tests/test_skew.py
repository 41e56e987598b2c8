"""Hot keys: a key holding most rows is retracted exactly and is spread over salted buckets."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import entries as E
from ledgerline.schemas import CHECKING, ENTRIES, PAYROLL


def _hot_ledger(spark, copies: int, other: int):
    hot = (spark.range(copies).select(
        F.lit(date(2023, 1, 2)).alias("date"),
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("TX-"), F.col("id").cast("string"))).otherwise(F.lit("BANK")).alias("transaction_id"),
        F.lit("POS BATCH DEPOSIT").alias("description"), F.lit("Sales Revenue").alias("category"),
        F.lit("Credit").alias("type"), F.lit(Decimal("10.00")).cast("decimal(18,2)").alias("amount"),
        F.lit(Decimal("0.00")).cast("decimal(18,2)").alias("balance")))
    rest = (spark.range(other).select(
        F.date_add(F.lit(date(2023, 1, 1)), (F.col("id") % 300).cast("int")).alias("date"),
        F.lit(None).cast("string").alias("transaction_id"), F.concat(F.lit("item "), F.col("id").cast("string")).alias("description"),
        F.lit("COGS").alias("category"), F.lit("Debit").alias("type"),
        (F.col("id") % 97).cast("decimal(18,2)").alias("amount"), F.lit(None).cast("decimal(18,2)").alias("balance")))
    return spark.createDataFrame(hot.unionByName(rest).repartition(8).rdd, CHECKING)


def test_hot_key_retraction_is_exact(spark):
    copies, deleted_n = 60_000, 40_000
    main = _hot_ledger(spark, copies, 5_000)
    deleted = spark.createDataFrame(
        spark.range(deleted_n).select(
            F.col("id"), F.lit(date(2023, 1, 2)).alias("date"), F.lit("income").alias("entry_type"),
            F.lit("Sales Revenue").alias("category"), F.lit("POS BATCH DEPOSIT").alias("description"),
            F.lit(None).cast("string").alias("details"), F.lit("Admin").alias("staff_name"),
            F.lit(Decimal("10.00")).cast("decimal(18,2)").alias("balance"),
            F.lit(None).cast("timestamp_ntz").alias("created_at")).rdd, ENTRIES)
    report, _, after = E.retract_mirrors(deleted, spark.createDataFrame([], PAYROLL), main)
    r = report.first()
    assert (r["requested"], r["present"], r["removed"]) == (deleted_n, copies, deleted_n)
    hot = after.filter(F.col("description") == "POS BATCH DEPOSIT")
    assert hot.count() == copies - deleted_n
    assert hot.filter(F.col("transaction_id").startswith("TX-")).count() == 0
    assert after.filter(F.col("description") != "POS BATCH DEPOSIT").count() == 5_000
