"""Streams resume from their checkpoint without double counting and equal the batch result."""

from __future__ import annotations

import glob
import os
import shutil
from datetime import date
from decimal import Decimal

from ledgerline.operators import reports as R
from ledgerline.operators.entries import post_to_payroll
from ledgerline.schemas import CHECKING, ENTRIES
from ledgerline.session import work_dir
from ledgerline.streaming import aggregates as A
from ledgerline.streaming import mirrors as M
from tests.conftest import sorted_rows


def _drop(spark, rows, schema, staging: str, inbox: str, name: str):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{staging}/{name}")
    for i, f in enumerate(sorted(glob.glob(f"{staging}/{name}/*.parquet"))):
        shutil.copy(f, os.path.join(inbox, f"{name}-{i}.parquet"))


def _main_row(day, category, amount):
    return (day, None, "x", category, "Credit", None if amount is None else Decimal(amount), None)


def test_daily_revenue_stream_resumes_without_double_counting(spark, tmp_path):
    inbox, staging = str(tmp_path / "inbox"), str(tmp_path / "staging")
    os.makedirs(inbox)
    out, ckpt = work_dir(spark, "stream-test"), work_dir(spark, "stream-test-ckpt")
    first = [_main_row(date(2023, 5, 1), "Sales Revenue", "10.00"), _main_row(date(2023, 5, 1), "sales revenue", "99.00"),
             _main_row(None, "Sales Revenue", "5.00")]
    late = [_main_row(date(2023, 5, 1), "Sales Revenue", "2.50"), _main_row(date(2022, 1, 9), "Sales Revenue", None),
            _main_row(date(2023, 6, 2), "Sales Revenue", "-1.00")]
    _drop(spark, first, CHECKING, staging, inbox, "a")
    A.stream_daily_revenue(spark, inbox, out, ckpt)
    _drop(spark, late, CHECKING, staging, inbox, "b")
    A.stream_daily_revenue(spark, inbox, out, ckpt)
    A.stream_daily_revenue(spark, inbox, out, ckpt)
    got = A.current(spark, out, "daily_revenue")
    batch = R.daily_revenue(spark.createDataFrame(first + late, CHECKING), "1900-01-01", "2999-12-31")
    assert sorted_rows(got.collect()) == sorted_rows(batch.collect())
    assert sorted_rows(got.collect()) == sorted_rows([(date(2022, 1, 9), None), (date(2023, 5, 1), Decimal("12.50")),
                                                      (date(2023, 6, 2), Decimal("-1.00"))])


def test_posting_reads_the_account_once_per_batch(spark, tmp_path):
    inbox, staging = str(tmp_path / "inbox"), str(tmp_path / "staging")
    os.makedirs(inbox)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(date(2023, 1, 1), None, "beans", "COGS", "Debit", Decimal(i), None) for i in range(1, 6)]
    main = spark.createDataFrame(rows, CHECKING).mapInArrow(counted, CHECKING)
    _drop(spark, [(i, date(2023, 1, 1), "expense", "COGS", "beans", None, None, Decimal(i), None) for i in range(4, 8)],
          ENTRIES, staging, inbox, "a")
    out = work_dir(spark, "post-once")
    M.stream_post_entries(spark, inbox, main, out, work_dir(spark, "post-once-ckpt"))
    assert {r["id"]: r["target"] for r in M.posted_targets(spark, out).collect()} == {
        4: "skipped", 5: "skipped", 6: "checking", 7: "checking"}
    assert read.value == len(rows)


def test_stream_keeps_running_under_a_trigger(spark, tmp_path):
    inbox, staging = str(tmp_path / "inbox"), str(tmp_path / "staging")
    os.makedirs(inbox)
    out, ckpt = work_dir(spark, "trigger-test"), work_dir(spark, "trigger-test-ckpt")
    _drop(spark, [_main_row(date(2023, 7, 1), "Sales Revenue", "3.00")], CHECKING, staging, inbox, "a")
    query = A.stream_daily_revenue(spark, inbox, out, ckpt, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        _drop(spark, [_main_row(date(2023, 7, 1), "Sales Revenue", "4.00")], CHECKING, staging, inbox, "b")
        query.processAllAvailable()
    finally:
        query.stop()
    got = A.current(spark, out, "daily_revenue").collect()
    assert [(r["date"], r["revenue"]) for r in got] == [(date(2023, 7, 1), Decimal("7.00"))]


def _upload(folder: str, name: str, description: str) -> None:
    """An upload made up for the test."""
    with open(os.path.join(folder, name), "w") as out:
        out.write(f"date,category,description,amount,type\n2024-05-01,COGS,{description},12.00,expense\n")
