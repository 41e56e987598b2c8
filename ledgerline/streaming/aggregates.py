"""Streaming aggregates: daily revenue, monthly cash flow and budget actuals.

There is no watermark on purpose: a late row (dated months back) must still update its day
or month, and the number of days, months and spend groups is small next to the rows, so
the state holds one row per group.  Each micro-batch publishes only the groups it changed, with
their totals so far.  A reader takes the newest row of each group; outdated rows go when pieces of
the table are merged.  A batch replayed after a restart is already committed and changes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.text import normalize_category, strip_ws
from ledgerline.operators.common import zero_sum
from ledgerline.schemas import CARD, CHECKING, ENTRIES, MONEY, MONEY_SUM, PAYROLL
from ledgerline.sources import store


def read_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def daily_revenue_state(main: DataFrame) -> DataFrame:
    """Signed sales revenue per day (category exactly 'Sales Revenue'); NULL dates are left out."""
    return (main.filter((F.col("category") == "Sales Revenue") & F.col("date").isNotNull())
            .groupBy("date").agg(F.sum("amount").cast(MONEY_SUM).alias("revenue")))


def monthly_cashflow_state(main: DataFrame, card: DataFrame, payroll: DataFrame) -> DataFrame:
    """Money in and out per calendar month over bank, card (minus |amount|) and payroll (minus |net pay|)."""
    rows = (main.select("date", F.col("amount").cast(MONEY).alias("amount"))
            .unionByName(card.select("date", (-F.abs("amount")).cast(MONEY).alias("amount")))
            .unionByName(payroll.select(F.col("pay_date").alias("date"), (-F.abs("net_pay")).cast(MONEY).alias("amount"))))
    return (rows.filter(F.col("date").isNotNull()).groupBy(F.trunc("date", "month").alias("month"))
            .agg(zero_sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("rev"),
                 F.abs(zero_sum(F.when(F.col("amount") < 0, F.col("amount")))).cast(MONEY_SUM).alias("exp")))


def spend_group_state(main: DataFrame, card: DataFrame, payroll: DataFrame, entries: DataFrame) -> DataFrame:
    """First-level spend groups kept signed in the state; the absolute value is taken when publishing.

    Every grouping key is non-NULL: a NULL category is kept as '' plus a ``cat_null`` flag,
    so it stays its own group.  (When a micro-batch has rows from only some sources, the
    empty branches of the union are pruned and the plan's nullability follows the remaining
    branch; keys that are never NULL keep the stored state consistent with any such plan.)
    """
    def trimmed(c):
        return F.coalesce(F.trim(F.col(c)), F.lit(""))

    def cat(c):
        return [F.coalesce(c, F.lit("")).alias("category"), c.isNull().alias("cat_null")]

    rows = (main.select(F.lit("main").alias("src"), *cat(F.col("category")), trimmed("description").alias("sub"),
                        F.lit("").alias("staff"), F.col("amount").cast(MONEY).alias("amount"))
            .unionByName(card.select(F.lit("card").alias("src"), *cat(F.col("category")), trimmed("vendor").alias("sub"),
                                     F.lit("").alias("staff"), F.col("amount").cast(MONEY).alias("amount")))
            .unionByName(payroll.select(F.lit("payroll").alias("src"), *cat(F.lit("Payroll")),
                                        trimmed("employee_name").alias("sub"), F.lit("").alias("staff"),
                                        F.col("total_business_cost").cast(MONEY).alias("amount")))
            .unionByName(entries.filter(F.col("entry_type") == "expense").select(
                F.lit("entries").alias("src"), *cat(F.col("category")), trimmed("description").alias("sub"),
                F.coalesce(F.col("staff_name"), F.lit("")).alias("staff"), F.col("balance").cast(MONEY).alias("amount"))))
    return rows.groupBy("src", "category", "cat_null", "sub", "staff").agg(F.sum("amount").alias("signed"))


GROUPS = {  # streamed table -> keys of its groups, and their columns
    "daily_revenue": (["date"], "date date, revenue decimal(28,2)"),
    "monthly_cashflow": (["month"], "month date, rev decimal(28,2), exp decimal(28,2)"),
    "budget_actuals": (["src", "category", "cat_null", "sub", "staff"],
                       "src string, category string, cat_null boolean, sub string, staff string, signed decimal(28,2)"),
}


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each group that was committed last (``_commit`` numbers the commits)."""
    values = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_commit").alias("_row")).select(*keys, "_row.*")


def finish_budget_actuals(groups: DataFrame) -> DataFrame:
    """Second level: |group sum| (0 for only NULLs) added up by budget category and stripped subcategory."""
    absolute = groups.withColumn("t", F.abs(F.coalesce(F.col("signed"), F.lit(0))))
    return absolute.groupBy(normalize_category("category").alias("category"), strip_ws("sub").alias("subcategory")).agg(
        F.sum("t").cast(MONEY_SUM).alias("actual"))


def start(writer, trigger: dict | None):
    """Start a stream writer.  With no ``trigger`` it consumes what is available and returns None;
    otherwise (e.g. ``{"processingTime": "1 minute"}``) it keeps running and the query is returned."""
    if trigger is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(**trigger).start()


def batch_name(spark, checkpoint: str, batch_id: int) -> str:
    """A name no other stream uses: the id that Spark wrote to this stream's checkpoint, and the batch's number.

    A batch replayed from the same checkpoint keeps its name.  A stream with a new checkpoint counts
    from 0 again, but under another id, so its batches aren't taken for ones already published.
    """
    stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"stream-{stream}-{batch_id:012d}"


def run_changes(state: DataFrame, out: str, name: str, checkpoint: str, trigger: dict | None = None):
    """Run ``state`` and add the groups that each batch changes to table ``name`` (see ``start`` for ``trigger``).

    A stream with a new checkpoint counts from nothing, so its first batch replaces the table.
    """
    spark, (keys, _) = state.sparkSession, GROUPS[name]

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        log, batch = store.history(spark, out), batch_name(spark, checkpoint, batch_id)
        stream = batch.rpartition("-")[0]
        rows = changed.withColumn("_commit", F.lit(log.number + 1).cast("long"))
        growth = store.Growth(rows, lambda r: newest(r, keys), whole=log.notes.get(name) != stream)
        store.commit_batch(spark, out, batch, {}, grown={name: growth}, notes={name: stream}, base=log)

    writer = state.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def stream_daily_revenue(spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None = None,
                         trigger: dict | None = None):
    return run_changes(daily_revenue_state(read_stream(spark, folder, CHECKING, max_files)), out, "daily_revenue",
                         checkpoint, trigger=trigger)


def stream_monthly_cashflow(spark: SparkSession, main_dir: str, card_dir: str, payroll_dir: str, out: str,
                            checkpoint: str, max_files: int | None = None, trigger: dict | None = None):
    state = monthly_cashflow_state(read_stream(spark, main_dir, CHECKING, max_files),
                                   read_stream(spark, card_dir, CARD, max_files),
                                   read_stream(spark, payroll_dir, PAYROLL, max_files))
    return run_changes(state, out, "monthly_cashflow", checkpoint, trigger=trigger)


def stream_budget_actuals(spark: SparkSession, main_dir: str, card_dir: str, payroll_dir: str, entries_dir: str,
                          out: str, checkpoint: str, max_files: int | None = None, trigger: dict | None = None):
    state = spend_group_state(read_stream(spark, main_dir, CHECKING, max_files),
                              read_stream(spark, card_dir, CARD, max_files),
                              read_stream(spark, payroll_dir, PAYROLL, max_files),
                              read_stream(spark, entries_dir, ENTRIES, max_files))
    return run_changes(state, out, "budget_actuals", checkpoint, trigger)


def current(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A streamed table as of its newest batch."""
    keys, columns = GROUPS[name]
    groups = newest(store.read_grown(spark, out, name, f"{columns}, _commit long"), keys).drop("_commit")
    return finish_budget_actuals(groups) if name == "budget_actuals" else groups
