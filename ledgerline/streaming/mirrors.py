"""Posting ledger mirrors for entries as they are added, exactly once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators.entries import CHECKING_KEY, checking_mirrors, keys_present, post_to_payroll, posts_to_payroll
from ledgerline.schemas import CHECKING, ENTRIES, PAYROLL
from ledgerline.sources import store
from ledgerline.streaming.aggregates import batch_name, start


def mirror_targets(entries: DataFrame, main: DataFrame) -> DataFrame:
    """(id, target): payroll, checking, or skipped for an import whose equal row main already holds."""
    m = checking_mirrors(entries)
    imp = m.filter(F.col("_import"))
    dup = imp.join(keys_present(main, imp, CHECKING_KEY), CHECKING_KEY, "left_semi").select("id", F.lit(True).alias("_dup"))
    tagged = entries.select("id", posts_to_payroll().alias("_pay")).join(dup, "id", "left")
    return tagged.select("id", F.when(F.col("_pay"), F.lit("payroll"))
                         .when(F.col("_dup").isNotNull(), F.lit("skipped")).otherwise(F.lit("checking")).alias("target"))


def stream_post_entries(spark: SparkSession, entries_dir: str, main: DataFrame, out: str, checkpoint: str,
                        max_files: int | None = None, trigger: dict | None = None):
    """Post mirrors for every entry file that arrives in ``entries_dir``.

    ``main`` is the operating account as given (mirrors this job adds are not consulted).
    Each micro-batch publishes its payroll mirrors, checking mirrors and per-entry targets
    under the batch id; a batch replayed after a restart is already committed and is skipped.
    """
    reader = spark.readStream.schema(ENTRIES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    stream = reader.parquet(entries_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        if name in store.committed(spark, out):
            return
        batch = batch.checkpoint()
        targets = mirror_targets(batch, main).checkpoint()  # read twice below; the account is searched once
        pay = post_to_payroll(batch)
        pay = pay.select(*[F.col(c) if c in pay.columns else F.lit(None).cast(PAYROLL[c].dataType).alias(c)
                           for c in PAYROLL.names])
        chk = checking_mirrors(batch).join(targets.filter(F.col("target") == "checking"), "id", "left_semi")
        store.commit_batch(spark, out, name, {"targets": targets, "payroll_history": pay,
                                              "checking_account_main": chk.select(*CHECKING.names)})

    return start(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint), trigger)


def posted_targets(spark: SparkSession, out: str) -> DataFrame:
    return store.read_committed(spark, out, "targets", "id bigint, target string")
