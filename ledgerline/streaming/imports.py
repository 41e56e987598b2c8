"""Continuous import of entry files dropped into an inbox folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.plans.imports import import_lines_batch
from ledgerline.schemas import ENTRIES
from ledgerline.sources import store
from ledgerline.sources.entry_files import BINARY_SCHEMA, decode_entry_files
from ledgerline.streaming.aggregates import batch_name, start


def stream_import_entries(spark: SparkSession, inbox: str, root: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Import every file that has arrived in ``inbox`` since the last run, then stop (or keep
    running under ``trigger``, returning the query).

    Files are picked up oldest first.  Each micro-batch is imported exactly as a one-off
    import (de-duplicated against the stored entries and all earlier batches) and published
    under its stream's id and batch number; the stream's checkpoint records which files were taken, and a batch
    replayed after a crash finds its commit marker and adds nothing.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(inbox)

    def per_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded = decode_entry_files(batch_df).checkpoint()
        ok = decoded.filter(F.col("status") == "ok").drop("status")
        bad = decoded.filter(F.col("status") != "ok")
        import_lines_batch(spark, ok, root, out, batch_name(spark, checkpoint, batch_id), bad)

    return start(files.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint), trigger)


def imported_entries(spark: SparkSession, out: str) -> DataFrame:
    """Everything the stream has appended so far."""
    return store.read_committed(spark, out, "entries", ENTRIES).select(
        "date", "entry_type", "category", "description", "balance")
