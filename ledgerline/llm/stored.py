"""Intermediate tables under the session's shared checkpoint folder, and joins that spare the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.session import work_dir

BROADCAST_ROWS = 500_000
KEY = "__details_doc_id"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then start from files that every executor can read: a lost executor costs its
    running tasks, not the steps before them, and nothing is computed twice.
    """
    path = f"{work_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """Mark a stored table of few narrow rows for broadcast; beyond ``BROADCAST_ROWS`` Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_details(docs: DataFrame, details: DataFrame, all_docs: bool = True) -> DataFrame:
    """Join ``docs(doc_id, ...)`` with a stored table of one row per document, ``details(_doc, ...)``.

    While few documents have details, only their texts are shuffled: the rest are told apart by
    their ids alone.  Beyond that it is an ordinary join.  Without ``all_docs``, documents without
    details are left out.
    """
    details = details.withColumnRenamed("_doc", KEY)
    ids, same = details.select(KEY), F.col("doc_id").cast("long") == F.col(KEY)
    if ids.count() > BROADCAST_ROWS:
        return docs.join(details, same, "left" if all_docs else "inner").drop(KEY)
    found = docs.join(F.broadcast(ids), same, "left_semi").join(details, same).drop(KEY)
    rest = docs.join(F.broadcast(ids), same, "left_anti")
    return found.unionByName(rest, allowMissingColumns=True) if all_docs else found


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't in ``ids(doc_id)``, with all their columns."""
    drop = stored(ids.select(F.col("doc_id").cast("long").alias(KEY)).distinct(), "dropped")
    return docs.join(small(drop), F.col("doc_id").cast("long") == F.col(KEY), "left_anti")
