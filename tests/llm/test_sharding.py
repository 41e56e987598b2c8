"""A text that a third of all documents share is dealt over many tasks and still fills neighbouring shards."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.llm import sharding


def test_a_group_with_a_third_of_all_rows_is_spread(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, -1).otherwise(F.expr("id div 9")).alias("group"))
    links = sharding._salted(docs)
    assert links.count() == 6000 - links.where("group is null").count() == 6000
    held = links.groupBy("group", "salt").count().agg(F.max("count")).first()[0]
    assert held < 2 * 2000 / sharding.SALTS
    placed = sharding.balanced_shards(docs, docs, shards=6).cache()
    assert {r["count"] for r in placed.groupBy("shard").count().collect()} == {1000}
    cut = {r["group"]: r["shards"] for r in sharding.cut_groups(placed, docs).collect()}
    assert 2 <= cut.pop(-1) <= 3 and len(cut) <= 5
