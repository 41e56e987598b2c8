"""Even shards that keep linked documents together, by balanced label propagation in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.stored import stored
from ledgerline.operators.common import with_positions

HOT = 1000  # a group with more than this fraction of all links is spread over tasks
SALTS = 64


def _salted(links: DataFrame) -> DataFrame:
    """``links(doc_id, group, salt, salts)``: the distinct links of groups with more than one, ready for joins.

    A group that holds over 1/HOT of all links has ``SALTS`` salts, so that joins on group and salt spread it
    over as many tasks.  There are fewer than HOT such groups, whatever the input, so they can be broadcast.
    """
    counts = stored(links.where("group is not null").groupBy("group").agg(F.count("*").alias("n")).where("n > 1"), "groups")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    groups = counts.select("group", F.when(F.col("n") * HOT > total, SALTS).otherwise(1).alias("salts"))
    hot = F.broadcast(groups.where("salts > 1"))
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("salts", F.lit(1))).cast("int")
    salted = links.where("doc_id is not null").join(hot, "group", "left").select("doc_id", "group", salt.alias("salt"))
    return stored(salted.join(_each_salt(groups), ["group", "salt"]).distinct(), "links")


def _each_salt(groups: DataFrame) -> DataFrame:
    """A row of ``groups(group, salts, ...)`` for each of its salts."""
    return groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))


def _even(labelled: DataFrame, shards: int, rows: int) -> DataFrame:
    """Cut the order of label, group and doc_id into ``shards`` ranges whose row counts are at most one apart."""
    ordered = with_positions(labelled, ["label", "pull", "doc_id"], "position").withColumn("position", F.col("position") - 1)
    return (ordered.withColumn("shard", F.expr(f"cast(position * {shards} div {rows} as int)"))
            .withColumn("slot", F.expr(f"position - (cast(shard as bigint) * {rows} + {shards - 1}) div {shards}"))
            .drop("label", "pull", "position"))


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int = 24, rounds: int = 2) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard, gapless from 0).

    ``links(doc_id, group)`` names the groups each document belongs to; documents that share a
    group are neighbours.  Documents start in shards by hash.  In each round a group pulls its
    members towards the shard that holds most of them (the lowest of equals), a document follows
    the strongest pull, and the quotas then even the shards out: in the order of pulled shard and
    group, every shard takes an equal range of rows.  So a group stays whole unless the end of a
    range cuts it, and one too large for a shard fills neighbouring ones.

    Row counts differ by at most one.  A group is counted per task first and never gathered; one that holds
    many of the rows is spread over tasks.  Rows with a null doc_id or group have no neighbours; repeated rows are each placed.  Existing
    columns named shard, slot, label, pull or position are replaced.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot", "label", "pull", "position")]
    placed = stored(docs.select(*names, F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")), "placed")
    rows = placed.count()
    if not rows:
        return placed.withColumn("slot", F.lit(0).cast("long"))
    links = _salted(links.select("doc_id", "group"))
    for _ in range(rounds):
        held = links.join(placed.select("doc_id", "shard"), "doc_id").groupBy("group", "salts", "shard").agg(F.count("*").alias("n"))
        towards = held.groupBy("group", "salts").agg(F.max(F.struct("n", (-F.col("shard")).alias("low"))).alias("most"))
        pulled = (links.drop("salts").join(_each_salt(towards), ["group", "salt"]).groupBy("doc_id")
                  .agg(F.max(F.struct("most.n", "most.low", "group")).alias("pull"))
                  .select(F.col("doc_id").alias("_doc"), (-F.col("pull.low")).alias("label"), F.col("pull.group").alias("pull")))
        moved = placed.join(pulled, F.col("doc_id") == F.col("_doc"), "left").select(
            *names, F.coalesce("label", "shard").alias("label"), "pull")
        placed = stored(_even(moved, shards, rows), "placed")
    return placed


def cut_groups(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``(group, shards)`` for the groups whose documents stand in more than one shard."""
    return (links.join(placed.select("doc_id", "shard"), "doc_id").groupBy("group")
            .agg(F.count_distinct("shard").alias("shards")).where("shards > 1"))
