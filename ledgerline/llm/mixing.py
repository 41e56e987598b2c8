"""Mixing sources to target weights as a fair queue, in DataFrame functions throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.stored import stored

PIECES = 1024


def source_targets(sizes: DataFrame, weights: DataFrame, budget: int, repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes(source, source_size)`` and ``weights(source, weight)``.

    The sources share ``budget`` by weight, but none gets more than ``repeats`` times its size; what
    is over goes to the others by weight again, until none is above.  That ends at one level, target
    words per unit of weight, for all sources below their limit.  With the sources in order of the
    level at which they reach their limit, the level is found from running sums.  A source without a
    weight gets nothing.  One row per source goes through one task; documents never do.
    """
    limits = sizes.join(weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")), "left")
    limits = limits.select("source", "source_size", F.when(F.col("weight") > 0, F.col("weight")).cast("double").alias("weight"))
    limits = limits.withColumn("most", F.when(F.col("weight") > 0, F.col("source_size") * float(repeats)).otherwise(0.0))
    order = Window.orderBy(F.col("most") / F.col("weight"), "source")
    left = float(budget) - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    levels = limits.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("level", level).select("source", "source_size", F.coalesce(
        F.least("most", F.col("weight") * F.col("level")), "most").alias("target"))


def fair_queue(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``docs(doc_id, source, size)`` with ``source_size``, ``target``, ``served`` and ``turn``.

    Each source's documents stand in a shuffled order, the same on every run; ``served`` is the
    source's words up to and including the document and ``turn`` the document's hash.  The order is
    cut into ``PIECES`` pieces by hash, which are summed up first, so that a source holding most of
    all documents is still spread over many tasks.
    """
    turn = F.xxhash64("doc_id", "size")
    dealt = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")).select(
        "*", turn.alias("turn"), F.pmod(turn, F.lit(PIECES)).cast("int").alias("piece"))
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = dealt.groupBy("source", "piece").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("_source"), F.col("piece").alias("_piece"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    pieces = pieces.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    inside = Window.partitionBy("source", "piece").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumn("inside", F.sum("size").over(inside))
    return summed.join(pieces, F.col("source").eqNullSafe(F.col("_source")) & (F.col("piece") == F.col("_piece"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("before") + F.col("inside")).alias("served"), "turn")


def mix_sources(docs: DataFrame, weights: DataFrame, repeats: int = 3, budget: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs(doc_id, source, size)`` so that sources fill ``budget`` words by ``weights(source, weight)``.

    Returns ``(mix, taken)``.  ``mix`` is the training order: one row per document and pass, with its
    ``finish``.  ``taken`` has one row per document with ``times``, how often the mix takes it (0 to
    ``repeats``), its source's size and its source's target.  The budget is by default all words.

    A document's virtual finish time is the words its source has served by then, earlier passes
    included, divided by the source's target: a source reaches its target at time 1.  All passes are
    sorted by finish time over the whole cluster, and the queue ends where the budget is used up, so
    every source comes within about a document of its target.

    A null source is one of its own; a null or zero size takes no words.  Repeated rows are each
    queued.  Other columns of ``docs`` aren't carried along.
    """
    docs = stored(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")), "sized")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = budget if budget is not None else docs.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    queue = stored(fair_queue(docs, source_targets(sizes, weights, budget, repeats)), "queue")

    passes = queue.where("size > 0 and target > 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("pass"))
    finish = lambda n: (n * F.col("source_size") + F.col("served")) / F.col("target")
    turns = ["finish", "turn", "doc_id", "pass"]
    ordered = stored(passes.select("doc_id", "source", "size", "pass", "turn", finish(F.col("pass")).alias("finish")).orderBy(*turns)
                     .withColumn("part", F.spark_partition_id()), "mix")
    end, fits = _end_of_budget(ordered, turns, budget), lambda *turn: F.lit(True)
    if end:
        last = F.struct(*[F.lit(end[c]).cast(ordered.schema[c].dataType).alias(c) for c in turns])
        fits = lambda *turn: F.struct(*[F.lit(v).alias(c) if isinstance(v, int) else v.alias(c) for c, v in zip(turns, turn)]) < last
    times = [fits(finish(F.lit(n)), F.col("turn"), F.col("doc_id"), n).cast("int") for n in range(repeats)]
    served = F.when((F.col("size") > 0) & (F.col("target") > 0), sum(times[1:], times[0])).otherwise(0)
    return (ordered.where(fits(*map(F.col, turns))).select("doc_id", "source", "size", "pass", "finish"),
            queue.select("doc_id", "source", "size", "source_size", "target", served.alias("times")))


def _end_of_budget(ordered: DataFrame, turns: list[str], budget: int):
    """The first row of the sorted queue that no longer fits the budget, or None if all do.

    Whole parts are summed up first; only the part in which the budget ends is looked at row by row.
    """
    run = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = ordered.groupBy("part").agg(F.sum("size").alias("words")).withColumn("so_far", F.sum("words").over(run))
    part = parts.where(F.col("so_far") > budget).orderBy("part").first()
    if part is None:
        return None
    inside = Window.partitionBy("part").orderBy(*turns).rowsBetween(Window.unboundedPreceding, 0)
    rest = ordered.where(F.col("part") == part["part"]).withColumn("words", F.sum("size").over(inside))
    return rest.where(F.col("words") > budget - part["so_far"] + part["words"]).orderBy(*turns).first()
