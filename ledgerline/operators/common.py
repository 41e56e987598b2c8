"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.schemas import MONEY_SUM


def between_dates(c, start, end) -> Column:
    """Inclusive date range; ``start``/``end`` are 'yyyy-MM-dd' strings or dates."""
    col = F.col(c) if isinstance(c, str) else c
    return col.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def zero_sum(c) -> Column:
    """Sum that is 0 (not NULL) when nothing was summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def with_positions(df: DataFrame, order_cols: list, name: str = "position") -> DataFrame:
    """Number the rows 1..n in ``order_cols`` order without pulling them into one task.

    The rows are range-partitioned and sorted on the order columns; each row's position is
    its offset inside its partition plus the row count of all earlier partitions.  Only the
    per-partition counts (one row per partition) are combined globally.  ``order_cols``
    must order the rows totally (end with a unique key) so reruns give the same numbers.

    The partitioned rows are checkpointed (to the shared checkpoint folder) before they are
    counted: range bounds come from sampling, and two separate evaluations could draw
    different bounds, so counts and rows must come from one materialisation.
    """
    from ledgerline.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_offset", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_before")
    out = tagged.join(F.broadcast(before), "_part").withColumn(
        name, (F.col("_before") + F.col("_offset") + 1).cast("long")
    )
    return out.drop("_mid", "_part", "_offset", "_before")


def rank_rows(df: DataFrame, order_cols: list, name: str = "rank") -> DataFrame:
    """1-based rank for a result that is already small (a top-k or a handful of rows)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
