"""Packing token sequences: best-fit within tasks, then merging what stayed underfull."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ledgerline.llm.stored import stored
from ledgerline.llm.tokens import word_tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PASSED_ON = 20


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = 2048, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids plus an end id, cut only where longer than ``limit``.

    ``ids_crc32`` covers the piece's ids as little-endian 32-bit integers.  A null or empty text is
    the end id alone.  Rows with a null or repeated doc_id are cut like any others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode_all
        for batch in batches:
            out: list[tuple] = []
            texts = (text.as_py() for text in batch.column(1))
            for doc, found in zip(batch.column(0).to_pylist(), encode(texts)):
                ids = np.append(found.astype("<u4"), np.uint32(end_id))
                out += [(doc, i // limit, i, len(part := ids[i: i + limit]), zlib.crc32(part.tobytes()))
                        for i in range(0, len(ids), limit)]
            columns = list(zip(*out)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def best_fit(sizes: np.ndarray, limit: int) -> list[list[int]]:
    """Item numbers per bin: items from large to small, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    rooms: list[int] = []
    open_bins: dict[int, list[int]] = {}
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(rooms, size)
        if at == len(rooms):
            bins.append([])
            room, chosen = limit, len(bins) - 1
        else:
            room = rooms[at]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
        bins[chosen].append(item)
        if left := room - size:
            if left not in open_bins:
                insort(rooms, left)
            open_bins.setdefault(left, []).append(chosen)
    return bins


def _merge_bins(bins: DataFrame, limit: int, nearly_full: float) -> DataFrame:
    """Best-fit the ``(size, members)`` rows of each partition into fewer, fuller ones.

    ``open`` marks the ``PASSED_ON`` emptiest of each partition, as far as they aren't nearly full.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (parts := list(batches)):
            return
        table = pa.Table.from_batches(parts)
        members = table.column("members").combine_chunks()
        starts, inner = members.offsets.to_numpy(), members.values
        sizes = table.column("size").to_numpy()
        packed = best_fit(sizes, limit)
        filled = np.array([int(sizes[group].sum()) for group in packed], np.int64)
        emptiest = np.argsort(filled, kind="stable")[:PASSED_ON]
        still_open = np.zeros(len(filled), bool)
        still_open[emptiest] = filled[emptiest] < nearly_full * limit
        order = np.concatenate([np.arange(starts[i], starts[i + 1]) for group in packed for i in group])
        counts = np.cumsum([0, *[sum(int(starts[i + 1] - starts[i]) for i in group) for group in packed]])
        yield from pa.table({
            "size": pa.array(filled),
            "members": pa.ListArray.from_arrays(pa.array(counts, pa.int32()), inner.take(pa.array(order))),
            "open": pa.array(still_open),
        }).to_batches(max_chunksize=2_000)

    return bins.mapInArrow(run, StructType([*bins.schema, StructField("open", BooleanType())]))


def pack_best_fit(pieces: DataFrame, limit: int = 2048, nearly_full: float = 0.995, task_items: int = 20_000) -> DataFrame:
    """Place every row of ``pieces(length, ...)`` into a sequence: adds ``sequence_id`` and ``offset``.

    Full-length pieces are sequences of their own.  The others are spread over tasks of about
    ``task_items`` rows and packed best-fit there.  That leaves at most one sequence per task half
    full or less, and only such a one can still be merged with another.  So each task passes on its
    ``PASSED_ON`` emptiest sequences, enough to take in the small ones of other tasks, and the rest
    are done, as are those at least ``nearly_full``.  What is passed on becomes the items of the next
    round, in a quarter as many tasks, until one task holds the rest: a few rows per task of the round
    before, whatever the lengths.  A sequence holds at most ``limit`` tokens and
    so at most ``limit`` pieces; lengths must be 1 to ``limit``.  An empty table gives an empty result.
    """
    names = pieces.columns
    rows = pieces.select(F.col("length").cast("long").alias("size"), F.array(F.struct(*names)).alias("members"))
    open_bins, done = rows.where(F.col("size") < limit), [rows.where(F.col("size") >= limit)]
    tasks = -(-open_bins.count() // task_items)
    while tasks:
        merged = stored(_merge_bins(open_bins.repartition(tasks), limit, nearly_full), "bins")
        done.append((merged if tasks == 1 else merged.where("not open")).drop("open"))
        open_bins, tasks = merged.where("open").drop("open"), -(-tasks // 4) if tasks > 1 else 0
    bins = done[0]
    for more in done[1:]:
        bins = bins.unionByName(more)
    before = F.aggregate(
        "members", F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<bigint>)").alias("all")),
        lambda acc, m: F.struct((acc["at"] + m["length"]).alias("at"), F.concat(acc["all"], F.array(acc["at"])).alias("all")),
        lambda acc: acc["all"])
    numbered = bins.select(F.monotonically_increasing_id().alias("sequence_id"), "members", before.alias("at"))
    placed = numbered.select("sequence_id", F.explode(F.arrays_zip(F.col("members").alias("m"), "at")).alias("x"))
    return placed.select(*[F.col("x.m")[n].alias(n) for n in names], "sequence_id", F.col("x.at").alias("offset"))
