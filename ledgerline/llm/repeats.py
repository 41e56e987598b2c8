"""Removing every long string of bytes that the corpus holds more than once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.stored import small, stored, with_details

SEGMENT = 1 << 20
BASE = 0x9E3779B97F4A7C15


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The 64-bit hash of every string of ``width`` bytes, in order of its start.

    Hashes of 1, 2, 4... bytes are built by doubling; those that add up to ``width`` are joined.
    """
    count, power, size, done = len(data) - width + 1, BASE, 1, 0
    part, out = data.astype(np.uint64) + np.uint64(1), np.zeros(max(count, 0), np.uint64)
    if count <= 0:
        return out
    while True:
        if width & size:
            out = out * np.uint64(power) + part[done: done + count]
            done += size
        if done == width:
            break
        part = part[:-size] * np.uint64(power) + part[size:]
        power, size = power * power % (1 << 64), 2 * size
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - width + size], values[width - size:]) if size < width else values


def phrases(data: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(trigger, phrase, start, windows)``: cut a text into phrases where the rolling hash says so.

    Every string of ``length`` bytes (a window) is triggered by the least rolling hash in it, the
    leftmost of equals.  Windows in a row with one trigger form a phrase, which reaches from the
    first one's start to the last one's end.  Equal windows have equal triggers wherever they stand,
    so only phrases with an equal trigger need comparing.
    """
    width = length * 16 // 25
    place = np.uint64(SEGMENT * 2 - 1)
    for begin in range(0, len(data) - length + 1, SEGMENT):
        part = data[begin: begin + SEGMENT + length - 1]
        hashes = rolling_hashes(part, width)
        at = (_least((hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), length - width + 1) & place).astype(np.int64)
        edges = np.flatnonzero(at[1:] != at[:-1]) + 1
        raw = part.tobytes()
        for first, last, trigger in zip([0, *edges.tolist()], [*edges.tolist(), len(at)], hashes[at[np.append(0, edges)]].view(np.int64).tolist()):
            yield trigger, xxhash.xxh3_64_intdigest(raw[first: last + length - 1]) - (1 << 63), begin + first, last - first


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


def _phrase_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = ["trigger", "phrase", "doc_id", "start", "windows"], (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = [(t, p, doc, s, n) for doc, text in zip(batch.column(0)[i: i + 500].to_pylist(), batch.column(1)[i: i + 500])
                        for t, p, s, n in phrases(_bytes(text), length)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)], names)

    return docs.mapInArrow(run, "trigger long, phrase long, doc_id long, start long, windows int")


def _window_rows(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """``(window, doc_id, start)``: the hash of every window in the phrases at ``places(_doc, spots)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, spots in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = _bytes(text)
                for i in range(0, len(spots), 1_000):
                    part = [(s["start"], s["windows"]) for s in spots[i: i + 1_000]]
                    hashes = np.concatenate([rolling_hashes(data[a: a + n + length - 1], length) for a, n in part]).view(np.int64)
                    starts = np.concatenate([np.arange(a, a + n, dtype=np.int64) for a, n in part])
                    yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(starts), doc, np.int64)), pa.array(starts)],
                                                     ["window", "doc_id", "start"])

    return with_details(docs, places, all_docs=False).mapInArrow(run, "window long, doc_id long, start long")


def repeated_stretches(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(_doc, stretches)``: the byte ranges of each document that strings held twice or more cover.

    Rows of ``docs(doc_id, text)`` may share a doc_id only if their texts are equal.

    The phrases of all documents are the parse, their distinct contents the dictionary.  First only
    triggers are counted, which rules out most of the text.  A phrase found twice repeats as a whole.
    What is left are phrases at the edges of repeated text, each of them once per distinct content:
    their windows are compared one by one.  Phrases, triggers and windows are counted per task before
    they are shuffled, so a passage that a third of all documents hold is a few rows per task.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = _phrase_rows(docs, length)
    twice = stored(rows.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1").select("trigger"), "triggers")
    parse = stored(rows.join(small(twice), "trigger"), "parse")
    place = F.min(F.struct("doc_id", "start", "windows")).alias("place")
    dictionary = stored(parse.groupBy("trigger", "phrase").agg(F.count("*").alias("n"), place), "dictionary")
    whole = parse.join(dictionary.where("n > 1").select("trigger", "phrase"), ["trigger", "phrase"]).select(
        "doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + length - 1).alias("end"))
    edges = dictionary.join(dictionary.where("n = 1").select("trigger").distinct(), "trigger").select("place.*")
    places = stored(edges.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "windows")).alias("spots")), "places")
    windows = _window_rows(docs, places, length)
    again = stored(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"), "windows")
    single = windows.join(small(again), "window").select("doc_id", F.col("start").alias("begin"), (F.col("start") + length).alias("end"))
    return stored(whole.unionByName(single).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("begin", "end")).alias("stretches")), "stretches")


def merge(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined into maximal ones, in order."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(stretches):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)`` for every row of ``docs(doc_id, text)``.

    Removed is each byte covered by a string of ``length`` bytes that also starts anywhere else, in
    this document or another; overlapping strings count, and all are judged on the input.  ``kept``
    holds the remaining UTF-8 bytes, which may end inside a character; ``n_spans`` counts the maximal
    removed runs.  A null text is empty, and documents shorter than ``length`` stay whole.  Every row
    is searched and returned: rows are told apart by a hash of doc_id and text, so a doc_id may be
    null or name several texts, and equal rows are repeats of each other.
    """
    plain = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.col("doc_id").cast("long").alias("own_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, stretches in zip(batch.column(1), batch.column(2).to_pylist()):
                data, at, kept = (text.as_py() or "").encode(), 0, []
                spans = merge([(s["begin"], s["end"]) for s in stretches or []])
                for begin, end in spans:
                    kept.append(data[at:begin])
                    at = end
                kept.append(data[at:])
                rows.append((left := b"".join(kept), len(data), len(data) - len(left), len(spans)))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_details(plain, repeated_stretches(plain, length)).select("own_id", "text", "stretches").mapInArrow(
        run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
