"""Token ids in plain binary files, with a minimal perfect hash index from document keys to their place."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.tokens import word_tokenizer

BUCKET_KEYS = 20_000
INDEX = "bucket int, buckets int, levels array<int>, bits binary, prints binary, places binary, files binary, firsts binary, lengths binary"


def _file(folder: str, number: int) -> str:
    return f"{folder}/ids-{number:06d}.bin"


def write_payloads(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Write the ids of ``docs(doc_id, text)`` to ``folder/ids-NNNNNN.bin`` and return ``(doc_id, file, first, n_tokens)``.

    Files hold the bare ids, two bytes each where the vocabulary allows and else four,
    little-endian.  Documents stand in ascending doc_id order within and across files, nulls first,
    each followed by ``end_id``; a null or empty text is the end id alone.  ``folder`` must be
    storage that all executors share.  A file appears under its name only once complete, so a task
    that runs twice leaves one file.  The returned table is stored as ``folder/places``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids = TaskContext.get(), word_tokenizer(tokenizer)
        files, root = FileSystem.from_uri(folder)
        name = _file(root, task.partitionId())
        first, end = 0, np.array([end_id], ids.dtype)
        with files.open_output_stream(f"{name}.{task.taskAttemptId()}") as out:
            for batch in batches:
                lengths = []
                for found in ids.encode_all(text.as_py() for text in batch.column(1)):
                    out.write(found.tobytes())
                    out.write(end.tobytes())
                    lengths.append(len(found) + 1)
                starts = first + np.cumsum([0, *lengths])
                first = int(starts[-1])
                number = np.full(len(lengths), task.partitionId(), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(number), pa.array(starts[:-1]), pa.array(lengths, pa.int64())],
                    ["doc_id", "file", "first", "n_tokens"])
        files.move(f"{name}.{task.taskAttemptId()}", name)

    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "doc_id long, file int, first long, n_tokens long").write.parquet(f"{folder}/places")
    return docs.sparkSession.read.parquet(f"{folder}/places")


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of integer keys, different for every seed."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and bits of a minimal perfect hash over distinct keys.

    On each level a key takes the bit it hashes to unless another key wants it too; those that
    collide go on to the next, smaller level.  A key's number is how many bits are set before its own.
    """
    sizes, bits = [], []
    while len(keys):
        size = 2 * len(keys) + 1
        spot = (_mix(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(spot, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys = keys[~alone[spot]]
    return sizes, np.concatenate(bits) if bits else np.zeros(0, bool)


def find_numbers(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The number of each key; -1, or some other key's number, for keys the hash wasn't built on."""
    rank, numbers, begin = np.cumsum(bits) - 1, np.full(len(keys), -1, np.int64), 0
    left = np.arange(len(keys))
    for level, size in enumerate(sizes):
        spot = begin + (_mix(keys[left], level) % np.uint64(size)).astype(np.int64)
        numbers[left[bits[spot]]] = rank[spot[bits[spot]]]
        left, begin = left[~bits[spot]], begin + size
    return numbers


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1_000) >> np.uint64(32)).astype("<u4")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket")


def build_index(places: DataFrame, folder: str) -> DataFrame:
    """Store and return the index of ``places(doc_id, file, first, n_tokens)`` as ``folder/index``.

    Keys are dealt by hash into buckets of about ``BUCKET_KEYS``; each bucket is one row with its
    perfect hash and, at every key's number, a 32-bit fingerprint of the key and how many places it
    has, followed by all places in the order of those numbers.  So a lookup takes constant time and a
    strange key is found out but for one in four billion.  Null keys aren't indexed.
    """

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys, key_of, places_of = np.unique(group["doc_id"].to_numpy(np.int64), return_inverse=True, return_counts=True)
        sizes, bits = build_hash(keys)
        numbers = find_numbers(keys, sizes, bits)
        at, rows = np.argsort(numbers), np.lexsort((group["first"], group["file"], numbers[key_of]))
        column = lambda name, kind: group[name].to_numpy()[rows].astype(kind).tobytes()
        return pd.DataFrame([[int(group["bucket"].iloc[0]), buckets, sizes, np.packbits(bits).tobytes(), _fingerprint(keys[at]).tobytes(),
                              places_of[at].astype("<i4").tobytes(),
                              column("file", "<i4"), column("first", "<i8"), column("n_tokens", "<i8")]],
                            columns=["bucket", "buckets", "levels", "bits", "prints", "places", "files", "firsts", "lengths"])

    buckets = max(1, -(-places.count() // BUCKET_KEYS))
    dealt = places.where("doc_id is not null").select("doc_id", "file", "first", "n_tokens", _bucket(buckets))
    dealt.groupBy("bucket").applyInPandas(build, INDEX).write.parquet(f"{folder}/index")
    return places.sparkSession.read.parquet(f"{folder}/index")


def look_up(keys: DataFrame, index: DataFrame) -> DataFrame:
    """``(doc_id, file, first, n_tokens)`` of every place of those ``keys(doc_id)`` that the index holds.

    A key that is asked for more than once is answered once.
    """
    first = index.select("buckets").first()

    def find(wanted: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(rows):
            return pd.DataFrame({"doc_id": [], "file": [], "first": [], "n_tokens": []})
        row, ids = rows.iloc[0], np.unique(wanted["doc_id"].to_numpy(np.int64))
        sizes = [int(x) for x in row["levels"]]
        number = find_numbers(ids, sizes, np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(sizes)).astype(bool))
        same = (number >= 0) & (np.frombuffer(row["prints"], "<u4")[number] == _fingerprint(ids))
        places = np.frombuffer(row["places"], "<i4").astype(np.int64)
        ends, times = np.cumsum(places)[number[same]], places[number[same]]
        at = np.repeat(ends - np.cumsum(times), times) + np.arange(times.sum())
        return pd.DataFrame({"doc_id": np.repeat(ids[same], times), "file": np.frombuffer(row["files"], "<i4")[at],
                             "first": np.frombuffer(row["firsts"], "<i8")[at],
                             "n_tokens": np.frombuffer(row["lengths"], "<i8")[at]})

    dealt = keys.where("doc_id is not null").select("doc_id", _bucket(first["buckets"] if first else 1))
    return dealt.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(
        find, "doc_id long, file int, first long, n_tokens long")


def read_payloads(found: DataFrame, tokenizer: str, folder: str, with_ids: bool = False) -> DataFrame:
    """Read the ids at ``found(doc_id, file, first, n_tokens)`` back from the files.

    Returns ``(doc_id, file, first, n_tokens, ids_crc32)``, and ``ids`` on request; the checksum is
    that of the ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = word_tokenizer(tokenizer).dtype
        files, root = FileSystem.from_uri(folder)
        number, source = -1, None
        for batch in batches:
            sums, ids = [], []
            for file, first, size in zip(*[batch.column(i).to_pylist() for i in (1, 2, 3)]):
                if file != number:
                    if source:
                        source.close()
                    number, source = file, files.open_input_file(_file(root, file))
                read = np.frombuffer(source.read_at(size * kind.itemsize, first * kind.itemsize), kind).astype("<u4")
                sums.append(zlib.crc32(read.tobytes()))
                ids.append(read.astype(np.int32) if with_ids else None)
            columns = [*batch.columns, pa.array(sums, pa.int64()), *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else [])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "first", "n_tokens", "ids_crc32", "ids"][: len(columns)])
        if source:
            source.close()

    ordered = found.select("doc_id", "file", "first", "n_tokens").repartitionByRange("file", "first").sortWithinPartitions("file", "first")
    return ordered.mapInArrow(run, "doc_id long, file int, first long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def with_starts(read: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all documents before each one, over all files (one small row per file is summed up)."""
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = places.groupBy("file").agg(F.sum("n_tokens").alias("total")).select(
        "file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return read.join(F.broadcast(before), "file").withColumn("start", F.col("before") + F.col("first")).drop("before")
