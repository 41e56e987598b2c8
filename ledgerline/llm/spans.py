"""Removing passages that repeat across documents, by hashing runs of consecutive words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerline.llm.repeats import BASE, _least, merge, rolling_hashes
from ledgerline.llm.stored import small, stored, with_details

WORD = re.compile(r"[^ \t-\r]+")
PHRASES = "trigger long, phrase long, doc_id long, start int, windows int"


def _words(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, and the number of the text it stands in."""
    split = [(text or "").encode().split() for text in texts]
    sizes = [len(words) for words in split]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)), np.uint64, sum(sizes))
    return hashes, np.repeat(np.arange(len(sizes)), sizes)


def phrases(texts: Iterable[str | None], length: int) -> tuple[np.ndarray, ...]:
    """``(trigger, phrase, text, start, windows)`` arrays: the texts cut into phrases where their words say so.

    Every run of ``length`` words (a window) is triggered by the least hash of the shorter runs in
    it, the leftmost of equals.  Windows in a row with one trigger form a phrase.  Equal windows have
    equal triggers whatever stands around them, so only phrases with an equal trigger need comparing.
    """
    words, texts_of = _words(texts)
    width, count = max(1, length * 2 // 5), len(words) - length + 1
    if count <= 0:
        return tuple(np.zeros((5, 0), np.int64))
    grams, windows, place = rolling_hashes(words, width), rolling_hashes(words, length), np.uint64((1 << 32) - 1)
    at = _least((grams & ~place) | np.arange(len(grams), dtype=np.uint64), length - width + 1) & place
    inside = texts_of[:count] == texts_of[length - 1:]
    edge = (at[1:] != at[:-1]) | (texts_of[1:count] != texts_of[: count - 1]) | (inside[1:] != inside[:-1])
    first = np.append(0, np.flatnonzero(edge) + 1)
    sizes = np.diff(first, append=count)
    first, sizes = first[inside[first]], sizes[inside[first]]
    # A phrase's first and last window cover all its words.
    content = windows[first] * np.uint64(BASE) + windows[first + sizes - 1] + sizes.astype(np.uint64)
    text = texts_of[first]
    return grams[at[first].astype(np.int64)].view(np.int64), content.view(np.int64), text, first - np.searchsorted(texts_of, text), sizes


def _phrase_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                trigger, phrase, text, start, windows = phrases(part.column(1).to_pylist(), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trigger), pa.array(phrase), part.column(0).take(pa.array(text)), pa.array(start.astype(np.int32)),
                     pa.array(windows.astype(np.int32))], ["trigger", "phrase", "doc_id", "start", "windows"])

    return docs.mapInArrow(run, PHRASES)


def _window_rows(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """``(window, doc_id, start)``: the hash of every window in the phrases at ``places(_doc, spots)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for text, spots in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    found = rolling_hashes(_words([text])[0], length)
                    at = np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in spots])
                    starts.append(at[at < len(found)])
                    hashes.append(found[starts[-1]])
                docs_of = np.repeat(np.arange(part.num_rows), [len(x) for x in starts[1:]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(hashes).view(np.int64)), part.column(0).take(pa.array(docs_of)),
                     pa.array(np.concatenate(starts).astype(np.int32))], ["window", "doc_id", "start"])

    return with_details(docs, places, all_docs=False).mapInArrow(run, "window long, doc_id long, start int")


def _later(places: DataFrame, length: int) -> DataFrame:
    """``(doc_id, begin, end)`` in words, for ``places(doc_id, start, windows, first)`` after their first one.

    Where a text repeats itself at once, the first ``length`` words stay.
    """
    start, first = F.col("start"), F.col("first")
    begin = F.when(first["doc_id"] == F.col("doc_id"), F.greatest(start, first["start"] + length)).otherwise(start)
    return places.where(F.struct("doc_id", "start") > F.struct(first["doc_id"], first["start"])).select(
        "doc_id", begin.alias("begin"), (start + F.col("windows") + (length - 1)).alias("end"))


def repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """``(_doc, _cuts)``: the word ranges of each document that an earlier place holds too.

    First only triggers are counted, which rules out most of the text.  A phrase found again repeats
    as a whole.  What is left are phrases at the edges of repeated passages, each of them once per
    distinct content: their windows are compared one by one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    rows = _phrase_rows(docs, length)
    twice = stored(rows.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1").select("trigger"), "triggers")
    parse = stored(rows.join(small(twice), "trigger"), "parse")
    dictionary = stored(parse.groupBy("trigger", "phrase").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("first")), "dictionary")
    whole = parse.join(dictionary.where("n > 1").select("trigger", "phrase", "first"), ["trigger", "phrase"])
    differ = dictionary.groupBy("trigger").agg(F.count("*").alias("contents")).where("contents > 1").select("trigger")
    places = stored(dictionary.join(differ, "trigger").groupBy(F.col("first.doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("first.start", "first.windows")).alias("spots")), "places")
    windows = stored(_window_rows(docs, places, length), "windows")
    again = stored(windows.groupBy("window").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
                   .where("n > 1").select("window", "first"), "again")
    single = windows.join(small(again), "window").withColumn("windows", F.lit(1))
    return stored(_later(whole, length).unionByName(_later(single, length)).where("begin < end").groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("begin", "end")).alias("_cuts")), "cuts")


def _cut(text: str, ranges: list[dict]) -> tuple[str, int]:
    """The text without the words in its ranges, and how many separate stretches went."""
    words = [word.span() for word in WORD.finditer(text)]
    kept, at = [], 0
    for begin, end in merge([(r["begin"], r["end"]) for r in ranges]):
        if begin < len(words):
            kept.append(text[at: words[begin][0]])
            at = words[min(end, len(words)) - 1][1]
    return "".join(kept) + text[at:], len(kept)


def remove_repeated_spans(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; adds ``n_removed`` (characters) and ``n_spans``.

    A passage is ``least_words`` or more consecutive words, wherever sentences begin or end in it;
    words are what ASCII white space parts.  Of all places that hold equal words, the one with the
    least doc_id, and in it the earliest, keeps them; they are removed from every other place, from
    the first equal word to the last.  Everything else in the text stays as it is.  Passages are
    judged on the input, so what is removed elsewhere changes nothing.  Null texts stay null and
    shorter texts stay whole; a row with a null doc_id is neither searched nor changed.  Rows that
    share a doc_id share their removals.  Existing columns named n_removed or n_spans are replaced.

    Only hashes are grouped, with a partial result per task, so a passage that a third of all
    documents hold is one row per task; the join that finds its places may be split by Spark.
    """
    cuts = repeated_passages(docs, least_words)
    names = [c for c in docs.columns if c not in ("n_removed", "n_spans")]
    joined = with_details(docs.select(names), cuts).select(*names, "_cuts")
    out = joined.drop("_cuts").withColumns({"n_removed": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long")}).schema
    schema, at = to_arrow_schema(out), names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, spans = [], [], []
            for text, places in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist()):
                left, n = _cut(text, places) if text and places else (text, 0)
                texts.append(left)
                removed.append(len(text or "") - len(left or ""))
                spans.append(n)
            columns = batch.columns[: len(names)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], schema=schema)

    return joined.mapInArrow(cut, out)
