"""Aligning the tokens of two tokenizers over the same bytes."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # how the byte-level vocabulary cuts texts
LONG_RUN = re.compile(r"\s{10000}|\S{10000}")
SLICE = 250_000
ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
LINKS = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"


class BytePairs:
    """Ids and bytes of a byte-level vocabulary file of the ``tokenizers`` library.

    Its merges are applied by ``tiktoken``, which gives the same ids several times faster; texts with
    very long runs, on which that is slow or stops, go to the library itself.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        special = set(self.library.get_added_tokens_decoder())
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        shown = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        words = {i: bytes(map(shown.__getitem__, w)) for w, i in self.library.get_vocab().items() if i not in special}
        self.bytes = [words.get(i, b"") for i in range(max(words) + 1)]
        self.fast = Encoding("bytes", pat_str=SPLIT, mergeable_ranks={w: i for i, w in words.items()}, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if LONG_RUN.search(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class Pieces:
    """Ids and bytes of a ``sentencepiece`` model with byte pieces."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text, num_threads=1)


@lru_cache(maxsize=2)
def vocabularies(byte_file: str, piece_file: str) -> tuple[BytePairs, Pieces]:
    """The process's two tokenizers, so that tasks run by one worker load them once."""
    return BytePairs(byte_file), Pieces(piece_file)


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the values that ``b`` holds too; both rise strictly and end with the same value.

    Divide and conquer: in each range of ``a`` the first shared end from the middle on is found by
    bisecting the two lists in turn, and both sides of it are searched the same way.  A range
    without one is done: its tokens belong to one group.  All ranges of a level are searched at once.
    """
    shared = np.zeros(len(a), bool)
    low, high = np.zeros(1, np.int64), np.full(1, len(a), np.int64)
    while len(low):
        middle = (low + high) // 2
        at, searching = middle.copy(), np.arange(len(low))
        while len(searching):
            other = b[np.searchsorted(b, a[at[searching]])]
            missed = other != a[at[searching]]
            searching = searching[missed]
            at[searching] = np.searchsorted(a, other[missed])
            searching = searching[at[searching] < high[searching]]
        found = at < high
        shared[at[found]] = True
        low, high = np.concatenate([low, at[found] + 1]), np.concatenate([middle, high[found]])
        low, high = low[low < high], high[low < high]
    return np.flatnonzero(shared)


def _align(texts: list[str | None], first: BytePairs, second: Pieces) -> tuple[list, list, list, list]:
    """Ids and group sizes of each text.  Texts stand one behind the other, so that each ends with a shared end."""
    empty = np.zeros(0, np.int32)
    found, ends = [], [[], []]
    for text in texts:
        ids = (first.encode(" " + text), second.encode(text)) if text else ([], [])
        spelled = [[v.bytes[i] for i in tokens] for v, tokens in zip((first, second), ids)]
        if not text or any(b"".join(s) != b" " + text.encode() for s in spelled):
            found.append(None)
            continue
        found.append([np.array(i, np.int32) for i in ids])
        for side, words in zip(ends, spelled):
            side.append(np.fromiter(map(len, words), np.int64, len(words)))
    if not ends[0]:
        return tuple([empty] * len(texts) for _ in range(4))
    a, b = (np.cumsum(np.concatenate(side)) for side in ends)
    cuts = shared_ends(a, b)
    at = cuts, np.searchsorted(b, a[cuts])
    sizes = [np.diff(places, prepend=-1).astype(np.int32) for places in at]
    borders = np.searchsorted(cuts, np.cumsum([len(s) for s in ends[0]]) - 1) + 1
    parts = zip(*[np.split(s, borders[:-1]) for s in sizes])
    rows = [(empty,) * 4 if ids is None else (*ids, *next(parts)) for ids in found]
    return tuple(map(list, zip(*rows)))


def _aligned(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    """Batches of ``(doc_id, text)`` as ``ALIGNED`` rows, about ``SLICE`` characters at a time."""
    first, second = vocabularies(byte_file, piece_file)
    for batch in batches:
        start, held, texts = 0, 0, []
        for i, text in enumerate(batch.column(1)):
            texts.append(text.as_py())
            held += len(texts[-1] or "")
            if held >= SLICE or i + 1 == batch.num_rows:
                lists = [pa.array(column, pa.list_(pa.int32())) for column in _align(texts, first, second)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *lists],
                                                 ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])
                start, held, texts = i + 1, 0, []


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``(doc_id, a_ids, b_ids, a_sizes, b_sizes)`` for every row of ``docs(doc_id, text)``.

    ``a_ids`` are the ids of a space and the text under the byte-level vocabulary, ``b_ids`` those of
    the text under the piece model, which adds the space itself.  Wherever tokens of both end at the
    same byte, the text is cut; the sizes say how many tokens each group has on either side.  Strings
    of special tokens are plain text.  Null and empty texts, and those whose tokens don't spell the
    text, have empty lists.  Repeated rows and null ids are kept; other columns are not.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _aligned(batches, byte_file, piece_file), ALIGNED)


class Spelled(dict):
    """Text of an id and the mark behind it, by 3 * id + mark."""

    def __missing__(self, code: int) -> str:
        self[code] = text = f"{code // 3}{',|;'[code % 3]}"
        return text


def spell_groups(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, spelled: Spelled) -> str:
    """One row's groups as text: ``a1,a2|b1;a3|b2,b3``."""
    a_ends, b_ends = np.cumsum(a_sizes, dtype=np.int64), np.cumsum(b_sizes, dtype=np.int64)
    codes = np.zeros(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a
    codes[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b
    codes *= 3
    codes[a_ends + b_ends - b_sizes - 1] += 1
    codes[a_ends + b_ends - 1] += 2
    return "".join(map(spelled.__getitem__, codes.tolist()))[:-1]


def link_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``align_tokens`` in short: token and group counts, a hash of the groups, and the links of each row.

    Tokens that end at the same byte are linked.  They hold a byte at least, so these are the last
    two of each group.  ``pairs`` are a row's distinct links, the first id in the upper 32 bits, and
    ``times`` how often each occurs.  ``groups_sha256`` is empty without tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = Spelled()
        for batch in _aligned(batches, byte_file, piece_file):
            rows = []
            for row in zip(*(batch.column(i) for i in range(1, 5))):
                a, b, a_sizes, b_sizes = (np.asarray(c.values) for c in row)
                links = a[np.cumsum(a_sizes) - 1].astype(np.int64) << 32 | b[np.cumsum(b_sizes) - 1]
                text = spell_groups(a, b, a_sizes, b_sizes, spelled)
                rows.append((len(a), len(b), len(links), hashlib.sha256(text.encode()).hexdigest() if text else "",
                             *np.unique(links, return_counts=True)))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                             ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, LINKS)


def count_links(linked: DataFrame) -> DataFrame:
    """``(pair, links)``: how often each pair of ids is linked in all of ``link_tokens``' rows.

    Of two tokens that end together one spells the end of the other, so there are fewer pairs than
    bytes in both vocabularies, whatever the corpus.
    """
    return (linked.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("links")))


def score_links(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """``linked`` with how common each row's links are in ``counts``, in place of the links.

    ``n_links`` counts a row's links, ``n_best`` those that are as frequent as any of their second
    id, and ``count_sum`` adds up their frequencies.  The counts are sent to every executor;
    ``count_links`` says why they stay small.
    """
    table = counts.toPandas().sort_values("pair")
    pairs, links = table["pair"].to_numpy(np.int64), table["links"].to_numpy(np.int64)
    top = table["links"].groupby(pairs & 0xFFFFFFFF).transform("max").to_numpy(np.int64)
    known = linked.sparkSession.sparkContext.broadcast((pairs, links, links == top))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = known.value
        for batch in batches:
            borders = np.concatenate([[0], np.cumsum(batch.column(5).value_lengths().to_numpy())])
            place = np.searchsorted(pairs, batch.column(5).flatten().to_numpy())
            times = batch.column(6).flatten().to_numpy().astype(np.int64)
            sums = [np.concatenate([[0], np.cumsum(x)])[borders] for x in (times, times * best[place], times * links[place])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *(pa.array(np.diff(x)) for x in sums), batch.column(4)],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return linked.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
