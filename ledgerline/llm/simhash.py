"""Near-duplicate documents by SimHash fingerprints and a pigeonring candidate filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.stored import stored, without

SEGMENTS = 4
WIDTH = 64 // SEGMENTS


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text: a bit is set where over half of its shingle hashes have it set.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; shingles are
    ``shingle_words`` consecutive words joined by a space (a shorter text is one shingle) and
    count as often as they occur.  A text without words (null, empty, blank) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    spans = zip((ends - sizes)[: len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, bits)`` per document; ``bits`` holds the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def _chain(x: str, y: str, segments: int) -> Column:
    """Differing bits in the first ``segments`` segments of two rotated fingerprints."""
    return F.bit_count(F.shiftrightunsigned(F.col(x).bitwiseXOR(F.col(y)), 64 - segments * WIDTH))


def links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(a, b)``: pairs of ``nodes(node, bits)`` whose fingerprints differ in at most ``max_bits`` (0 to 3) bits.

    The four 16-bit segments stand in a ring.  If two fingerprints differ in at most three bits,
    some segment starts a chain whose first k segments together differ in at most 3k/4 bits, for
    every k: none in the first, one in two, two in three.  So rows meet on a start segment that
    is equal and a next one that differs in at most one bit: one side is listed under each key
    that has one more bit set, the other under its own key, and each key has 32 bits.  The longer
    chains and then the whole distance are checked inside the join.  Nodes must have distinct
    fingerprints; so the rows of a key stay few however many copies a document has.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be 0 to {SEGMENTS - 1}")
    turned = F.array(*[
        F.struct(F.lit(i).alias("start"),
                 (F.shiftleft("bits", i * WIDTH).bitwiseOR(F.shiftrightunsigned("bits", 64 - i * WIDTH)) if i
                  else F.col("bits")).alias("ring")) for i in range(SEGMENTS)])
    rings = nodes.select("node", F.inline(turned)).withColumn("key", F.shiftrightunsigned("ring", 2 * WIDTH))
    own = rings.select("start", "key", F.col("node").alias("b"), F.col("ring").alias("other"))
    unset = F.filter(F.array(*[F.lit(1 << j).cast("long") for j in range(WIDTH)]),
                     lambda bit: F.col("key").bitwiseAND(bit) == 0)
    near = rings.select(
        "start", "node", "ring", F.explode(F.concat(F.array(F.lit(0).cast("long")), unset)).alias("bit"), "key")
    near = near.select("start", F.col("key").bitwiseOR(F.col("bit")).alias("key"), F.col("node").alias("a"), "ring",
                       (F.col("bit") > 0).alias("flipped"))
    return (near.join(own.hint("merge"), ["start", "key"])
            .where((F.col("flipped") | (F.col("a") < F.col("b"))) & (_chain("ring", "other", 3) <= 2)
                   & (F.bit_count(F.col("ring").bitwiseXOR(F.col("other"))) <= max_bits))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; component_id is
    the least doc_id reachable over links, the document's own included.  fingerprint is written
    as 16 hexadecimal digits.  Documents without words share fingerprint 0 and link like any
    others.  A null doc_id stays a row of its own and joins its fingerprint's component; repeated
    rows are each returned.  An empty table gives an empty result.  All joins shuffle both sides, so
    the driver holds no table that grows with the documents.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    found = connected_components(links(nodes.where("node is not null"), max_bits))
    merged = nodes.join(found.hint("merge"), "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(merged.hint("merge"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents of each near-duplicate component reduced to the one with the least doc_id.

    All columns are kept.  Rows with a null doc_id can't be named by a component and stay.
    """
    return without(docs, near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id"))
