"""Finding benchmark passages in training text with a positional inverted index, in DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from ledgerline.llm.stored import small, stored, without

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """A text's words: runs of digits, letters and non-ASCII characters, with A-Z lower-cased; none for null."""
    return F.filter(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), BETWEEN), lambda w: w != "")


def phrases(items: DataFrame, length: int = 13) -> DataFrame:
    """``(item_id, phrase, terms)``: every window of ``length`` consecutive words of ``items(item_id, text)``.

    An item with fewer words is one window; one without words has none.
    """
    listed = items.select(F.col("item_id"), words("text").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    return (listed.select("item_id", "w", F.explode(starts).alias("s"))
            .select("item_id", F.slice("w", F.col("s"), length).alias("terms")).distinct()
            .withColumn("phrase", F.xxhash64("terms")))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Store the posting lists of ``terms(term)``: ``(term, doc_id, pos)``, a word's places in every document from 0.

    Each document also has one posting under the empty term, whose ``pos`` is its number of words.
    """
    posted = docs.select("doc_id", F.posexplode(F.concat(words("text"), F.array(F.lit("")))).alias("pos", "term"))
    keep = terms.select("term").distinct().unionByName(docs.sparkSession.range(1).select(F.lit("").alias("term")))
    return stored(posted.join(small(stored(keep, "index_terms")), "term").select("term", "doc_id", "pos"), "postings")


def by_rarity(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """The terms of ``wanted(phrase, terms)``, rarest first: ``(phrase, length, rank, term, at)``.

    ``rank`` counts from 1 by the length of the terms' posting lists, ``at`` is a term's place in its
    phrase from 0.  Phrases with a term that no document holds can't occur and are left out.
    """
    listed = wanted.select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("at", "term")).distinct()
    lists = stored(index.groupBy("term").agg(F.count("*").alias("n")), "frequencies")
    phrase = Window.partitionBy("phrase")
    ranked = listed.join(small(lists), "term").withColumns({
        "rank": F.row_number().over(phrase.orderBy("n", "at")), "held": F.count("*").over(phrase)})
    return stored(ranked.where("held = length").select("phrase", "length", "rank", "term", "at"), "terms_by_rarity")


def _intersect(index: DataFrame, found: DataFrame, ranked: DataFrame, lists: int) -> DataFrame:
    """The places ``found(doc_id, start, phrase)`` that the posting lists of each phrase's rarest terms share.

    Every list is moved back by its term's place in the phrase, so that all of them meet at the
    phrase's start.  Only lists and documents still in question are read from the index.
    """
    terms = ranked.where(F.col("rank") <= lists)
    due = found.select("doc_id", "start", "phrase").join(small(terms), "phrase").select(
        "doc_id", "start", "phrase", "length", "term", (F.col("start") + F.col("at")).alias("pos"))
    postings = (index.join(small(stored(terms.select("term").distinct(), "terms")), "term", "left_semi")
                .join(small(stored(found.select("doc_id").distinct(), "candidates")), "doc_id", "left_semi"))
    met = due.join(postings, ["doc_id", "pos", "term"]).groupBy("doc_id", "start", "phrase", "length")
    return stored(met.agg(F.size(F.collect_set("pos")).alias("met")).where(F.col("met") == F.least("length", F.lit(lists)))
                  .drop("met"), "places")


def exact_matches(index: DataFrame, ranked: DataFrame) -> DataFrame:
    """``(doc_id, start, length, phrase)`` for every place in the index where a phrase stands word for word.

    The list of each phrase's rarest term is intersected with that of the next rarest, which rules
    out nearly every chance place, and what is left with the lists of all its terms.
    """
    start = F.col("pos") - F.col("at")
    first = index.join(small(ranked.where("rank = 1")), "term").where(start >= 0)
    places = stored(first.select("doc_id", start.alias("start"), "phrase"), "rarest")
    longest = ranked.agg(F.max("length")).first()[0] or 0
    for lists in (2, longest):
        places = _intersect(index, places, ranked, lists)
    return places.select("doc_id", "start", "length", "phrase")


def proximity_matches(index: DataFrame, ranked: DataFrame, slop: int) -> DataFrame:
    """``(doc_id, phrase)`` where all terms of a phrase stand, in any order, near its rarest term.

    Near means within the phrase's length plus ``slop`` words on either side.  Postings meet in
    blocks of the widest such distance, so a long document isn't compared with itself.
    """
    width = (ranked.agg(F.max("length")).first()[0] or 0) + slop
    block = F.floor(F.col("pos") / width)
    around = index.join(small(ranked.where("rank = 1").select("phrase", "term")), "term").select(
        "doc_id", "phrase", F.col("pos").alias("middle"), F.explode(F.array(block - 1, block, block + 1)).alias("block"))
    due = around.join(small(ranked.select("phrase", "length", "term").distinct()), "phrase")
    kinds = ranked.groupBy("phrase").agg(F.countDistinct("term").alias("kinds"))
    near = due.join(index.withColumn("block", block), ["doc_id", "term", "block"]).where(
        F.abs(F.col("pos") - F.col("middle")) <= F.col("length") + slop)
    met = near.groupBy("doc_id", "phrase", "middle").agg(F.size(F.collect_set("term")).alias("kinds"))
    return met.join(small(kinds), ["phrase", "kinds"]).select("doc_id", "phrase").distinct()


def contamination(docs: DataFrame, items: DataFrame, length: int = 13, percent: int = 5) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids, contaminated)`` for every row of ``docs(doc_id, text)``.

    A document word is hit when any phrase of ``length`` consecutive words of ``items(item_id,
    text)`` (the whole item if shorter) covers it; ``item_ids`` lists the items whose phrases
    occur, sorted as strings.  A document is contaminated when at least ``percent`` of its words
    are hit, and at least one.  Null and empty texts have no words; an empty item table hits
    nothing.  Rows are told apart by doc_id and a hash of the text, so a doc_id may be null or name
    several texts, and repeated rows are each returned.
    """
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc_id"), "text")
    wanted = stored(phrases(items, length), "phrases")
    index = build_index(docs, wanted.select(F.explode("terms").alias("term")))
    found = exact_matches(index, by_rarity(index, wanted))
    spans = found.groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    hit = spans.select("doc_id", covered.alias("n")).groupBy("doc_id").agg(F.sum("n").alias("n_hit"))
    by_item = (found.join(small(wanted.select("phrase", "item_id").distinct()), "phrase")
               .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    sizes = index.where("term = ''").select("doc_id", F.col("pos").alias("n_words"))
    hits = hit.join(by_item, "doc_id", "left").withColumnRenamed("doc_id", "_doc")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id.doc_id", F.col("n_words").cast("long"), n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.expr("cast(array() as array<string>)")).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, length: int = 13, percent: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold no or hardly any benchmark text, with all their columns."""
    return without(docs, contamination(docs, items, length, percent).where("contaminated"))
