"""Suggesting categories for account rows, learned from how earlier rows were categorised."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.text import WHITESPACE_CLASS, fold_key, is_blank

SMOOTHING = 0.5


def known_categories(history: DataFrame) -> DataFrame:
    """``(key, category, n)``: how often each folded description has each folded category in ``history``."""
    rows = history.where(F.col("description").isNotNull() & ~is_blank("category"))
    return rows.groupBy(fold_key("description").alias("key"), fold_key("category").alias("category")).agg(F.count(F.lit(1)).alias("n"))


def most_frequent(known: DataFrame, keys: list) -> DataFrame:
    """The category with most rows per key, the first by name of equals."""
    totals = known.groupBy(*keys, "category").agg(F.sum("n").alias("n"))
    return totals.groupBy(*keys).agg(F.min_by("category", F.struct(-F.col("n"), "category")).alias("category"))


def _words(key) -> F.Column:
    return F.array_distinct(F.filter(F.split(key, WHITESPACE_CLASS), lambda w: w != ""))


def guessed_categories(keys: DataFrame, known: DataFrame) -> DataFrame:
    """``(key, category)`` for new descriptions ``keys(key)`` that share a word with known ones.

    A naive Bayes choice over a description's different words: categories are weighed by how often
    they occur and how often each word does in their rows.  All of a category's unseen words
    count the same, so only the words that it has seen are joined.
    """
    seen = known.select("category", "n", F.explode(_words(F.col("key"))).alias("word")).groupBy("word", "category").agg(F.sum("n").alias("n"))
    sizes = known.groupBy("category").agg(F.sum("n").alias("rows"))
    gain = F.log((F.col("n") + SMOOTHING) / SMOOTHING)
    asked = keys.select("key", F.size(_words(F.col("key"))).alias("words"), F.explode(_words(F.col("key"))).alias("word"))
    scored = asked.join(seen, "word").groupBy("key", "category", "words").agg(F.sum(gain).alias("gain")).join(sizes, "category")
    score = F.col("gain") + F.log("rows") - F.col("words") * F.log(F.col("rows") + 2 * SMOOTHING)
    return scored.groupBy("key").agg(F.min_by("category", F.struct(-score, "category")).alias("category"))


def suggest_categories(descriptions: DataFrame, history: DataFrame) -> DataFrame:
    """``(description, category)`` for each different non-NULL text of ``descriptions(description)``.

    A description seen in ``history(description, category)`` gets the category it has most often
    there; a new one is judged by its words, and without a known word it gets the most frequent
    category of all.  Case and outer white space don't matter.  Every suggestion is a category of
    ``history``; it is NULL only when history has none.
    """
    known = known_categories(history).checkpoint()
    texts = descriptions.where("description is not null").select("description", fold_key("description").alias("key")).distinct()
    new = texts.select("key").distinct().join(known.select("key"), "key", "left_anti")
    suggested = most_frequent(known, ["key"]).unionByName(guessed_categories(new, known))
    fallback = most_frequent(known, []).first()
    return texts.join(suggested, "key", "left").select(
        "description", F.coalesce("category", F.lit(fallback["category"] if fallback else None)).alias("category"))


def fill_categories(rows: DataFrame, suggested: DataFrame) -> DataFrame:
    """``rows`` with each missing or blank category replaced by its description's suggestion.

    Only the rows without a category are joined.
    """
    missing = is_blank("category")
    filled = rows.where(missing).withColumnRenamed("category", "_own").join(suggested, "description", "left")
    return rows.where(~missing).unionByName(filled.withColumn("category", F.coalesce("category", "_own")).select(*rows.columns))
