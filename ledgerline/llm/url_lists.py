"""Filtering web captures by dated address lists, as the lists stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(entry, since, until)``: when each entry was listed, from ``changes(entry, day, listed)``.

    A change holds from its day until the entry's next one; ``until`` is exclusive and null while
    the entry is still listed.  Of several changes on one day, listing wins.  Changes with a null
    are ignored; entries compare in lower case.
    """
    daily = changes.dropna(subset=["entry", "day", "listed"]).groupBy(F.lower("entry").alias("entry"), "day").agg(F.max("listed").alias("listed"))
    following = F.lead("day").over(Window.partitionBy("entry").orderBy("day"))
    return daily.select("entry", F.col("day").alias("since"), following.alias("until"), "listed").where("listed").drop("listed")


def address_entries(url: Column) -> Column:
    """The list entries that would cover an address: its host, every parent domain, and the host with each leading part of the path.

    Scheme, user, port, query and fragment play no part; null and addresses without a host have no entries.
    """
    bare = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", ""))
    parts = F.filter(F.split(bare, "/"), lambda p: p != "")
    host = F.regexp_replace(F.coalesce(F.get(parts, F.lit(0)), F.lit("")), r"^.*@|:\d*$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(2), F.size(parts)), lambda n: F.concat_ws("/", host, F.array_join(F.slice(parts, 2, n - 1), "/"))))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures(page_id, url, fetched)`` with ``blocked``, and the ``entry`` and day ``since`` that decided it.

    An as-of join: each capture meets the entries for its address, and of those only the ones listed
    on the day it was fetched.  The longest such entry is reported.  Distinct addresses and days are
    judged once, so the captures of a busy site cost one row per address and day before anything is
    joined.  A null address or day is never blocked; repeated rows are each returned.
    """
    names = [c for c in captures.columns if c not in ("blocked", "entry", "since")]
    asked = captures.select("url", "fetched").dropna().distinct()
    keyed = asked.select("url", "fetched", F.explode(address_entries(F.col("url"))).alias("entry"))
    active = keyed.join(validity_intervals(changes), "entry").where(
        (F.col("fetched") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched") < F.col("until"))))
    verdicts = active.groupBy(F.col("url").alias("_url"), F.col("fetched").alias("_fetched")).agg(
        F.max(F.struct(F.length("entry").alias("size"), "entry", "since")).alias("hit"))
    joined = captures.join(verdicts, (F.col("url") == F.col("_url")) & (F.col("fetched") == F.col("_fetched")), "left")
    return joined.select(*names, F.col("hit").isNotNull().alias("blocked"), "hit.entry", "hit.since")
