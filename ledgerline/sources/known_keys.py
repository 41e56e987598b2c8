"""What the books already hold, by month, so that an import reads only the months it brings.

A line is a duplicate if an entry has the same date, category, description, type and amount, and an
entry isn't mirrored if the operating account has such a row.  Both sets of keys are kept in one
growing table beside the imports, in folders by month.  The second import into a folder writes it from
all rows; later ones add their own keys.  The table also notes which files of the books it covers:
once those change, it is written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.schemas import MONEY
from ledgerline.sources import store

TABLE = "known_keys"
SCHEMA = "date date, category string, description string, kind string, amount decimal(18,2), book string, month string"


def month_of(date="date"):
    return F.date_format(date, "yyyy-MM")


def _laid_out(keys: DataFrame) -> DataFrame:
    """Each key once, a run of dates per task; a month that holds many rows is split across tasks.

    Equal keys meet in one range, so dropping repeats there needs no shuffle of its own.
    """
    spread = keys.withColumn("_spread", F.xxhash64("category", "description", "amount"))
    return spread.repartitionByRange("book", "date", "_spread").dropDuplicates().drop("_spread")


def growth(entries: DataFrame, main: DataFrame, whole: bool) -> store.Growth:
    """The keys of new rows, or of all rows if ``whole``.  Keys with a NULL part match nothing and are left out."""
    def keys(rows, book, kind, amount):
        return rows.select("date", "category", "description", F.col(kind).alias("kind"), F.col(amount).cast(MONEY).alias("amount"),
                           F.lit(book).alias("book"), month_of().alias("month")).dropna()

    rows = keys(entries, "entries", "entry_type", "balance").unionByName(keys(main, "main", "type", "amount"))
    return store.Growth(_laid_out(rows), _laid_out, ("book", "month"), whole)


def known_rows(spark: SparkSession, out: str, log: store.History, months: list[str]) -> tuple[DataFrame, DataFrame]:
    """Keys of the entries and of the operating account in ``months``, under those tables' column names."""
    keys = store.read_grown(spark, out, TABLE, SCHEMA, log).filter(F.col("month").isin(months))
    columns = ["date", "category", "description"]
    return (keys.filter("book = 'entries'").select(*columns, F.col("kind").alias("entry_type"), F.col("amount").alias("balance")),
            keys.filter("book = 'main'").select(*columns, F.col("kind").alias("type"), "amount"))
