"""Taking uploaded files back: which imported entries go, which stay because another file holds them too."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators import entries as E
from ledgerline.operators.imports import DEDUPE_KEY
from ledgerline.schemas import MONEY, PAYROLL

POSTED = ["transaction_id", *E.CHECKING_KEY]
MIRROR_COLUMNS = ["role", *E.PAYROLL_KEY]


def accepted_lines(classified: DataFrame) -> DataFrame:
    """Every accepted line of an import with its file: what must be known to take the file back later."""
    return classified.filter("reason IS NULL").select("file_name", "line_no", "received_at", *DEDUPE_KEY)


def judge_imported(imported: DataFrame, lines: DataFrame, files: DataFrame, main: DataFrame) -> DataFrame:
    """What becomes of each imported entry that a line in ``files(file_name)`` stands for.

    ``imported`` are the entries that imports appended and that still exist, ``lines`` the accepted
    lines of all files.  An entry is ``kept`` when a line of another file equals it, else
    ``removed``.  ``still`` is the arrival time of the first such other line.  ``mirror`` says where the entry
    was posted: ``payroll``, ``checking``, or ``none`` when the account already held an equal row.
    """
    named = files.select("file_name", F.lit(True).alias("_back")).distinct()
    rest = F.when(F.col("_back").isNull(), F.col("received_at"))
    held = lines.join(named, "file_name", "left").groupBy(*DEDUPE_KEY).agg(
        F.max("_back").alias("_back"), F.min(rest).alias("still")).filter("_back")
    found = imported.withColumn("amount", F.col("balance").cast(MONEY)).join(held, DEDUPE_KEY).withColumns(
        {"transaction_id": E.mirror_transaction_id(), "type": E.ledger_type()})
    posted = main.select(*POSTED).join(found.select(*POSTED), POSTED, "left_semi").distinct().withColumn("_posted", F.lit(True))
    mirror = F.when(E.posts_to_payroll(), "payroll").when(F.col("_posted"), "checking").otherwise("none")
    return found.join(posted, POSTED, "left").select(
        "id", "date", "entry_type", "category", "description", "balance",
        F.when(F.col("still").isNull(), "removed").otherwise("kept").alias("outcome"), mirror.alias("mirror"), "still", *POSTED[:1], "type", "amount")


def without_imported(judged: DataFrame, entries: DataFrame, payroll: DataFrame, main: DataFrame) -> tuple[DataFrame, ...]:
    """Entries, payroll and operating account without what ``judge_imported`` removes.

    A kept entry takes the arrival time of the file that now stands for it.  Bank mirrors are told
    from equal bank rows by their transaction id.  Payroll mirrors have none, so only rows that are
    equal to a mirror in every column are counted down.
    """
    fate = judged.select("id", "outcome", F.col("still").cast("timestamp_ntz").alias("still"))
    left = entries.join(fate, "id", "left").filter("outcome IS NULL OR outcome = 'kept'")
    left = left.withColumn("created_at", F.coalesce("still", "created_at")).select(*entries.columns)
    gone = judged.filter("outcome = 'removed'")
    quotas = gone.filter("mirror = 'payroll'").groupBy(
        F.col("date").alias("pay_date"), F.col("description").alias("employee_name"),
        F.col("amount").alias("total_business_cost")).agg(F.count(F.lit(1)).alias("removed"))
    bare = F.coalesce(F.col("role") == E.MIRROR_ROLE, F.lit(False))
    for name in PAYROLL.names:
        bare = bare if name in MIRROR_COLUMNS else bare & F.col(name).isNull()
    pay = payroll.filter(~bare).unionByName(E.remove_first(payroll.filter(bare), quotas, E.PAYROLL_KEY))
    return left, pay, main.join(gone.filter("mirror = 'checking'").select(*POSTED), POSTED, "left_anti").select(*main.columns)
