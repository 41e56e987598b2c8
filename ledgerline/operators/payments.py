"""Reading the accounts as money: running positions and payments that may have been made twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.functions.text import fold_key
from ledgerline.operators.ledger import INTERNAL_CATEGORIES
from ledgerline.operators.sqltext import strip_sql
from ledgerline.schemas import MONEY_SUM

SAME_PAYMENT_DAYS = 7


def cash_position(main: DataFrame, secondary: DataFrame, card: DataFrame) -> DataFrame:
    """Each account's movement and position on every day from its first row to its last.

    Credits add, debits subtract, and any other type counts as signed; positions start from 0.  Rows
    are summed per day before anything is ordered, so an account's running total spans its days only.
    """
    kind = fold_key("type")
    moved = F.when(kind.isin("debit", "expense"), -F.col("amount")).otherwise(F.col("amount"))

    def daily(account: DataFrame, name: str) -> DataFrame:
        rows = account.where("date is not null and amount is not null")
        return rows.groupBy("date").agg(F.sum(moved).alias("movement")).select(F.lit(name).alias("account"), "date", "movement")

    days = daily(main, "main").unionByName(daily(secondary, "secondary")).unionByName(daily(card, "card"))
    next_day = F.lead("date").over(Window.partitionBy("account").orderBy("date"))
    gaps = days.withColumn("until", F.coalesce(F.date_sub(next_day, 1), F.col("date")))
    every = gaps.select("account", F.explode(F.sequence("date", "until")).alias("day"), "date", "movement").select(
        "account", F.col("day").alias("date"), F.when(F.col("day") == F.col("date"), F.col("movement")).otherwise(0).cast(MONEY_SUM).alias("movement"))
    return every.withColumn("position", F.sum("movement").over(Window.partitionBy("account").orderBy("date")).cast(MONEY_SUM))


def double_payments(main: DataFrame, card: DataFrame) -> DataFrame:
    """Groups of two or more payments to one payee of one amount, each within a week of the one before.

    Fully equal rows of one table count once, and internal movements don't count.  Payments are
    counted per day first, so a payee paid the same sum very often still has one row per day.
    """
    def payments(account: DataFrame, name: str, payee: str) -> DataFrame:
        internal = F.coalesce(F.upper(F.trim("category")).isin(INTERNAL_CATEGORIES), F.lit(False))
        rows = account.where(F.col("date").isNotNull() & (F.col("amount") > 0) & (fold_key("type") == "debit") & ~internal).distinct()
        return rows.select(fold_key(payee).alias("payee"), "amount", "date", F.lit(name).alias("account")).where("payee <> ''")

    days = payments(main, "main", "description").unionByName(payments(card, "card", "vendor")).groupBy("payee", "amount", "date").agg(
        F.count(F.lit(1)).alias("n"), F.min("account").alias("low"), F.max("account").alias("high"))
    order = Window.partitionBy("payee", "amount").orderBy("date")
    apart = F.coalesce(F.datediff("date", F.lag("date").over(order)) > SAME_PAYMENT_DAYS, F.lit(True))
    groups = days.withColumn("apart", apart.cast("int")).withColumn("visit", F.sum("apart").over(order))
    found = groups.groupBy("payee", "amount", "visit").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("n").alias("payments"),
        F.min("low").alias("low"), F.max("high").alias("high"))
    return found.where("payments > 1").select("payee", "amount", "first_date", "last_date", "payments", F.when(
        F.col("low") == F.col("high"), F.col("low")).otherwise("both").alias("account"))


_MOVED = f"CASE WHEN lower({strip_sql('type')}) IN ('debit', 'expense') THEN -amount ELSE amount END"

CASH_POSITION_SQL = f"""
WITH r AS (
  SELECT 'main' AS account, date, {_MOVED} AS m FROM checking_account_main
  UNION ALL SELECT 'secondary', date, {_MOVED} FROM checking_account_secondary
  UNION ALL SELECT 'card', date, {_MOVED} FROM credit_card_account
), k AS (SELECT * FROM r WHERE date IS NOT NULL AND m IS NOT NULL),
days AS (SELECT account, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM k GROUP BY account),
d AS (SELECT account, date, coalesce(sum(m), 0) AS movement FROM days LEFT JOIN k USING (account, date) GROUP BY ALL)
SELECT account, date, CAST(movement AS DECIMAL(28, 2)) AS movement,
       CAST(sum(movement) OVER (PARTITION BY account ORDER BY date) AS DECIMAL(28, 2)) AS position
FROM d
"""

DOUBLE_PAYMENTS_SQL = f"""
WITH r AS (
  SELECT *, 'main' AS account, description AS name FROM (SELECT DISTINCT * FROM checking_account_main)
  UNION ALL SELECT *, 'card', vendor FROM (SELECT DISTINCT * FROM credit_card_account)
), p AS (
  SELECT lower({strip_sql('name')}) AS payee, amount, date, account FROM r
  WHERE date IS NOT NULL AND amount > 0 AND lower({strip_sql('type')}) = 'debit'
    AND coalesce(upper(trim(category, ' ')), '') NOT IN ('TRANSFER', 'PAYMENT', 'CREDIT CARD PAYMENT')
), o AS (
  SELECT *, lag(date) OVER w AS before, row_number() OVER w AS k FROM p WHERE payee <> ''
  WINDOW w AS (PARTITION BY payee, amount ORDER BY date)
), g AS (SELECT *, count(*) FILTER (before IS NULL OR date - before > 7) OVER (PARTITION BY payee, amount ORDER BY date, k) AS visit FROM o)
SELECT payee, amount, min(date) AS first_date, max(date) AS last_date, count(*) AS payments,
       CASE WHEN count(DISTINCT account) = 2 THEN 'both' ELSE min(account) END AS account
FROM g GROUP BY payee, amount, visit HAVING count(*) > 1
"""
