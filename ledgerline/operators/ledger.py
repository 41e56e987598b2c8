"""The unified ledger and the reports that read it row by row.

Every report chooses its sources from one source-tagged union of the bank accounts, the
card and payroll, so each table is scanned once and the date range reaches each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.common import between_dates, rank_rows
from ledgerline.schemas import MONEY

# Categories that move money between the company's own accounts; reports leave them out.
INTERNAL_CATEGORIES = ["TRANSFER", "PAYMENT", "CREDIT CARD PAYMENT"]

PAYROLL_CATEGORY = "PAYROLL/LABOR"

LEDGER_COLUMNS = ["source", "date", "description", "category", "amount"]


def unified_ledger(main: DataFrame, secondary: DataFrame, card: DataFrame, payroll: DataFrame) -> DataFrame:
    """One row per movement: source, date, description, category, signed amount.

    Card vendors become descriptions; a paycheck becomes a PAYROLL/LABOR movement of minus
    its total business cost, described by the employee name.  Nothing is filtered.
    """
    def account(df: DataFrame, source: str, text_col: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), "date", F.col(text_col).alias("description"),
            "category", F.col("amount").cast(MONEY).alias("amount"),
        )

    pay = payroll.select(
        F.lit("payroll").alias("source"), F.col("pay_date").alias("date"),
        F.col("employee_name").alias("description"), F.lit(PAYROLL_CATEGORY).alias("category"),
        (-F.col("total_business_cost")).cast(MONEY).alias("amount"),
    )
    return (
        account(main, "main", "description")
        .unionByName(account(secondary, "secondary", "description"))
        .unionByName(account(card, "card", "vendor"))
        .unionByName(pay)
    )


def in_range(ledger: DataFrame, start, end) -> DataFrame:
    """Rows dated ``start``..``end``.  On a published snapshot (partitioned by ``month``) the
    matching month predicate is added too, so whole month folders are skipped at planning
    time; Spark cannot derive it from the date predicate by itself."""
    rows = ledger.filter(between_dates("date", start, end))
    if "month" in ledger.columns:
        rows = rows.filter(F.col("month").between(str(start)[:7], str(end)[:7]))
    return rows


def exclude_internal(ledger: DataFrame) -> DataFrame:
    """Drop transfers and card repayments (space-trimmed, upper-cased); NULL categories drop too."""
    return ledger.filter(~F.upper(F.trim(F.col("category"))).isin(INTERNAL_CATEGORIES))


def detailed_cashflow(ledger: DataFrame, start, end, ascending: bool = False) -> DataFrame:
    """Movements in the range without internal transfers: date text, description, category, amount.

    Newest first by default (the report uses oldest first).  Ties are broken on the other
    columns so the order is reproducible.
    """
    rows = exclude_internal(in_range(ledger, start, end))
    order = [F.col("date").asc() if ascending else F.col("date").desc(),
             F.col("description").asc_nulls_first(), F.col("category").asc_nulls_first(),
             F.col("amount").asc_nulls_first()]
    return rows.orderBy(*order).select(
        F.date_format("date", "yyyy-MM-dd").alias("date"), "description", "category", "amount"
    )


def recent_activity(ledger: DataFrame, start, as_of, n: int = 15) -> DataFrame:
    """The ``n`` newest movements, with 'No Description' for blanks and an income/expense label."""
    rows = exclude_internal(in_range(ledger, start, as_of))
    order = [F.col("date").desc(), F.col("description").asc_nulls_first(),
             F.col("category").asc_nulls_first(), F.col("amount").asc_nulls_first()]
    top = rows.orderBy(*order).limit(n)
    out = rank_rows(top, order)
    return out.select(
        "rank",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.when(F.coalesce(F.col("description"), F.lit("")) == "", F.lit("No Description"))
        .otherwise(F.col("description")).alias("description"),
        "category",
        "amount",
        F.when(F.col("amount") < 0, F.lit("expense")).otherwise(F.lit("income")).alias("kind"),
    )


def data_bounds(main: DataFrame, card: DataFrame, payroll: DataFrame,
                empty_start: str = "2025-08-01", empty_end: str = "2025-12-31") -> DataFrame:
    """Earliest and latest transaction date over the operating account, card and payroll.

    The secondary account is not read.  With no dates at all, the fallback range is used.
    """
    dates = (main.select("date")
             .unionByName(card.select("date"))
             .unionByName(payroll.select(F.col("pay_date").alias("date"))))
    return dates.agg(
        F.coalesce(F.min("date"), F.lit(empty_start).cast("date")).alias("min_date"),
        F.coalesce(F.max("date"), F.lit(empty_end).cast("date")).alias("max_date"),
    )


ACCOUNT_COLUMNS = ["date", "transaction_id", "description", "category", "type", "amount", "balance"]


def ledger_duplicate_rows(main: DataFrame, secondary: DataFrame, card: DataFrame) -> DataFrame:
    """Bank and card rows that occur more than once with identical values (NULLs equal)."""
    def tagged(df: DataFrame, name: str, text_col: str) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), "date", "transaction_id",
                         F.col(text_col).alias("description"), "category", "type", "amount", "balance")

    rows = (tagged(main, "checking_account_main", "description")
            .unionByName(tagged(secondary, "checking_account_secondary", "description"))
            .unionByName(tagged(card, "credit_card_account", "vendor")))
    return (rows.groupBy("table_name", *ACCOUNT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


# Reference SQL (DuckDB) for the default report range 2021-01-01 .. 2024-12-31.
UNIFIED_LEDGER_VIEW_SQL = """
    SELECT 'main' AS source, date, description, category, amount FROM checking_account_main
    UNION ALL SELECT 'secondary', date, description, category, amount FROM checking_account_secondary
    UNION ALL SELECT 'card', date, vendor, category, amount FROM credit_card_account
    UNION ALL SELECT 'payroll', pay_date, employee_name, 'PAYROLL/LABOR', -total_business_cost FROM payroll_history
"""

UNIFIED_LEDGER_SQL = f"SELECT * FROM ({UNIFIED_LEDGER_VIEW_SQL}) u"

DETAILED_CASHFLOW_SQL = f"""
SELECT strftime(date, '%Y-%m-%d') AS date, description, category, amount
FROM ({UNIFIED_LEDGER_VIEW_SQL}) u
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
  AND upper(trim(category, ' ')) NOT IN ('TRANSFER', 'PAYMENT', 'CREDIT CARD PAYMENT')
ORDER BY u.date DESC
"""

RECENT_ACTIVITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY date DESC, description ASC NULLS FIRST, category ASC NULLS FIRST,
                               amount ASC NULLS FIRST) AS INTEGER) AS rank,
       strftime(date, '%Y-%m-%d') AS date,
       CASE WHEN coalesce(description, '') = '' THEN 'No Description' ELSE description END AS description,
       category, amount,
       CASE WHEN amount < 0 THEN 'expense' ELSE 'income' END AS kind
FROM ({UNIFIED_LEDGER_VIEW_SQL}) u
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
  AND upper(trim(category, ' ')) NOT IN ('TRANSFER', 'PAYMENT', 'CREDIT CARD PAYMENT')
ORDER BY rank
LIMIT 15
"""

DATA_BOUNDS_SQL = """
SELECT coalesce(min(d), DATE '2025-08-01') AS min_date, coalesce(max(d), DATE '2025-12-31') AS max_date
FROM (SELECT date AS d FROM checking_account_main UNION ALL SELECT date FROM credit_card_account
      UNION ALL SELECT pay_date FROM payroll_history) t
"""

LEDGER_DUPLICATE_ROWS_SQL = """
SELECT table_name, date, transaction_id, description, category, type, amount, balance, count(*) AS copies
FROM (SELECT 'checking_account_main' AS table_name, date, transaction_id, description, category, type, amount, balance
      FROM checking_account_main
      UNION ALL SELECT 'checking_account_secondary', date, transaction_id, description, category, type, amount, balance
      FROM checking_account_secondary
      UNION ALL SELECT 'credit_card_account', date, transaction_id, vendor, category, type, amount, balance
      FROM credit_card_account) t
GROUP BY ALL
HAVING count(*) > 1
"""
