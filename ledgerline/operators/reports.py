"""Profit-and-loss reports over the operating account, the card and payroll.

The summary is a single conditional aggregate over one union of the three tables, so each
table is scanned once (the date range is pushed into each scan) and only one row per task
crosses the exchange.  Category matching is upper-cased but not trimmed: ' cogs ' counts in
no bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.money import money_text
from ledgerline.operators.common import between_dates, zero_sum
from ledgerline.schemas import MONEY, MONEY_SUM

# Expense buckets: output column -> upper-cased category matched in the bank and card rows.
EXPENSE_BUCKETS = {
    "cogs": "COGS",
    "marketing": "MARKETING",
    "supplies": "SUPPLIES",
    "utilities": "UTILITIES",
    "other": "OTHER",
    "operating": "OPERATING EXPENSE",
}

SUMMARY_COLUMNS = ["revenue", "cogs", "marketing", "supplies", "utilities", "other", "operating",
                   "labor", "expense", "net"]

# Chart rows of the breakdown, in display order: (category label, summary column).
BREAKDOWN_ROWS = [("payroll", "labor"), ("cogs", "cogs"), ("marketing", "marketing"),
                  ("operating", "operating"), ("supplies", "supplies"), ("utilities", "utilities"),
                  ("other", "other")]


def pnl_rows(main: DataFrame, card: DataFrame, payroll: DataFrame, start=None, end=None) -> DataFrame:
    """(src, ucat, amount, date) rows feeding the summary; NULL dates are dropped when a range is given."""
    def dated(df, date_col):
        return df if start is None else df.filter(between_dates(date_col, start, end))

    relevant = ["SALES REVENUE", *EXPENSE_BUCKETS.values()]
    bank = dated(main, "date").select(
        F.lit("main").alias("src"), F.upper("category").alias("ucat"), F.col("amount").cast(MONEY).alias("amount"), "date")
    cardr = dated(card, "date").select(
        F.lit("card").alias("src"), F.upper("category").alias("ucat"), F.col("amount").cast(MONEY).alias("amount"), "date")
    pay = dated(payroll, "pay_date").select(
        F.lit("payroll").alias("src"), F.lit(None).cast("string").alias("ucat"),
        F.col("net_pay").cast(MONEY).alias("amount"), F.col("pay_date").alias("date"))
    return bank.unionByName(cardr).filter(F.col("ucat").isin(relevant)).unionByName(pay)


def _summary_aggs() -> list:
    aggs = [zero_sum(F.when((F.col("src") == "main") & (F.col("ucat") == "SALES REVENUE"), F.col("amount"))).alias("revenue")]
    for name, ucat in EXPENSE_BUCKETS.items():
        aggs.append(zero_sum(F.when(F.col("ucat") == ucat, F.abs("amount"))).alias(name))
    aggs.append(zero_sum(F.when(F.col("src") == "payroll", F.col("amount"))).alias("labor"))
    return aggs


def _finish_summary(df: DataFrame) -> DataFrame:
    expense = sum((F.col(c) for c in [*EXPENSE_BUCKETS, "labor"]), F.lit(0))
    return (df.withColumn("expense", expense.cast(MONEY_SUM))
              .withColumn("net", (F.col("revenue") - F.col("expense")).cast(MONEY_SUM)))


def financial_summary(main: DataFrame, card: DataFrame, payroll: DataFrame, start, end) -> DataFrame:
    """Always one row: revenue, six expense buckets, labor (net pay), total expense and net profit."""
    out = _finish_summary(pnl_rows(main, card, payroll, start, end).agg(*_summary_aggs()))
    return out.select(*SUMMARY_COLUMNS)


def expense_breakdown(summary: DataFrame, positive_only: bool = False) -> DataFrame:
    """The seven expense buckets of a summary row as (category, amount) rows for a chart."""
    stack = ", ".join(f"'{label}', {col}" for label, col in BREAKDOWN_ROWS)
    rows = summary.selectExpr(f"stack({len(BREAKDOWN_ROWS)}, {stack}) AS (category, amount)")
    rows = rows.select("category", F.col("amount").cast(MONEY_SUM).alias("amount"))
    return rows.filter(F.col("amount") > 0) if positive_only else rows


def daily_revenue(main: DataFrame, start, end) -> DataFrame:
    """Signed sales revenue per day (category exactly 'Sales Revenue'), oldest first."""
    return (main.filter(between_dates("date", start, end) & (F.col("category") == "Sales Revenue"))
            .groupBy("date").agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"))
            .orderBy("date"))


def overall_budget_total(overall: DataFrame, month: str) -> DataFrame:
    """Sum of the overall budgets set for ``month`` (NULL amounts count 0); one row."""
    return overall.filter(F.col("month") == month).agg(
        zero_sum(F.coalesce(F.col("amount"), F.lit(0))).alias("total"))


def dashboard_kpis(main: DataFrame, card: DataFrame, payroll: DataFrame, overall: DataFrame,
                   start, end, as_of_month: str) -> DataFrame:
    """Headline figures: revenue, expense, balance (revenue - expense), gross profit, month's overall budget."""
    summary = financial_summary(main, card, payroll, start, end)
    budget = overall_budget_total(overall, as_of_month).withColumnRenamed("total", "overall_budget")
    return summary.crossJoin(budget).select(
        "revenue", "expense",
        F.col("net").alias("current_balance"),
        (F.col("revenue") - F.col("cogs")).cast(MONEY_SUM).alias("gross_profit"),
        "overall_budget",
    )


def monthly_financial_summary(main: DataFrame, card: DataFrame, payroll: DataFrame,
                              first_month: str, last_month: str) -> DataFrame:
    """One profit-and-loss row per calendar month of the period, zero-filled months included.

    One grouped aggregate keyed by month replaces a query per month; the month calendar is
    generated (its size is the number of months, not the data) and left-joined.
    """
    start = f"{first_month}-01"
    end = F.last_day(F.lit(f"{last_month}-01").cast("date"))
    rows = pnl_rows(main, card, payroll).filter(
        F.col("date").between(F.lit(start).cast("date"), end))
    sums = (rows.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(*_summary_aggs()))
    calendar = (rows.sparkSession.range(1)
                .select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(f"{last_month}-01").cast("date"),
                                             F.expr("INTERVAL 1 MONTH"))).alias("d"))
                .select(F.date_format("d", "yyyy-MM").alias("month")))
    joined = calendar.join(sums, "month", "left")
    filled = joined.select("month", *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM).alias(c)
                                      for c in ["revenue", *EXPENSE_BUCKETS, "labor"]])
    other = sum((F.col(c) for c in ["marketing", "supplies", "utilities", "other"]), F.lit(0))
    out = _finish_summary(filled).withColumn("other_buckets", other.cast(MONEY_SUM))
    return out.select("month", "revenue", "cogs", "operating", "other_buckets", "labor", "expense", "net").orderBy("month")


def report_ledger_section(ledger_rows: DataFrame, width: int = 55) -> DataFrame:
    """Format detailed-cashflow rows for export: description cut to ``width`` characters, money text."""
    return ledger_rows.select(
        "date",
        F.substring("description", 1, width).alias("description"),
        "category",
        money_text("amount").alias("amount_text"),
    )


_PNL_RANGE = "BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'"

FINANCIAL_SUMMARY_SQL = f"""
WITH b AS (
  SELECT 'main' AS src, upper(category) AS ucat, amount FROM checking_account_main WHERE date {_PNL_RANGE}
  UNION ALL SELECT 'card', upper(category), amount FROM credit_card_account WHERE date {_PNL_RANGE}
), s AS (
  SELECT coalesce(sum(amount) FILTER (WHERE src = 'main' AND ucat = 'SALES REVENUE'), 0) AS revenue,
         coalesce(sum(abs(amount)) FILTER (WHERE ucat = 'COGS'), 0) AS cogs,
         coalesce(sum(abs(amount)) FILTER (WHERE ucat = 'MARKETING'), 0) AS marketing,
         coalesce(sum(abs(amount)) FILTER (WHERE ucat = 'SUPPLIES'), 0) AS supplies,
         coalesce(sum(abs(amount)) FILTER (WHERE ucat = 'UTILITIES'), 0) AS utilities,
         coalesce(sum(abs(amount)) FILTER (WHERE ucat = 'OTHER'), 0) AS other,
         coalesce(sum(abs(amount)) FILTER (WHERE ucat = 'OPERATING EXPENSE'), 0) AS operating,
         (SELECT coalesce(sum(net_pay), 0) FROM payroll_history WHERE pay_date {_PNL_RANGE}) AS labor
  FROM b
)
SELECT revenue, cogs, marketing, supplies, utilities, other, operating, labor,
       cogs + marketing + supplies + utilities + other + operating + labor AS expense,
       revenue - (cogs + marketing + supplies + utilities + other + operating + labor) AS net
FROM s
"""

EXPENSE_BREAKDOWN_SQL = f"""
WITH s AS ({FINANCIAL_SUMMARY_SQL})
SELECT 'payroll' AS category, labor AS amount FROM s
UNION ALL SELECT 'cogs', cogs FROM s
UNION ALL SELECT 'marketing', marketing FROM s
UNION ALL SELECT 'operating', operating FROM s
UNION ALL SELECT 'supplies', supplies FROM s
UNION ALL SELECT 'utilities', utilities FROM s
UNION ALL SELECT 'other', other FROM s
"""

DAILY_REVENUE_SQL = f"""
SELECT date, sum(amount) AS revenue FROM checking_account_main
WHERE category = 'Sales Revenue' AND date {_PNL_RANGE}
GROUP BY date ORDER BY date
"""

OVERALL_BUDGET_TOTAL_SQL = """
SELECT coalesce(sum(coalesce(amount, 0)), 0) AS total FROM overall_budgets WHERE month = '2024-11'
"""

DASHBOARD_KPIS_SQL = f"""
WITH s AS ({FINANCIAL_SUMMARY_SQL})
SELECT revenue, expense, net AS current_balance, revenue - cogs AS gross_profit,
       (SELECT coalesce(sum(coalesce(amount, 0)), 0) FROM overall_budgets WHERE month = '2024-12') AS overall_budget
FROM s
"""

MONTHLY_FINANCIAL_SUMMARY_SQL = """
WITH months AS (
  SELECT strftime(d, '%Y-%m') AS month FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)
), b AS (
  SELECT strftime(date, '%Y-%m') AS month, 'main' AS src, upper(category) AS ucat, amount FROM checking_account_main
  UNION ALL SELECT strftime(date, '%Y-%m'), 'card', upper(category), amount FROM credit_card_account
  UNION ALL SELECT strftime(pay_date, '%Y-%m'), 'payroll', NULL, net_pay FROM payroll_history
), s AS (
  SELECT month,
         coalesce(sum(amount) FILTER (WHERE src = 'main' AND ucat = 'SALES REVENUE'), 0) AS revenue,
         coalesce(sum(abs(amount)) FILTER (WHERE src <> 'payroll' AND ucat = 'COGS'), 0) AS cogs,
         coalesce(sum(abs(amount)) FILTER (WHERE src <> 'payroll' AND ucat = 'OPERATING EXPENSE'), 0) AS operating,
         coalesce(sum(abs(amount)) FILTER (WHERE src <> 'payroll'
                                            AND ucat IN ('MARKETING', 'SUPPLIES', 'UTILITIES', 'OTHER')), 0) AS other_buckets,
         coalesce(sum(amount) FILTER (WHERE src = 'payroll'), 0) AS labor
  FROM b WHERE month IS NOT NULL GROUP BY month
)
SELECT m.month, coalesce(revenue, 0) AS revenue, coalesce(cogs, 0) AS cogs, coalesce(operating, 0) AS operating,
       coalesce(other_buckets, 0) AS other_buckets, coalesce(labor, 0) AS labor,
       coalesce(cogs, 0) + coalesce(operating, 0) + coalesce(other_buckets, 0) + coalesce(labor, 0) AS expense,
       coalesce(revenue, 0) - (coalesce(cogs, 0) + coalesce(operating, 0) + coalesce(other_buckets, 0)
                               + coalesce(labor, 0)) AS net
FROM months m LEFT JOIN s USING (month)
ORDER BY m.month
"""


FINANCIAL_REPORT_SQL = f"""
SELECT strftime(date, '%Y-%m-%d') AS date, substring(description, 1, 55) AS description, category,
       '$' || format('{{:,.2f}}', CAST(amount AS DOUBLE)) AS amount_text
FROM (
  SELECT date, description, category, amount FROM checking_account_main
  UNION ALL SELECT date, description, category, amount FROM checking_account_secondary
  UNION ALL SELECT date, vendor, category, amount FROM credit_card_account
  UNION ALL SELECT pay_date, employee_name, 'PAYROLL/LABOR', -total_business_cost FROM payroll_history
) u
WHERE date {_PNL_RANGE} AND upper(trim(category, ' ')) NOT IN ('TRANSFER', 'PAYMENT', 'CREDIT CARD PAYMENT')
ORDER BY u.date
"""

PUBLISH_LEDGER_SNAPSHOT_SQL = """
SELECT source, strftime(date, '%Y-%m') AS month, date, description, category, amount FROM (
  SELECT 'main' AS source, date, description, category, amount FROM checking_account_main
  UNION ALL SELECT 'secondary', date, description, category, amount FROM checking_account_secondary
  UNION ALL SELECT 'card', date, vendor, category, amount FROM credit_card_account
  UNION ALL SELECT 'payroll', pay_date, employee_name, 'PAYROLL/LABOR', -total_business_cost FROM payroll_history
) u
"""
