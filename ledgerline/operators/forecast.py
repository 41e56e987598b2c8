"""Cash-flow history and the three-month forecast.

History is one signed amount per movement: bank rows as stored (a debit stored as a positive
amount counts as money in), card rows as minus their absolute amount and paychecks as minus
their absolute net pay.  Everything reduces to one row per month or per
source before any cross join, so the projection works on a few dozen rows whatever the data size.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.functions.dates import month_label
from ledgerline.schemas import MONEY, MONEY_SUM

# Spending-source labels of the category split, keyed by history source.
SOURCE_LABELS = {"main": "Operating Expenses", "card": "Credit Card Payments", "payroll": "Payroll/Labor"}

REVENUE_GROWTH = 1.01
EXPENSE_GROWTH = 1.005
EXPENSE_FLOOR = 0.95
ACCURACY_FLOOR = 61.0
EPSILON = 1e-9
HORIZON = 3


def cash_history(main: DataFrame, card: DataFrame, payroll: DataFrame) -> DataFrame:
    """(src, date, amount) per movement; the secondary account is not part of the history."""
    return (main.select(F.lit("main").alias("src"), "date", F.col("amount").cast(MONEY).alias("amount"))
            .unionByName(card.select(F.lit("card").alias("src"), "date", (-F.abs("amount")).cast(MONEY).alias("amount")))
            .unionByName(payroll.select(F.lit("payroll").alias("src"), F.col("pay_date").alias("date"),
                                        (-F.abs("net_pay")).cast(MONEY).alias("amount"))))


def monthly_cashflow(history: DataFrame) -> DataFrame:
    """Per calendar month with dated rows: rev = sum of positives, exp = |sum of negatives|."""
    return (history.filter(F.col("date").isNotNull())
            .groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("rev"),
                 F.abs(F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0))).cast(MONEY_SUM).alias("exp"))
            .orderBy("month"))


def expense_weights(history: DataFrame) -> DataFrame:
    """Share of all spending by source: |sum of negatives| / (total + 1e-9); NULL dates count."""
    label = F.create_map(*[F.lit(x) for kv in SOURCE_LABELS.items() for x in kv])
    spend = (history.filter(F.col("amount") < 0).groupBy("src")
             .agg(F.abs(F.sum("amount")).cast("double").alias("spend")))
    total = spend.agg(F.sum("spend").alias("total"))
    return spend.crossJoin(total).select(
        label[F.col("src")].alias("category"),
        (F.col("spend") / (F.col("total") + F.lit(EPSILON))).alias("weight"))


def forecast_accuracy(monthly: DataFrame) -> DataFrame:
    """Stability of monthly spending: max(61, 100 - 100 * mean(|exp - mean| / (exp + 1e-9))).

    Fewer than two months give a NULL score and 'N/A'.  One row.
    """
    stats = monthly.agg(F.count(F.lit(1)).alias("n"), F.avg("exp").cast("double").alias("mu"))
    exp = F.col("exp").cast("double")
    dev = monthly.crossJoin(stats.select("mu")).agg(
        F.avg(F.abs(exp - F.col("mu")) / (exp + F.lit(EPSILON))).alias("v"))
    score = F.greatest(F.lit(ACCURACY_FLOOR), F.lit(100.0) - F.lit(100.0) * F.col("v"))
    out = stats.select("n").crossJoin(dev.select("v"))
    return out.select(
        F.when(F.col("n") >= 2, score).alias("score"),
        F.when(F.col("n") >= 2, F.format_string("%.1f%%", F.round(score, 1))).otherwise(F.lit("N/A")).alias("accuracy"))


def target_month(target_date: str) -> str:
    """'yyyy-MM-dd' or 'yyyy-MM' -> first day of that month, 'yyyy-MM-01'."""
    m = re.match(r"^\s*(\d{4})-(\d{1,2})(?:-(\d{1,2}))?\s*$", target_date or "")
    if not m:
        raise ValueError(f"target date must be yyyy-MM-dd or yyyy-MM: {target_date!r}")
    return f"{int(m.group(1)):04d}-{int(m.group(2)):02d}-01"


def _projection(monthly: DataFrame, target_date: str) -> DataFrame:
    """Unrounded k = 1..3 projection: k, month label, revenue, expense."""
    base = F.lit(target_month(target_date)).cast("date")
    means = monthly.agg(F.avg("rev").cast("double").alias("r"), F.avg("exp").cast("double").alias("e"),
                        F.count(F.lit(1)).alias("n"))
    ks = means.filter(F.col("n") > 0).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
    return ks.select(
        F.col("k").cast("int").alias("k"),
        month_label(F.add_months(base, F.col("k"))).alias("month"),
        (F.col("r") * F.pow(F.lit(REVENUE_GROWTH), F.col("k"))).alias("revenue"),
        F.greatest(F.col("e") * F.pow(F.lit(EXPENSE_GROWTH), F.col("k")), F.lit(EXPENSE_FLOOR) * F.col("e")).alias("expense"),
    )


def forecast(monthly: DataFrame, target_date: str) -> DataFrame:
    """Three projected months: revenue grows 1% a month, expense 0.5%; profit from unrounded values."""
    p = _projection(monthly, target_date)
    return p.select("k", "month", F.round("revenue", 2).alias("revenue"), F.round("expense", 2).alias("expense"),
                    F.round(F.col("revenue") - F.col("expense"), 2).alias("profit")).orderBy("k")


def forecast_categories(monthly: DataFrame, weights: DataFrame, target_date: str) -> DataFrame:
    """Each projected month's expense split by source weight, largest first (rank 1)."""
    p = _projection(monthly, target_date)
    split = p.crossJoin(weights).select(
        "k", "month", "category", F.round(F.col("expense") * F.col("weight"), 2).alias("value"))
    w = Window.partitionBy("k").orderBy(F.col("value").desc(), F.col("category").asc())
    return split.withColumn("rank", F.row_number().over(w).cast("int"))


def predict_finances(monthly: DataFrame, weights: DataFrame, target_date: str) -> DataFrame:
    """The forecast bundle in long form: an accuracy row, then per month its totals and ranked split."""
    acc = forecast_accuracy(monthly).select(
        F.lit("accuracy").alias("section"), F.lit(None).cast("int").alias("k"), F.lit(None).cast("string").alias("month"),
        F.lit(None).cast("string").alias("category"), F.col("score").alias("value"), F.lit(None).cast("int").alias("rank"),
        F.col("accuracy").alias("text"))
    fc = forecast(monthly, target_date)
    totals = fc.select(F.lit("month").alias("section"), "k", "month",
                       F.explode(F.array(
                           F.struct(F.lit("revenue").alias("c"), F.col("revenue").alias("v")),
                           F.struct(F.lit("expense").alias("c"), F.col("expense").alias("v")),
                           F.struct(F.lit("profit").alias("c"), F.col("profit").alias("v")))).alias("x"))
    totals = totals.select("section", "k", "month", F.col("x.c").alias("category"), F.col("x.v").alias("value"),
                           F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("text"))
    cats = forecast_categories(monthly, weights, target_date).select(
        F.lit("category").alias("section"), "k", "month", "category", "value", "rank",
        F.lit(None).cast("string").alias("text"))
    return acc.unionByName(totals).unionByName(cats)


def forecast_backtest(monthly: DataFrame) -> DataFrame:
    """The projection as each past month would have made it, beside what the next three months brought.

    Means cover the history up to and including ``known_to``; months absent from history are
    left out.  The windows run over one row per calendar month, so they need no partitioning.
    """
    months = F.year("month") * 12 + F.month("month")
    seen = Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = {k: F.max(F.struct("rev", "exp")).over(Window.orderBy("_at").rangeBetween(k, k)) for k in range(1, HORIZON + 1)}
    tries = monthly.withColumn("_at", months).select(
        F.col("month").alias("known_to"),
        F.avg(F.col("rev").cast("double")).over(seen).alias("r"), F.avg(F.col("exp").cast("double")).over(seen).alias("e"),
        F.array(*[F.struct(F.lit(k).alias("k"), actual.alias("actual")) for k, actual in later.items()]).alias("tries"))
    rows = tries.select("known_to", "r", "e", F.inline("tries")).filter(F.col("actual").isNotNull())
    expense = F.col("e") * F.pow(F.lit(EXPENSE_GROWTH), F.col("k"))
    actual = F.col("actual.exp").cast("double")
    return rows.select(
        "known_to", "k", F.add_months("known_to", F.col("k")).alias("month"),
        (F.col("r") * F.pow(F.lit(REVENUE_GROWTH), F.col("k"))).alias("revenue"), expense.alias("expense"),
        F.col("actual.rev").alias("actual_revenue"), F.col("actual.exp").alias("actual_expense"),
        F.when(actual != 0, F.abs(expense - actual) / actual).alias("expense_error"))


def expense_trend_model(history: DataFrame, target_date: str, horizon: int = HORIZON) -> DataFrame:
    """Least-squares line of monthly expense per source, projected ``horizon`` months past the target.

    The fit is closed form from five sums per source (n, Σx, Σy, Σxy, Σx²), x being months
    since 1970, so it is one grouped aggregate over (source, month) rows.  A source with one
    month gets a flat line.  Output per source and k: the fitted slope and intercept and the
    projected expense (never below 0).
    """
    label = F.create_map(*[F.lit(x) for kv in SOURCE_LABELS.items() for x in kv])
    monthly = (history.filter(F.col("date").isNotNull())
               .groupBy("src", F.trunc("date", "month").alias("m"))
               .agg(F.abs(F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0))).cast("double").alias("y")))
    x = F.months_between(F.col("m"), F.lit("1970-01-01").cast("date")).cast("double")
    sums = monthly.groupBy("src").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(x).alias("sx"), F.sum("y").alias("sy"),
        F.sum(x * F.col("y")).alias("sxy"), F.sum(x * x).alias("sxx"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = sums.select("src", "n", slope.alias("slope"), "sx", "sy")
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    base = F.lit(target_month(target_date)).cast("date")
    out = fit.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target_x = F.months_between(F.add_months(base, F.col("k")), F.lit("1970-01-01").cast("date")).cast("double")
    return out.select(
        label[F.col("src")].alias("category"), F.col("k").cast("int").alias("k"),
        month_label(F.add_months(base, F.col("k"))).alias("month"),
        "slope", "intercept", F.col("n").cast("long").alias("months"),
        F.round(F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * target_x), 2).alias("expense"))


_HISTORY_SQL = """
  SELECT 'main' AS src, date, amount AS amt FROM checking_account_main
  UNION ALL SELECT 'card', date, -abs(amount) FROM credit_card_account
  UNION ALL SELECT 'payroll', pay_date, -abs(net_pay) FROM payroll_history
"""

MONTHLY_CASHFLOW_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       coalesce(sum(amt) FILTER (WHERE amt > 0), 0) AS rev,
       abs(coalesce(sum(amt) FILTER (WHERE amt < 0), 0)) AS exp
FROM ({_HISTORY_SQL}) h WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

FORECAST_BACKTEST_SQL = f"""
WITH m AS ({MONTHLY_CASHFLOW_SQL}),
p AS (
  SELECT a.month AS known_to, CAST(k AS INTEGER) AS k, CAST(a.month + to_months(k) AS DATE) AS month,
         avg(CAST(b.rev AS DOUBLE)) * pow(1.01, k) AS revenue, avg(CAST(b.exp AS DOUBLE)) * pow(1.005, k) AS expense
  FROM m a JOIN m b ON b.month <= a.month, (SELECT unnest([1, 2, 3]) AS k) ks GROUP BY a.month, k
)
SELECT known_to, k, p.month, revenue, expense, m.rev AS actual_revenue, m.exp AS actual_expense,
       abs(expense - CAST(m.exp AS DOUBLE)) / nullif(CAST(m.exp AS DOUBLE), 0) AS expense_error
FROM p JOIN m ON p.month = m.month
"""

_WEIGHTS_SQL = f"""
  SELECT CASE src WHEN 'main' THEN 'Operating Expenses' WHEN 'card' THEN 'Credit Card Payments'
                  ELSE 'Payroll/Labor' END AS category,
         CAST(spend AS DOUBLE) / (sum(CAST(spend AS DOUBLE)) OVER () + 0.000000001) AS weight
  FROM (SELECT src, abs(sum(amt)) AS spend FROM ({_HISTORY_SQL}) h WHERE amt < 0 GROUP BY src) s
"""

EXPENSE_WEIGHTS_SQL = f"SELECT * FROM ({_WEIGHTS_SQL}) w"

FORECAST_ACCURACY_SQL = f"""
WITH m AS ({MONTHLY_CASHFLOW_SQL}),
st AS (SELECT count(*) AS n, avg(CAST(exp AS DOUBLE)) AS mu FROM m),
v AS (SELECT avg(abs(CAST(exp AS DOUBLE) - mu) / (CAST(exp AS DOUBLE) + 0.000000001)) AS v FROM m, st)
SELECT CASE WHEN n >= 2 THEN greatest(61.0, 100 - 100 * v) END AS score,
       CASE WHEN n >= 2 THEN printf('%.1f%%', round(greatest(61.0, 100 - 100 * v), 1)) ELSE 'N/A' END AS accuracy
FROM st, v
"""

_PROJECTION_SQL = f"""
  SELECT CAST(k AS INTEGER) AS k, strftime(DATE '2024-12-01' + to_months(k), '%B %Y') AS month,
         r * pow(1.01, k) AS revenue, greatest(e * pow(1.005, k), 0.95 * e) AS expense
  FROM (SELECT avg(CAST(rev AS DOUBLE)) AS r, avg(CAST(exp AS DOUBLE)) AS e, count(*) AS n
        FROM ({MONTHLY_CASHFLOW_SQL}) m) a, (SELECT unnest([1, 2, 3]) AS k) ks
  WHERE n > 0
"""

FORECAST_SQL = f"""
SELECT k, month, round(revenue, 2) AS revenue, round(expense, 2) AS expense, round(revenue - expense, 2) AS profit
FROM ({_PROJECTION_SQL}) p ORDER BY k
"""

FORECAST_CATEGORIES_SQL = f"""
SELECT k, month, category, value,
       CAST(row_number() OVER (PARTITION BY k ORDER BY value DESC, category) AS INTEGER) AS rank
FROM (SELECT k, month, category, round(expense * weight, 2) AS value FROM ({_PROJECTION_SQL}) p, ({_WEIGHTS_SQL}) w) s
"""
