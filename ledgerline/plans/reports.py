"""Report jobs: ledger detail, profit and loss, dashboard, exported report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import ledger as L
from ledgerline.operators import reports as R
from ledgerline.plans import defaults as D
from ledgerline.sources.tables import Books


def _ledger(b: Books) -> DataFrame:
    return L.unified_ledger(b.main, b.secondary, b.card, b.payroll)


def unified_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _ledger(Books(spark, root))


def detailed_cashflow(spark: SparkSession, root: str, start=D.REPORT_START, end=D.REPORT_END) -> DataFrame:
    return L.detailed_cashflow(_ledger(Books(spark, root)), start, end)


def recent_activity(spark: SparkSession, root: str, start=D.REPORT_START, as_of=D.DASHBOARD_AS_OF, n: int = 15) -> DataFrame:
    return L.recent_activity(_ledger(Books(spark, root)), start, as_of, n)


def data_bounds(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return L.data_bounds(b.main, b.card, b.payroll)


def ledger_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return L.ledger_duplicate_rows(b.main, b.secondary, b.card)


def financial_summary(spark: SparkSession, root: str, start=D.REPORT_START, end=D.REPORT_END) -> DataFrame:
    b = Books(spark, root)
    return R.financial_summary(b.main, b.card, b.payroll, start, end)


def expense_breakdown(spark: SparkSession, root: str, start=D.REPORT_START, end=D.REPORT_END,
                      positive_only: bool = False) -> DataFrame:
    return R.expense_breakdown(financial_summary(spark, root, start, end), positive_only)


def daily_revenue(spark: SparkSession, root: str, start=D.REPORT_START, end=D.REPORT_END) -> DataFrame:
    return R.daily_revenue(Books(spark, root).main, start, end)


def dashboard_kpis(spark: SparkSession, root: str, start=D.REPORT_START, end=D.REPORT_END,
                   as_of=D.DASHBOARD_AS_OF) -> DataFrame:
    b = Books(spark, root)
    return R.dashboard_kpis(b.main, b.card, b.payroll, b.overall_budgets, start, end, as_of[:7])


def monthly_financial_summary(spark: SparkSession, root: str, first_month=D.FIRST_MONTH,
                              last_month=D.LAST_MONTH) -> DataFrame:
    b = Books(spark, root)
    return R.monthly_financial_summary(b.main, b.card, b.payroll, first_month, last_month)


def financial_dashboard(spark: SparkSession, root: str, start=D.REPORT_START, end=D.REPORT_END,
                        as_of=D.DASHBOARD_AS_OF, n: int = 15) -> DataFrame:
    """The dashboard in long form: kpi rows, the daily revenue trend, the expense chart and recent movements.

    Columns: section, rank, date, label, category, amount, kind.  The profit-and-loss
    summary is computed once and checkpointed; each section is a small frame, unioned.
    """
    from pyspark.sql import functions as F

    from ledgerline.session import checkpoint_root

    checkpoint_root(spark)
    b = Books(spark, root)
    summary = R.financial_summary(b.main, b.card, b.payroll, start, end).checkpoint()
    budget = R.overall_budget_total(b.overall_budgets, as_of[:7])
    kpi = summary.crossJoin(budget).select(
        F.explode(F.array(*[F.struct(F.lit(label).alias("label"), value.cast("decimal(28,2)").alias("amount"))
                            for label, value in [("revenue", F.col("revenue")), ("expense", F.col("expense")),
                                                 ("current_balance", F.col("net")),
                                                 ("gross_profit", F.col("revenue") - F.col("cogs")),
                                                 ("overall_budget", F.col("total"))]])).alias("k"))
    cols = {"section": "string", "rank": "int", "date": "string", "label": "string", "category": "string",
            "amount": "decimal(28,2)", "kind": "string"}

    def shape(df, section, **given):
        return df.select(*[F.lit(section).alias(c) if c == "section" else
                           (given[c] if c in given else (F.col(c) if c in df.columns else F.lit(None))).cast(t).alias(c)
                           for c, t in cols.items()])

    trend = R.daily_revenue(b.main, start, as_of)
    chart = R.expense_breakdown(summary)
    recent = L.recent_activity(L.unified_ledger(b.main, b.secondary, b.card, b.payroll), start, as_of, n)
    parts = [shape(kpi, "kpi", label=F.col("k.label"), amount=F.col("k.amount")),
             shape(trend, "trend", date=F.date_format("date", "yyyy-MM-dd"), amount=F.col("revenue")),
             shape(chart, "chart"),
             shape(recent, "recent", label=F.col("description"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
