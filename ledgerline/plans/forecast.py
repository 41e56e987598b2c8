"""Forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import forecast as FC
from ledgerline.plans import defaults as D
from ledgerline.sources.tables import Books


def _history(spark: SparkSession, root: str) -> DataFrame:
    b = Books(spark, root)
    return FC.cash_history(b.main, b.card, b.payroll)


def monthly_cashflow(spark: SparkSession, root: str) -> DataFrame:
    return FC.monthly_cashflow(_history(spark, root))


def expense_weights(spark: SparkSession, root: str) -> DataFrame:
    return FC.expense_weights(_history(spark, root))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return FC.forecast_accuracy(monthly_cashflow(spark, root))


def forecast(spark: SparkSession, root: str, target_date=D.FORECAST_TARGET) -> DataFrame:
    return FC.forecast(monthly_cashflow(spark, root), target_date)


def forecast_categories(spark: SparkSession, root: str, target_date=D.FORECAST_TARGET) -> DataFrame:
    h = _history(spark, root)
    return FC.forecast_categories(FC.monthly_cashflow(h), FC.expense_weights(h), target_date)


def predict_finances(spark: SparkSession, root: str, target_date=D.FORECAST_TARGET) -> DataFrame:
    """Accuracy, projected months and their category split; the monthly table is checkpointed once."""
    from ledgerline.session import checkpoint_root

    checkpoint_root(spark)
    h = _history(spark, root)
    monthly = FC.monthly_cashflow(h).checkpoint()
    return FC.predict_finances(monthly, FC.expense_weights(h), target_date)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return FC.forecast_backtest(monthly_cashflow(spark, root))


def expense_trend_model(spark: SparkSession, root: str, target_date=D.FORECAST_TARGET) -> DataFrame:
    return FC.expense_trend_model(_history(spark, root), target_date)
