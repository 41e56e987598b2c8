"""Suggested categories: held-out agreement, what is learned from, and what is written back."""

from __future__ import annotations
from ledgerline.operators import categorise as C
from ledgerline.operators import payments as P
from ledgerline.schemas import CHECKING
from tests import builders as T


def test_new_descriptions_are_judged_by_their_words(spark):
    history = [("Oat milk", "COGS"), ("oat MILK ", " cogs "), ("oat milk", "Other"), ("card sales", "Sales"), ("cash sales", "Sales"),
               ("cash sales", "Sales"), ("unsorted", None), ("blank", " ")]
    texts = ["OAT MILK", " oat milk", "milk crates", "gift sales", "zzz", "unsorted", "", None, "zzz"]
    found = C.suggest_categories(spark.createDataFrame([(t,) for t in texts], "description string"),
                                 spark.createDataFrame(history, "description string, category string")).collect()
    assert {r["description"]: r["category"] for r in found} == {
        "OAT MILK": "cogs", " oat milk": "cogs", "milk crates": "cogs", "gift sales": "sales", "zzz": "sales", "unsorted": "sales", "": "sales"}
    assert len(found) == 7


def test_without_history_nothing_is_suggested(spark):
    texts = spark.createDataFrame([("a",)], "description string")
    assert C.suggest_categories(texts, spark.createDataFrame([], "description string, category string")).first()["category"] is None


def test_payments_within_a_week_form_one_group(spark):
    pay = lambda day, **more: {"date": T.d(f"2024-01-{day:02d}"), "description": " Mill ", "type": "Debit", "amount": T.m(5), **more}
    bank = [pay(1), pay(1), pay(8), pay(15, transaction_id="x"), pay(23), pay(2, category=" transfer "), pay(3, amount=T.m(-5)), pay(4, description=" ")]
    card = [{"date": T.d("2024-01-24"), "vendor": "MILL", "type": " debit", "amount": T.m(5)}]
    found = P.double_payments(T.main(spark, bank), T.card(spark, card)).collect()
    assert sorted((str(r["first_date"]), str(r["last_date"]), r["payments"], r["account"]) for r in found) == [
        ("2024-01-01", "2024-01-15", 3, "main"), ("2024-01-23", "2024-01-24", 2, "both")]
