"""Hand-computed cases for the reporting, entry and budget rules, including odd rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal


from ledgerline.operators import budgets as B
from ledgerline.operators import entries as E
from ledgerline.operators import forecast as FC
from ledgerline.operators import ledger as L
from ledgerline.operators.budget_replay import apply_budget_changes
from tests import builders as T
from tests.builders import d, m, ts

RANGE = ("2022-01-01", "2022-12-31")


def empty(spark):
    return (T.main(spark, []), T.main(spark, []), T.card(spark, []), T.payroll(spark, []), T.entries(spark, []))


def test_internal_movements_and_null_categories_leave_the_detail(spark):
    main = T.main(spark, [
        {"date": d("2022-05-01"), "category": None, "amount": m(1)},
        {"date": d("2022-05-01"), "category": " transfer ", "amount": m(2)},
        {"date": d("2022-05-01"), "category": "\ttransfer", "amount": m(3)},
        {"date": d("2022-05-01"), "category": "Marketing", "amount": m(4)},
    ])
    _, secondary, card, payroll, _ = empty(spark)
    rows = L.detailed_cashflow(L.unified_ledger(main, secondary, card, payroll), *RANGE).collect()
    assert sorted(r["amount"] for r in rows) == [Decimal("3.00"), Decimal("4.00")]


def test_routing_depends_on_origin(spark):
    entries = T.entries(spark, [
        {"id": 1, "date": d("2022-01-05"), "entry_type": "expense", "category": "payroll/labor", "description": "Ana",
         "balance": m(10)},
        {"id": 2, "date": d("2022-01-05"), "entry_type": "expense", "category": "payroll/labor", "description": "Ana",
         "staff_name": "Admin", "balance": m(10)},
        {"id": 3, "date": d("2022-01-05"), "entry_type": "expense", "category": "Payroll", "description": "Bo",
         "staff_name": "", "balance": m(20)},
    ])
    assert [r["id"] for r in E.post_to_payroll(entries).collect()] == [1, 3]
    chk = E.post_to_checking(entries, T.main(spark, [])).collect()
    assert [(r["id"], r["type"], r["transaction_id"]) for r in chk] == [(2, "Debit", "TX-0000000000000002")]


def test_retract_removes_at_most_one_mirror_per_deleted_entry(spark):
    mirror = {"date": d("2022-03-03"), "category": "COGS", "description": "beans", "type": "Debit", "amount": m(9)}
    main = T.main(spark, [
        {**mirror, "transaction_id": "BANK-1"}, {**mirror, "transaction_id": "TX-A"}, {**mirror, "transaction_id": "TX-B"},
        {**mirror, "transaction_id": "TX-C"}, {**mirror, "amount": None}])
    deleted = T.entries(spark, [
        {"id": i, "date": d("2022-03-03"), "entry_type": "expense", "category": "COGS", "description": "beans",
         "staff_name": "Admin", "balance": m(9)} for i in (1, 2)])
    report, _, main_after = E.retract_mirrors(deleted, T.payroll(spark, []), main)
    r = report.first()
    assert (r["requested"], r["present"], r["removed"]) == (2, 4, 2)
    left = sorted(str(x["transaction_id"]) for x in main_after.collect())
    assert len(left) == 3 and "BANK-1" in left and sum(t.startswith("TX-") for t in left) == 1


def test_delete_window_boundaries(spark):
    as_of = "2024-01-20 00:00:00"
    entries = T.entries(spark, [
        {"id": 1, "created_at": ts("2024-01-17 00:00:00")}, {"id": 2, "created_at": ts("2024-01-16 23:59:59")},
        {"id": 3, "created_at": None}, {"id": 4, "created_at": ts("2024-02-01 00:00:00")}])
    allowed = {r["id"]: r["allowed"] for r in E.delete_eligibility(entries, "sale", as_of).collect()}
    assert allowed == {1: True, 2: False, 3: True, 4: True}
    assert all(r["allowed"] for r in E.delete_eligibility(entries, "admin", as_of).collect())


def test_editable_window(spark):
    rows = T.budgets(spark, [{"id": i, "month": mo, "category": "COGS", "amount": m(1)}
                             for i, mo in enumerate(["2030-10", "2030-11", "2031-02", "2031-03", "2030-12 ", "2031-1"])])
    got = {r["id"]: r["in_window"] for r in B.budget_month_window(rows, T.overall(spark, []), "2030-11-15").collect()}
    assert got == {0: False, 1: True, 2: True, 3: False, 4: False, 5: False}


def test_accuracy_cases(spark):
    def score(exps):
        months = spark.createDataFrame([(date(2022, i + 1, 1), Decimal(0), Decimal(e)) for i, e in enumerate(exps)],
                                       "month date, rev decimal(28,2), exp decimal(28,2)")
        return FC.forecast_accuracy(months).first()["accuracy"]
    assert score([100]) == "N/A"
    assert score([100, 100]) == "100.0%"
    assert score([100, 0]) == "61.0%"


def test_forecast_growth(spark):
    months = spark.createDataFrame([(date(2022, 1, 1), Decimal(100), Decimal(50)), (date(2022, 2, 1), Decimal(300), Decimal(150))],
                                   "month date, rev decimal(28,2), exp decimal(28,2)")
    rows = FC.forecast(months, "2022-06").collect()
    assert [r["month"] for r in rows] == ["July 2022", "August 2022", "September 2022"]
    assert rows[0]["revenue"] == 202.0 and rows[0]["expense"] == 100.5 and rows[0]["profit"] == 101.5


def _rule_world(spark):
    overall = T.overall(spark, [{"id": 1, "month": "2024-11", "amount": m(1000)},
                                {"id": 2, "month": "2024-12", "amount": None}])
    budgets = T.budgets(spark, [
        {"id": 10, "month": "2024-11", "category": "COGS", "subcategory": None, "amount": m(300)},
        {"id": 11, "month": "2024-11", "category": "COGS", "subcategory": "milk", "amount": m(200)},
        {"id": 12, "month": "2024-11", "category": "Ops", "subcategory": " ", "amount": m(500)},
    ])
    return budgets, overall


def test_budget_create_rules_fire_and_pass_at_equality(spark):
    budgets, overall = _rule_world(spark)
    reqs = T.requests(spark, [
        {"seq": 1, "target": "budget", "op": "create", "month": "2024-11", "category": "COGS", "subcategory": "tea", "amount": None},
        {"seq": 2, "target": "budget", "op": "create", "month": "2025-01", "category": "COGS", "subcategory": None, "amount": m(1)},
        {"seq": 3, "target": "budget", "op": "create", "month": "2024-11", "category": "COGS", "subcategory": "milk", "amount": m(1)},
        {"seq": 4, "target": "budget", "op": "create", "month": "2024-11", "category": "Tea", "subcategory": "x", "amount": m(1)},
        {"seq": 5, "target": "budget", "op": "create", "month": "2024-11", "category": "COGS", "subcategory": "tea", "amount": m(100.01)},
        {"seq": 6, "target": "budget", "op": "create", "month": "2024-11", "category": "COGS", "subcategory": "tea", "amount": m(100)},
        {"seq": 7, "target": "budget", "op": "create", "month": "2024-11", "category": "Bakery", "subcategory": None, "amount": m(200.01)},
        {"seq": 8, "target": "budget", "op": "create", "month": "2024-11", "category": "Bakery", "subcategory": None, "amount": m(200)},
        {"seq": 9, "target": "budget", "op": "create", "month": "2024-12", "category": "COGS", "subcategory": None, "amount": m(1)},
        {"seq": 10, "target": "budget", "op": "create", "month": "2024-11", "category": "Ops", "subcategory": "", "amount": m(1)},
    ])
    got = {r["seq"]: r["verdict"] for r in B.validate_budget_create(reqs, budgets, overall).collect()}
    assert got == {1: "invalid", 2: "no_overall", 3: "duplicate", 4: "no_main", 5: "sub_exceeds_main", 6: "ok",
                   7: "exceeds_overall", 8: "ok", 9: "exceeds_overall", 10: "duplicate"}


def test_budget_update_is_judged_without_its_own_row(spark):
    budgets, overall = _rule_world(spark)
    reqs = T.requests(spark, [
        {"seq": 1, "target": "budget", "op": "update", "id": 11, "month": "2024-11", "category": "COGS", "subcategory": "milk", "amount": m(300)},
        {"seq": 2, "target": "budget", "op": "update", "id": 10, "month": "2024-11", "category": "COGS", "subcategory": None, "amount": m(199)},
        {"seq": 3, "target": "budget", "op": "update", "id": 99, "month": "2024-11", "category": "COGS", "subcategory": "x", "amount": m(1)},
        {"seq": 4, "target": "budget", "op": "update", "id": 12, "month": "2024-11", "category": "Ops", "subcategory": None, "amount": m(700)},
    ])
    got = {r["seq"]: r["verdict"] for r in B.validate_budget_update(reqs, budgets, overall).collect()}
    assert got == {1: "ok", 2: "main_below_subs", 3: "not_found", 4: "ok"}


def test_delete_and_overall_rules(spark):
    budgets, overall = _rule_world(spark)
    dels = T.requests(spark, [{"seq": 1, "target": "budget", "op": "delete", "id": 10},
                              {"seq": 2, "target": "budget", "op": "delete", "id": 11},
                              {"seq": 3, "target": "budget", "op": "delete", "id": 77}])
    got = {r["seq"]: r["verdict"] for r in B.validate_budget_delete(dels, budgets, "2024-11-15").collect()}
    assert got == {1: "current_month", 2: "ok", 3: "not_found"}
    creates = T.requests(spark, [
        {"seq": 1, "target": "overall", "op": "create", "month": "2024-11", "amount": m(5000)},
        {"seq": 2, "target": "overall", "op": "create", "month": "2025-03", "amount": m(5000)},
        {"seq": 3, "target": "overall", "op": "create", "month": "2025-01", "amount": None},
        {"seq": 4, "target": "overall", "op": "create", "month": "2025-01", "amount": m(5)}])
    got = {r["seq"]: r["verdict"] for r in B.validate_overall_create(creates, overall, budgets, "2024-11-15").collect()}
    assert got == {1: "month_exists", 2: "out_of_window", 3: "invalid", 4: "ok"}
    updates = T.requests(spark, [
        {"seq": 1, "target": "overall", "op": "update", "id": 1, "month": "2024-11", "amount": m(799.99)},
        {"seq": 2, "target": "overall", "op": "update", "id": 1, "month": "2024-11", "amount": m(800)},
        {"seq": 3, "target": "overall", "op": "update", "id": 5, "month": "2024-12", "amount": m(1)}])
    got = {r["seq"]: r["verdict"] for r in B.validate_overall_update(updates, overall, budgets, "2024-11-15").collect()}
    assert got == {1: "overall_below_mains", 2: "ok", 3: "not_found"}


def test_replay_uses_only_accepted_requests(spark):
    overall = T.overall(spark, [{"id": 1, "month": "2024-12", "amount": m(1000)}])
    budgets = T.budgets(spark, [{"id": 5, "month": "2024-12", "category": "COGS", "subcategory": None, "amount": m(100)}])
    reqs = T.requests(spark, [
        {"seq": s, "target": "budget", "op": "create", "month": "2024-12", "category": "COGS", "subcategory": f"s{s}",
         "amount": m(a)} for s, a in ((1, 60), (2, 50), (3, 30))])
    after, _, verdicts = apply_budget_changes(budgets, overall, reqs, "2024-11-15")
    assert {r["seq"]: r["verdict"] for r in verdicts.collect()} == {1: "ok", 2: "sub_exceeds_main", 3: "ok"}
    assert sorted((r["id"], r["subcategory"]) for r in after.collect() if r["subcategory"]) == [(6, "s1"), (7, "s3")]


def test_empty_batches(spark):
    from ledgerline.operators.common import with_positions
    assert with_positions(spark.range(0).withColumnRenamed("id", "k"), ["k"], "pos").count() == 0
    budgets, overall = _rule_world(spark)
    after, overall_after, verdicts = apply_budget_changes(budgets, overall, T.requests(spark, []), "2024-11-15")
    assert verdicts.count() == 0 and after.count() == 3 and overall_after.count() == 2
    company = spark.createDataFrame([(1, "2024-01", Decimal("5.00"))], "id bigint, month string, amount decimal(18,2)")
    table, company_verdicts = B.apply_company_budget_changes(company, T.requests(spark, []))
    assert company_verdicts.count() == 0 and table.count() == 1
