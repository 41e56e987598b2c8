"""Ordered budget replay equals judging each request, in order, with the request validators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import budgets as B
from ledgerline.operators.budget_replay import apply_budget_changes, month_events
from ledgerline.schemas import BUDGET_REQUESTS, BUDGETS, OVERALL_BUDGETS
from ledgerline.sources.tables import Books
from tests import builders as T

AS_OF = "2024-11-15"


def _one_at_a_time(spark, budgets, overall, requests):
    """The specification executed literally: judge a request alone against the current tables, apply it."""
    brows = {r["id"]: r.asDict() for r in budgets.collect()}
    orows = {r["id"]: r.asDict() for r in overall.collect()}
    next_b, next_o = max(brows, default=0), max(orows, default=0)
    verdicts = {}
    for q in sorted(requests.collect(), key=lambda r: r["seq"]):
        bdf = spark.createDataFrame([tuple(r[c] for c in BUDGETS.names) for r in brows.values()], BUDGETS)
        odf = spark.createDataFrame([tuple(r[c] for c in OVERALL_BUDGETS.names) for r in orows.values()], OVERALL_BUDGETS)
        one = spark.createDataFrame([tuple(q)], BUDGET_REQUESTS)
        judge = {
            ("budget", "create"): lambda: B.validate_budget_create(one, bdf, odf),
            ("budget", "update"): lambda: B.validate_budget_update(one, bdf, odf),
            ("budget", "delete"): lambda: B.validate_budget_delete(one, bdf, AS_OF),
            ("overall", "create"): lambda: B.validate_overall_create(one, odf, bdf, AS_OF),
            ("overall", "update"): lambda: B.validate_overall_update(one, odf, bdf, AS_OF),
            ("overall", "delete"): lambda: B.validate_overall_delete(one, odf, AS_OF),
        }.get((q["target"], q["op"]))
        verdict = judge().first()["verdict"] if judge else "invalid"
        verdicts[q["seq"]] = verdict
        if verdict != "ok":
            continue
        if q["target"] == "budget":
            if q["op"] == "create":
                next_b += 1
                brows[next_b] = {"id": next_b, "month": q["month"], "category": q["category"],
                                 "subcategory": q["subcategory"], "amount": q["amount"]}
            elif q["op"] == "update":
                brows[q["id"]].update(month=q["month"], category=q["category"], subcategory=q["subcategory"],
                                      amount=q["amount"])
            else:
                del brows[q["id"]]
        else:
            if q["op"] == "create":
                next_o += 1
                orows[next_o] = {"id": next_o, "month": q["month"], "amount": q["amount"], "description": q["description"]}
            elif q["op"] == "update":
                orows[q["id"]].update(month=q["month"], amount=q["amount"], description=q["description"])
            else:
                del orows[q["id"]]
    return brows, orows, verdicts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_one_request_at_a_time(spark, data_dir, folder):
    b = Books(spark, f"{data_dir}/{folder}")
    reqs = b.budget_requests.filter(F.col("target").isin("budget", "overall")).orderBy("seq")
    reqs = spark.createDataFrame(reqs.collect(), BUDGET_REQUESTS)
    brows, orows, expected = _one_at_a_time(spark, b.budgets, b.overall_budgets, reqs)
    after_b, after_o, verdicts = apply_budget_changes(b.budgets, b.overall_budgets, reqs, AS_OF)
    assert {r["seq"]: r["verdict"] for r in verdicts.collect()} == expected
    assert {r["id"]: tuple(r) for r in after_b.collect()} == {i: tuple(r[c] for c in BUDGETS.names) for i, r in brows.items()}
    assert {r["id"]: tuple(r) for r in after_o.collect()} == {i: tuple(r[c] for c in OVERALL_BUDGETS.names) for i, r in orows.items()}


def test_rows_that_move_between_months_in_turn(spark):
    """Each request needs the outcome of one in another month: the row must be let go before its place is free."""
    budgets = T.budgets(spark, [{"id": i, "month": f"2024-{i:02d}", "category": "COGS", "amount": T.m(10)} for i in range(1, 7)])
    overall = T.overall(spark, [{"id": i, "month": f"2024-{i:02d}", "amount": T.m(10)} for i in range(1, 9)])
    moves = [(6, 7), (5, 6), (4, 5), (3, 4), (2, 3), (1, 2), (1, 3), (1, 1)]
    asked = [{"seq": n, "target": "budget", "op": "update", "id": i, "month": f"2024-{to:02d}", "category": "COGS", "amount": T.m(10)}
             for n, (i, to) in enumerate(moves, start=1)]
    asked += [{"seq": 20, "target": "budget", "op": "delete", "id": 6}, {"seq": 21, "target": "budget", "op": "delete", "id": 6},
              {"seq": 22, "target": "budget", "op": "create", "month": "2024-07", "category": "COGS", "amount": T.m(3)}]
    after, _, verdicts = apply_budget_changes(budgets, overall, T.requests(spark, asked), AS_OF)
    assert [r["verdict"] for r in verdicts.orderBy("seq").collect()] == ["ok"] * 6 + ["duplicate", "ok", "ok", "not_found", "ok"]
    assert {(r["id"], r["month"]) for r in after.collect()} == {(1, "2024-01"), (2, "2024-03"), (3, "2024-04"), (4, "2024-05"), (5, "2024-06"), (7, "2024-07")}


def test_a_group_holds_one_month_only(spark, data_dir):
    b = Books(spark, f"{data_dir}/sf0.01")
    asked = b.budget_requests.filter("target = 'budget'").withColumn("stored_month", F.lit("2024-01"))
    events = month_events(asked, None)
    assert events.filter("op <> 'delete' and home <> coalesce(month, home)").count() == 0


def test_ids_are_looked_up_by_presence(spark):
    """A stored row without a month is found, and an id stored twice gives one verdict."""
    budgets = T.budgets(spark, [{"id": 1, "category": "COGS", "amount": T.m(1)}] + 2 * [{"id": 2, "month": "2023-01", "category": "COGS", "amount": T.m(1)}])
    overall = T.overall(spark, [{"id": 1, "month": "2024-12", "amount": T.m(100)}])
    named = [{"seq": i, "target": "budget", "op": "update", "id": i, "month": "2024-12", "category": "COGS", "amount": T.m(5)} for i in (1, 2, 3)]
    deleted = B.validate_budget_delete(T.requests(spark, named), budgets, AS_OF)
    assert sorted(map(tuple, deleted.collect())) == [(1, "ok"), (2, "ok"), (3, "not_found")]
    updated = B.validate_budget_update(T.requests(spark, named), budgets, overall)
    assert sorted(map(tuple, updated.collect())) == [(1, "ok"), (2, "ok"), (3, "not_found")]
