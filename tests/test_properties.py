"""Laws the jobs must keep: idempotent import, stable results, sketch tolerances, ordered replay."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import budgets as B
from ledgerline.operators import forecast as FC
from ledgerline.operators import quality as Q
from ledgerline.operators import reports as R
from ledgerline.operators.common import with_positions
from ledgerline.sources.tables import Books


@pytest.fixture(scope="module")
def books(spark, data_dir):
    return Books(spark, f"{data_dir}/sf0.001")


def test_breakdown_sums_to_expense(books):
    summary = R.financial_summary(books.main, books.card, books.payroll, "2021-01-01", "2024-12-31")
    total = R.expense_breakdown(summary).agg(F.sum("amount")).first()[0]
    assert total == summary.first()["expense"]


def test_category_split_sums_to_projected_expense(books):
    history = FC.cash_history(books.main, books.card, books.payroll)
    monthly, weights = FC.monthly_cashflow(history), FC.expense_weights(history)
    projected = {r["k"]: r["expense"] for r in FC.forecast(monthly, "2024-12-31").collect()}
    for k, total in projected.items():
        split = FC.forecast_categories(monthly, weights, "2024-12-31").filter(F.col("k") == k).agg(F.sum("value")).first()[0]
        assert abs(split - total) <= 0.02


def test_results_do_not_depend_on_partitioning(spark, books):
    def run():
        return sorted(R.financial_summary(books.main.repartition(7), books.card.repartition(3), books.payroll,
                                          "2021-01-01", "2024-12-31").first())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    first = run()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert run() == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_positions_are_dense_and_ordered(spark):
    # Large enough that range bounds come from a sample rather than from every row.
    n = 400_000
    df = spark.range(0, n, 1, 16).select(((F.col("id") * 7919) % n).alias("k"))
    got = with_positions(df, ["k"], "pos")
    assert got.filter(F.col("pos") != F.col("k") + 1).count() == 0
    assert got.count() == n


def test_distinct_estimates_within_five_percent(books):
    rows = books.main.filter((F.col("category") != "") & (F.col("description") != ""))
    exact = {r["category"]: r["n"] for r in rows.groupBy("category").agg(F.countDistinct("description").alias("n")).collect()}
    est = {r["category"]: r["distinct_descriptions"] for r in Q.approx_category_catalog_size(books.main).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_top_vendor_thresholds(books):
    rows = books.card.filter(F.col("amount").isNotNull() & F.col("vendor").isNotNull())
    key = F.lower(F.regexp_replace("vendor", r"^\s+|\s+$", ""))
    spend = {r["k"]: float(r["s"]) for r in rows.groupBy(key.alias("k")).agg(F.sum(F.abs("amount")).alias("s")).collect()}
    total = sum(spend.values())
    got = {r["vendor"]: r["share"] for r in Q.top_vendors(books.card).collect()}
    for k, s in spend.items():
        share = s / total
        if share >= 0.01:
            assert k in got and abs(got[k] - share) <= 0.1 * share
        if share < 0.009:
            assert k not in got


def _company_brute_force(table, requests):
    """Sequential replay of company requests, one at a time (the specification, executed literally)."""
    rows = {r["id"]: (r["month"], r["amount"]) for r in table}
    top = max(rows, default=0)
    verdicts = {}
    for q in sorted(requests, key=lambda r: r["seq"]):
        if q["op"] == "create":
            if q["month"] is None or q["amount"] is None:
                verdicts[q["seq"]] = "invalid"
                continue
            top += 1
            rows[top] = (q["month"], q["amount"])
            verdicts[q["seq"]] = "ok"
        elif q["op"] == "update":
            if q["id"] not in rows:
                verdicts[q["seq"]] = "not_found"
            elif q["month"] is None or q["amount"] is None:
                verdicts[q["seq"]] = "invalid"
            else:
                rows[q["id"]] = (q["month"], q["amount"])
                verdicts[q["seq"]] = "ok"
        elif q["op"] == "delete":
            verdicts[q["seq"]] = "ok" if rows.pop(q["id"], None) is not None else "not_found"
        else:
            verdicts[q["seq"]] = "invalid"
    return rows, verdicts


def test_company_changes_equal_sequential_replay(spark, data_dir):
    for folder in ("sf0.001", "sf0.01", "odd"):
        b = Books(spark, f"{data_dir}/{folder}")
        reqs = b.budget_requests.filter(F.col("target") == "company")
        after, verdicts = B.apply_company_budget_changes(b.company_budgets, reqs)
        rows, expected = _company_brute_force(b.company_budgets.collect(), reqs.collect())
        assert {r["id"]: (r["month"], r["amount"]) for r in after.collect()} == rows
        assert {r["seq"]: r["verdict"] for r in verdicts.collect()} == expected


def test_company_ids_continue_after_deletes(spark):
    table = spark.createDataFrame([(1, "2024-01", Decimal("5.00")), (2, "2024-02", Decimal("6.00"))],
                                  "id bigint, month string, amount decimal(18,2)")
    reqs = spark.createDataFrame([
        (1, "company", "delete", 2, None, None, None, None, None),
        (2, "company", "create", None, "2024-03", None, None, Decimal("7.00"), None),
        (3, "company", "update", 3, "2024-04", None, None, Decimal("8.00"), None),
        (4, "company", "update", 2, "2024-04", None, None, Decimal("9.00"), None),
        (5, "company", "delete", 2, None, None, None, None, None)],
        "seq bigint, target string, op string, id bigint, month string, category string, subcategory string, "
        "amount decimal(18,2), description string")
    after, verdicts = B.apply_company_budget_changes(table, reqs)
    assert {r["seq"]: r["verdict"] for r in verdicts.collect()} == {1: "ok", 2: "ok", 3: "ok", 4: "not_found", 5: "not_found"}
    assert sorted((r["id"], r["month"]) for r in after.collect()) == [(1, "2024-01"), (3, "2024-04")]


def test_replay_equals_alone_judgement_when_requests_do_not_interact(spark, data_dir):
    b = Books(spark, f"{data_dir}/sf0.001")
    from ledgerline.operators.budget_replay import apply_budget_changes
    reqs = b.budget_requests.filter(F.col("target").isin("budget", "overall"))
    alone = {r["seq"]: r["verdict"] for r in B.validate_all_requests(reqs, b.budgets, b.overall_budgets,
                                                                    b.company_budgets, "2024-11-15").collect()}
    _, _, verdicts = apply_budget_changes(b.budgets, b.overall_budgets, reqs, "2024-11-15")
    replayed = {r["seq"]: r["verdict"] for r in verdicts.collect()}
    first_ok = min((s for s, v in replayed.items() if v == "ok"), default=None)
    for seq, verdict in replayed.items():
        if first_ok is None or seq <= first_ok:
            assert verdict == alone[seq]
