"""Budget tables: listings, totals, the editable window and the hierarchy rules.

Budgets nest: a month's overall ceiling >= the sum of its main (category) budgets, and each
main budget >= the sum of its subcategory budgets.  A blank subcategory (NULL, empty or only
white space) marks a main budget; other text compares exactly.

Requests are judged *each alone against the stored tables*: every rule becomes a lookup of a
per-month or per-category aggregate, so judging is a handful of equi-joins between the
requests and aggregates whose size is the number of months and categories, not the number
of requests.  Where several overall rows share a month, the highest id is the one that counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.functions.dates import valid_month
from ledgerline.functions.text import is_blank
from ledgerline.operators.common import with_positions
from ledgerline.schemas import MONEY, MONEY_SUM

RULES = ["invalid", "no_overall", "duplicate", "no_main", "sub_exceeds_main", "main_below_subs",
         "exceeds_overall", "not_found", "current_month", "out_of_window", "month_exists", "overall_below_mains"]
WINDOW_MONTHS = 3


def sub_key(c="subcategory") -> Column:
    """NULL for a main budget (blank subcategory), else the subcategory text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~is_blank(col), col)


def month_of(as_of: str) -> str:
    return as_of[:7]


def window_months(as_of: str, months: int = WINDOW_MONTHS) -> tuple[str, str]:
    """First and last editable month: the as-of month through ``months`` months ahead."""
    d = date.fromisoformat(as_of[:10])
    y, m = divmod(d.month - 1 + months, 12)
    return f"{d.year:04d}-{d.month:02d}", f"{d.year + y:04d}-{m + 1:02d}"


def in_window(c, as_of: str) -> Column:
    lo, hi = window_months(as_of)
    col = F.col(c) if isinstance(c, str) else c
    return valid_month(col) & F.coalesce(col.between(lo, hi), F.lit(False))


# ---------------------------------------------------------------- aggregates


def keyed(budgets: DataFrame) -> DataFrame:
    return budgets.select("id", "month", "category", "subcategory", "amount",
                          sub_key().alias("sub"), is_blank("subcategory").alias("is_main"))


def overall_by_month(overall: DataFrame) -> DataFrame:
    """Per month: whether any overall row exists and the highest-id row's amount (NULL as 0)."""
    return (overall.filter(F.col("month").isNotNull()).groupBy("month")
            .agg(F.count(F.lit(1)).alias("o_rows"), F.max_by("amount", "id").alias("o_top"))
            .withColumn("o_amount", F.coalesce(F.col("o_top"), F.lit(0)).cast(MONEY_SUM)))


def mains_by_month(kb: DataFrame) -> DataFrame:
    return (kb.filter("is_main").groupBy("month")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("mains_sum")))


def by_category(kb: DataFrame) -> DataFrame:
    """Per month and category: main count, top and second main (by id), subcategory count and sum."""
    mains = kb.filter("is_main")
    top = mains.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("main_rows"), F.max("id").alias("main_top_id"),
        F.max_by("amount", "id").alias("main_top"))
    second = (mains.join(top.select("month", "category", "main_top_id"), ["month", "category"])
              .filter(F.col("id") != F.col("main_top_id"))
              .groupBy("month", "category").agg(F.max_by("amount", "id").alias("main_second")))
    subs = kb.filter(~F.col("is_main")).groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("sub_rows"), F.sum("amount").cast(MONEY_SUM).alias("sub_sum"))
    return top.join(second, ["month", "category"], "left").join(subs, ["month", "category"], "full")


def key_counts(kb: DataFrame) -> DataFrame:
    return kb.groupBy("month", "category", "sub").agg(F.count(F.lit(1)).alias("key_rows"))


# ---------------------------------------------------------------- listings and totals


def budget_allocation(overall: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per month: the overall ceiling (highest-id row, NULL when none) and the sum of main budgets."""
    o = overall_by_month(overall).select("month", F.col("o_top").cast(MONEY).alias("overall_amount"))
    m = mains_by_month(keyed(budgets))
    months = overall.select("month").filter(F.col("month").isNotNull()).unionByName(budgets.select("month")).distinct()
    return months.join(o, "month", "left").join(m, "month", "left").select(
        "month", "overall_amount", F.coalesce("mains_sum", F.lit(0)).cast(MONEY_SUM).alias("main_total"))


def subcategory_budget_totals(budgets: DataFrame, month: str | None = None) -> DataFrame:
    b = budgets if month is None else budgets.filter(F.col("month") == month)
    return (b.filter(~is_blank("subcategory")).groupBy("month", "category")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("total")))


def company_budget_total(company: DataFrame, month: str | None = None) -> DataFrame:
    """Per month total plus a grand-total row with month NULL (a rollup)."""
    c = company if month is None else company.filter(F.col("month") == month)
    return c.rollup("month").agg(F.sum("amount").cast(MONEY_SUM).alias("total"))


def list_budgets(budgets: DataFrame, month: str | None = None, category: str | None = None) -> DataFrame:
    """Month newest first, category, main row on top, subcategory, id; numbered from 1."""
    b = budgets
    if month is not None:
        b = b.filter(F.col("month") == month)
    if category is not None:
        b = b.filter(F.col("category") == category)
    b = b.withColumn("_sub_rank", F.when(is_blank("subcategory"), F.lit(0)).otherwise(F.lit(1)))
    order = [F.col("month").desc(), F.col("category").asc(), F.col("_sub_rank").asc(),
             F.col("subcategory").asc_nulls_first(), F.col("id").asc()]
    return with_positions(b, order, "row_no").select("row_no", "id", "month", "category", "subcategory", "amount")


def list_overall_budgets(overall: DataFrame, month: str | None = None) -> DataFrame:
    o = overall if month is None else overall.filter(F.col("month") == month)
    order = [F.col("month").desc_nulls_first(), F.col("id").asc()]
    return with_positions(o, order, "row_no").select("row_no", "id", "month", "amount", "description")


def list_company_budgets(company: DataFrame, month: str | None = None) -> DataFrame:
    c = company if month is None else company.filter(F.col("month") == month)
    order = [F.col("month").desc_nulls_first(), F.col("id").asc()]
    return with_positions(c, order, "row_no").select("row_no", "id", "month", "amount")


def budget_month_window(budgets: DataFrame, overall: DataFrame, as_of: str) -> DataFrame:
    """Whether each budget and overall row lies in the editable window (malformed months: no)."""
    return (budgets.select(F.lit("budgets").alias("source"), "id", in_window("month", as_of).alias("in_window"))
            .unionByName(overall.select(F.lit("overall").alias("source"), "id",
                                        in_window("month", as_of).alias("in_window"))))


def budget_hierarchy_check(budgets: DataFrame, overall: DataFrame) -> DataFrame:
    """Stored months and categories that break the hierarchy rules: (month, category, rule)."""
    kb = keyed(budgets)
    o = overall_by_month(overall)
    months = kb.select("month").distinct().join(o, "month", "left").join(mains_by_month(kb), "month", "left")
    month_rules = months.select(
        "month", F.lit(None).cast("string").alias("category"),
        F.when(F.col("o_rows").isNull(), F.lit("no_overall"))
        .when(F.coalesce("mains_sum", F.lit(0)) > F.col("o_amount"), F.lit("exceeds_overall")).alias("rule"))
    cats = by_category(kb)
    dup = (key_counts(kb).filter(F.col("key_rows") > 1).select("month", "category").distinct()
           .withColumn("rule", F.lit("duplicate")))
    no_main = cats.filter(F.col("main_rows").isNull() & (F.col("sub_rows") > 0)).select(
        "month", "category", F.lit("no_main").alias("rule"))
    over = cats.filter(F.col("main_rows").isNotNull() & (F.col("sub_sum") > F.col("main_top"))).select(
        "month", "category", F.lit("sub_exceeds_main").alias("rule"))
    return month_rules.filter(F.col("rule").isNotNull()).unionByName(dup).unionByName(no_main).unionByName(over)


# ---------------------------------------------------------------- judging requests


def _first_failing(checks: list[tuple[str, Column]]) -> Column:
    out = None
    for rule, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(rule)) if out is None else out.when(cond, F.lit(rule))
    return out.otherwise(F.lit("ok"))


def _named_rows(kb: DataFrame) -> DataFrame:
    """The stored row of each id, marked as found; of rows that share an id, the one that sorts last."""
    last = F.max(F.struct("month", "category", "sub", "amount", "is_main")).alias("row")
    return kb.groupBy("id").agg(last).select(
        "id", F.lit(True).alias("found"), F.col("row.month").alias("old_month"), F.col("row.category").alias("old_cat"),
        F.col("row.sub").alias("old_sub"), F.col("row.amount").alias("old_amount"), F.col("row.is_main").alias("old_main"))


def _budget_context(requests: DataFrame, budgets: DataFrame, overall: DataFrame, exclude_own: bool) -> DataFrame:
    """Requests with every aggregate the budget rules read, net of the named row when ``exclude_own``."""
    kb = keyed(budgets)
    r = requests.select("seq", "target", "op", "id", "month", "category", "subcategory", "amount",
                        sub_key().alias("sub"))
    r = r.withColumn("r_main", F.col("sub").isNull())
    r = r.join(_named_rows(kb), "id", "left")
    r = r.join(overall_by_month(overall).select("month", "o_rows", "o_amount"), "month", "left")
    r = r.join(mains_by_month(kb), "month", "left")
    r = r.join(by_category(kb), ["month", "category"], "left")
    kc = key_counts(kb).withColumnRenamed("month", "k_month").withColumnRenamed("category", "k_cat").withColumnRenamed("sub", "k_sub")
    r = r.join(kc, (r["month"] == kc["k_month"]) & (r["category"] == kc["k_cat"]) & r["sub"].eqNullSafe(kc["k_sub"]), "left")
    zero = F.lit(0)
    same_month = F.coalesce(F.col("old_month") == F.col("month"), F.lit(False)) if exclude_own else F.lit(False)
    same_cat = same_month & F.coalesce(F.col("old_cat") == F.col("category"), F.lit(False))
    own_main = same_cat & F.coalesce(F.col("old_main"), F.lit(False))
    own_sub = same_cat & ~F.coalesce(F.col("old_main"), F.lit(True))
    own_key = same_cat & F.col("old_sub").eqNullSafe(F.col("sub"))
    own_main_in_month = same_month & F.coalesce(F.col("old_main"), F.lit(False))
    r = r.withColumn("key_rows_x", F.coalesce("key_rows", zero) - F.when(own_key, 1).otherwise(0))
    r = r.withColumn("main_rows_x", F.coalesce("main_rows", zero) - F.when(own_main, 1).otherwise(0))
    r = r.withColumn("main_amount_x", F.when(own_main & (F.col("id") == F.col("main_top_id")), F.col("main_second"))
                     .otherwise(F.col("main_top")))
    r = r.withColumn("sub_sum_x", F.coalesce("sub_sum", zero) - F.when(own_sub, F.col("old_amount")).otherwise(0))
    r = r.withColumn("mains_sum_x", F.coalesce("mains_sum", zero) - F.when(own_main_in_month, F.col("old_amount")).otherwise(0))
    return r


def _budget_rules(r: DataFrame) -> list[tuple[str, Column]]:
    a = F.col("amount")
    is_sub = ~F.col("r_main")
    after = F.col("mains_sum_x") + F.when(F.col("r_main"), a).otherwise(F.lit(0))
    return [
        ("invalid", F.col("month").isNull() | F.col("category").isNull() | a.isNull()),
        ("no_overall", F.col("o_rows").isNull()),
        ("duplicate", F.col("key_rows_x") > 0),
        ("no_main", is_sub & (F.col("main_rows_x") <= 0)),
        ("sub_exceeds_main", is_sub & (F.col("sub_sum_x") + a > F.col("main_amount_x"))),
        ("main_below_subs", F.col("r_main") & (F.col("sub_sum_x") > 0) & (a < F.col("sub_sum_x"))),
        ("exceeds_overall", after > F.col("o_amount")),
    ]


def validate_budget_create(requests: DataFrame, budgets: DataFrame, overall: DataFrame) -> DataFrame:
    r = _budget_context(requests, budgets, overall, exclude_own=False)
    return r.select("seq", _first_failing(_budget_rules(r)).alias("verdict"))


def validate_budget_update(requests: DataFrame, budgets: DataFrame, overall: DataFrame) -> DataFrame:
    """Rules of a create, judged against the table without the named row, then not_found."""
    r = _budget_context(requests, budgets, overall, exclude_own=True)
    return r.select("seq", _first_failing([*_budget_rules(r), ("not_found", F.col("found").isNull())]).alias("verdict"))


def validate_budget_delete(requests: DataFrame, budgets: DataFrame, as_of: str) -> DataFrame:
    """not_found, or current_month for a main budget of the as-of month."""
    r = requests.select("seq", "id").join(_named_rows(keyed(budgets)), "id", "left")
    return r.select("seq", _first_failing([
        ("not_found", F.col("found").isNull()),
        ("current_month", (F.col("old_month") == month_of(as_of)) & F.col("old_main")),
    ]).alias("verdict"))


def _overall_context(requests: DataFrame, overall: DataFrame, budgets: DataFrame) -> DataFrame:
    r = requests.select("seq", "id", "month", "amount")
    r = r.join(overall.select("id", F.lit(True).alias("found")).dropDuplicates(["id"]), "id", "left")
    r = r.join(overall_by_month(overall).select("month", "o_rows"), "month", "left")
    return r.join(mains_by_month(keyed(budgets)), "month", "left")


def validate_overall_create(requests: DataFrame, overall: DataFrame, budgets: DataFrame, as_of: str) -> DataFrame:
    r = _overall_context(requests, overall, budgets)
    return r.select("seq", _first_failing([
        ("invalid", F.col("amount").isNull()),
        ("out_of_window", ~in_window("month", as_of)),
        ("month_exists", F.col("o_rows").isNotNull()),
        ("overall_below_mains", (F.col("mains_sum") > 0) & (F.col("amount") < F.col("mains_sum"))),
    ]).alias("verdict"))


def validate_overall_update(requests: DataFrame, overall: DataFrame, budgets: DataFrame, as_of: str) -> DataFrame:
    r = _overall_context(requests, overall, budgets)
    return r.select("seq", _first_failing([
        ("invalid", F.col("amount").isNull()),
        ("out_of_window", ~in_window("month", as_of)),
        ("overall_below_mains", (F.col("mains_sum") > 0) & (F.col("amount") < F.col("mains_sum"))),
        ("not_found", F.col("found").isNull()),
    ]).alias("verdict"))


def validate_overall_delete(requests: DataFrame, overall: DataFrame, as_of: str) -> DataFrame:
    old = overall.groupBy("id").agg(F.max("month").alias("old_month"), F.count(F.lit(1)).alias("n"))
    r = requests.select("seq", "id").join(old, "id", "left")
    return r.select("seq", _first_failing([
        ("not_found", F.col("n").isNull()),
        ("current_month", F.col("old_month") == month_of(as_of)),
    ]).alias("verdict"))


def validate_company(requests: DataFrame, company: DataFrame) -> DataFrame:
    ids = company.select("id", F.lit(True).alias("found")).dropDuplicates(["id"])
    r = requests.select("seq", "op", "id", "month", "amount").join(ids, "id", "left")
    return r.select("seq", _first_failing([
        ("invalid", ~F.col("op").isin("create", "update", "delete")),
        ("invalid", F.col("op").isin("create", "update") & (F.col("month").isNull() | F.col("amount").isNull())),
        ("not_found", F.col("op").isin("update", "delete") & F.col("found").isNull()),
    ]).alias("verdict"))


def validate_all_requests(requests: DataFrame, budgets: DataFrame, overall: DataFrame, company: DataFrame,
                          as_of: str) -> DataFrame:
    """Every request judged alone against the stored tables: (seq, target, op, verdict)."""
    def pick(target, op):
        return requests.filter((F.col("target") == target) & (F.col("op") == op))

    parts = [
        validate_budget_create(pick("budget", "create"), budgets, overall),
        validate_budget_update(pick("budget", "update"), budgets, overall),
        validate_budget_delete(pick("budget", "delete"), budgets, as_of),
        validate_overall_create(pick("overall", "create"), overall, budgets, as_of),
        validate_overall_update(pick("overall", "update"), overall, budgets, as_of),
        validate_overall_delete(pick("overall", "delete"), overall, as_of),
        validate_company(requests.filter(F.col("target") == "company"), company),
    ]
    known = (F.col("target").isin("budget", "overall") & F.col("op").isin("create", "update", "delete"))
    parts.append(requests.filter(~F.coalesce(known | (F.col("target") == "company"), F.lit(False)))
                 .select("seq", F.lit("invalid").alias("verdict")))
    verdicts = parts[0]
    for p in parts[1:]:
        verdicts = verdicts.unionByName(p)
    return requests.select("seq", "target", "op").join(verdicts, "seq", "left")


# ---------------------------------------------------------------- applying company changes


def apply_company_budget_changes(company: DataFrame, requests: DataFrame):
    """Apply company create/update/delete requests in ``seq`` order, without a sequential replay.

    Only ``not_found`` and ``invalid`` can reject a company request, and ids are never reused
    (a create takes the largest id so far + 1), so each id's history is independent: it exists
    from its creation (or from the start) until its first delete after that; an update is
    accepted inside that span; the row keeps the last accepted update.  Everything is a grouped
    aggregate per id, so a hot id never needs more than one pass.

    Returns ``(table_after, verdicts)``; verdicts are (seq, op, id, verdict).
    """
    req = requests.select("seq", "op", "id", "month", "amount")
    top = company.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    creates = req.filter(F.col("op") == "create")
    ok_create = creates.filter(F.col("month").isNotNull() & F.col("amount").isNotNull())
    numbered = with_positions(ok_create, ["seq"], "_pos").crossJoin(top)
    created = numbered.select("seq", (F.col("_top") + F.col("_pos")).cast("long").alias("new_id"))
    births = (company.select("id", F.lit(-1).cast("long").alias("born"), "month", "amount", F.lit(-1).cast("long").alias("vseq"))
              .unionByName(created.join(creates, "seq").select(F.col("new_id").alias("id"), F.col("seq").alias("born"),
                                                               "month", "amount", F.col("seq").alias("vseq"))))
    life = births.groupBy("id").agg(F.min("born").alias("born"))
    other = req.filter(F.col("op").isin("update", "delete")).join(life, "id", "left")
    first_delete = (other.filter((F.col("op") == "delete") & F.col("born").isNotNull() & (F.col("seq") > F.col("born")))
                    .groupBy("id").agg(F.min("seq").alias("died")))
    other = other.join(first_delete, "id", "left")
    alive = F.col("born").isNotNull() & (F.col("seq") > F.col("born")) & (F.col("died").isNull() | (F.col("seq") < F.col("died")))
    verdict = (F.when(F.col("op") == "update",
                      F.when(~alive, F.lit("not_found"))
                      .when(F.col("month").isNull() | F.col("amount").isNull(), F.lit("invalid")).otherwise(F.lit("ok")))
               .otherwise(F.when(F.col("died").isNotNull() & (F.col("seq") == F.col("died")), F.lit("ok"))
                          .otherwise(F.lit("not_found"))))
    judged = other.select("seq", "op", "id", "month", "amount", verdict.alias("verdict"))
    create_verdicts = creates.join(created, "seq", "left").select(
        "seq", "op", F.col("new_id").alias("id"),
        F.when(F.col("new_id").isNotNull(), F.lit("ok")).otherwise(F.lit("invalid")).alias("verdict"))
    verdicts = create_verdicts.unionByName(judged.select("seq", "op", "id", "verdict"))
    unknown = req.filter(~F.col("op").isin("create", "update", "delete")).select("seq", "op", "id", F.lit("invalid").alias("verdict"))
    verdicts = verdicts.unionByName(unknown)
    updates = judged.filter((F.col("op") == "update") & (F.col("verdict") == "ok")).select(
        "id", "month", "amount", F.col("seq").alias("vseq"))
    versions = births.select("id", "month", "amount", "vseq").unionByName(updates)
    latest = versions.groupBy("id").agg(F.max_by(F.struct("month", "amount"), "vseq").alias("v"))
    dead = first_delete.select("id")
    after = latest.join(dead, "id", "left_anti").select("id", F.col("v.month").alias("month"),
                                                       F.col("v.amount").cast(MONEY).alias("amount"))
    return after, verdicts


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Written from the rules directly, one correlated lookup per rule; as_of is 2024-11-15.

def _sub_sql(x: str) -> str:
    from ledgerline.operators.sqltext import blank_sql
    return f"(CASE WHEN {blank_sql(x)} THEN NULL ELSE {x} END)"


_B = f"(SELECT id, month, category, amount, {_sub_sql('subcategory')} AS sub FROM budgets)"
_WINDOW = "(regexp_full_match(r.month, '[0-9]{4}-[0-9]{2}') AND r.month BETWEEN '2024-11' AND '2025-02')"


def _budget_verdict_sql(exclude_own: bool) -> str:
    own = "AND b.id IS DISTINCT FROM r.id" if exclude_own else ""
    same = f"b.month = r.month AND b.category = r.category {own}"
    subsum = f"(SELECT coalesce(sum(amount), 0) FROM {_B} b WHERE {same} AND b.sub IS NOT NULL)"
    main_amt = f"(SELECT amount FROM {_B} b WHERE {same} AND b.sub IS NULL ORDER BY id DESC LIMIT 1)"
    mains = f"(SELECT coalesce(sum(amount), 0) FROM {_B} b WHERE b.month = r.month {own} AND b.sub IS NULL)"
    overall = "(SELECT coalesce((SELECT amount FROM overall_budgets o WHERE o.month = r.month ORDER BY id DESC LIMIT 1), 0))"
    tail = "WHEN NOT EXISTS (SELECT 1 FROM budgets b WHERE b.id = r.id) THEN 'not_found'" if exclude_own else ""
    return f"""CASE
      WHEN r.month IS NULL OR r.category IS NULL OR r.amount IS NULL THEN 'invalid'
      WHEN NOT EXISTS (SELECT 1 FROM overall_budgets o WHERE o.month = r.month) THEN 'no_overall'
      WHEN EXISTS (SELECT 1 FROM {_B} b WHERE {same} AND b.sub IS NOT DISTINCT FROM r.sub) THEN 'duplicate'
      WHEN r.sub IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_B} b WHERE {same} AND b.sub IS NULL) THEN 'no_main'
      WHEN r.sub IS NOT NULL AND {subsum} + r.amount > {main_amt} THEN 'sub_exceeds_main'
      WHEN r.sub IS NULL AND {subsum} > 0 AND r.amount < {subsum} THEN 'main_below_subs'
      WHEN {mains} + CASE WHEN r.sub IS NULL THEN r.amount ELSE 0 END > {overall} THEN 'exceeds_overall'
      {tail}
      ELSE 'ok' END"""


def _requests_sql(target: str, op: str) -> str:
    return (f"(SELECT seq, target, op, id, month, category, amount, {_sub_sql('subcategory')} AS sub "
            f"FROM budget_requests WHERE target = '{target}' AND op = '{op}')")



_BUDGET_DELETE_VERDICT = f"""CASE
  WHEN NOT EXISTS (SELECT 1 FROM budgets b WHERE b.id = r.id) THEN 'not_found'
  WHEN EXISTS (SELECT 1 FROM {_B} b WHERE b.id = r.id AND b.month = '2024-11' AND b.sub IS NULL) THEN 'current_month'
  ELSE 'ok' END"""


def _overall_verdict_sql(op: str) -> str:
    mains = f"(SELECT coalesce(sum(amount), 0) FROM {_B} b WHERE b.month = r.month AND b.sub IS NULL)"
    if op == "delete":
        return """CASE
          WHEN NOT EXISTS (SELECT 1 FROM overall_budgets o WHERE o.id = r.id) THEN 'not_found'
          WHEN EXISTS (SELECT 1 FROM overall_budgets o WHERE o.id = r.id AND o.month = '2024-11') THEN 'current_month'
          ELSE 'ok' END"""
    exists = ("WHEN EXISTS (SELECT 1 FROM overall_budgets o WHERE o.month = r.month) THEN 'month_exists'"
              if op == "create" else "")
    found = ("WHEN NOT EXISTS (SELECT 1 FROM overall_budgets o WHERE o.id = r.id) THEN 'not_found'"
             if op == "update" else "")
    return f"""CASE
      WHEN r.amount IS NULL THEN 'invalid'
      WHEN r.month IS NULL OR NOT {_WINDOW} THEN 'out_of_window'
      {exists}
      WHEN {mains} > 0 AND r.amount < {mains} THEN 'overall_below_mains'
      {found}
      ELSE 'ok' END"""


VALIDATE_BUDGET_CREATE_SQL = f"SELECT seq, {_budget_verdict_sql(False)} AS verdict FROM {_requests_sql('budget', 'create')} r"
VALIDATE_BUDGET_UPDATE_SQL = f"SELECT seq, {_budget_verdict_sql(True)} AS verdict FROM {_requests_sql('budget', 'update')} r"
VALIDATE_BUDGET_DELETE_SQL = f"SELECT seq, {_BUDGET_DELETE_VERDICT} AS verdict FROM {_requests_sql('budget', 'delete')} r"
VALIDATE_OVERALL_CREATE_SQL = f"SELECT seq, {_overall_verdict_sql('create')} AS verdict FROM {_requests_sql('overall', 'create')} r"
VALIDATE_OVERALL_UPDATE_SQL = f"SELECT seq, {_overall_verdict_sql('update')} AS verdict FROM {_requests_sql('overall', 'update')} r"
VALIDATE_OVERALL_DELETE_SQL = f"SELECT seq, {_overall_verdict_sql('delete')} AS verdict FROM {_requests_sql('overall', 'delete')} r"

VALIDATE_ALL_REQUESTS_SQL = f"""
SELECT seq, target, op, CASE
  WHEN target = 'budget' AND op = 'create' THEN {_budget_verdict_sql(False)}
  WHEN target = 'budget' AND op = 'update' THEN {_budget_verdict_sql(True)}
  WHEN target = 'budget' AND op = 'delete' THEN {_BUDGET_DELETE_VERDICT}
  WHEN target = 'overall' AND op = 'create' THEN {_overall_verdict_sql('create')}
  WHEN target = 'overall' AND op = 'update' THEN {_overall_verdict_sql('update')}
  WHEN target = 'overall' AND op = 'delete' THEN {_overall_verdict_sql('delete')}
  WHEN target = 'company' AND op IN ('create', 'update') AND (month IS NULL OR amount IS NULL) THEN 'invalid'
  WHEN target = 'company' AND op IN ('update', 'delete')
       AND NOT EXISTS (SELECT 1 FROM company_budgets c WHERE c.id = r.id) THEN 'not_found'
  WHEN target = 'company' AND op IN ('create', 'update', 'delete') THEN 'ok'
  ELSE 'invalid' END AS verdict
FROM (SELECT seq, target, op, id, month, category, amount, {_sub_sql('subcategory')} AS sub FROM budget_requests) r
"""

BUDGET_ALLOCATION_SQL = f"""
SELECT m.month,
       (SELECT amount FROM overall_budgets o WHERE o.month = m.month ORDER BY id DESC LIMIT 1) AS overall_amount,
       coalesce((SELECT sum(amount) FROM {_B} b WHERE b.month = m.month AND b.sub IS NULL), 0) AS main_total
FROM (SELECT month FROM overall_budgets WHERE month IS NOT NULL UNION SELECT month FROM budgets) m
"""

SUBCATEGORY_BUDGET_TOTALS_SQL = f"""
SELECT month, category, sum(amount) AS total FROM {_B} b WHERE sub IS NOT NULL GROUP BY month, category
"""

COMPANY_BUDGET_TOTAL_SQL = """
SELECT month, sum(amount) AS total FROM company_budgets GROUP BY month
UNION ALL SELECT NULL, sum(amount) FROM company_budgets
"""

LIST_BUDGETS_SQL = f"""
SELECT row_number() OVER (ORDER BY month DESC, category, CASE WHEN sub IS NULL THEN 0 ELSE 1 END,
                          subcategory NULLS FIRST, id) AS row_no, id, month, category, subcategory, amount
FROM (SELECT *, {_sub_sql('subcategory')} AS sub FROM budgets) b
"""

LIST_OVERALL_BUDGETS_SQL = """
SELECT row_number() OVER (ORDER BY month DESC NULLS FIRST, id) AS row_no, id, month, amount, description
FROM overall_budgets
"""

LIST_COMPANY_BUDGETS_SQL = """
SELECT row_number() OVER (ORDER BY month DESC NULLS FIRST, id) AS row_no, id, month, amount FROM company_budgets
"""

BUDGET_MONTH_WINDOW_SQL = """
SELECT 'budgets' AS source, id,
       coalesce(regexp_full_match(month, '[0-9]{4}-[0-9]{2}') AND month BETWEEN '2024-11' AND '2025-02', false) AS in_window
FROM budgets
UNION ALL
SELECT 'overall', id,
       coalesce(regexp_full_match(month, '[0-9]{4}-[0-9]{2}') AND month BETWEEN '2024-11' AND '2025-02', false)
FROM overall_budgets
"""

BUDGET_HIERARCHY_CHECK_SQL = f"""
WITH b AS {_B}
SELECT month, NULL AS category, 'no_overall' AS rule FROM (SELECT DISTINCT month FROM b) m
WHERE NOT EXISTS (SELECT 1 FROM overall_budgets o WHERE o.month = m.month)
UNION ALL
SELECT month, NULL, 'exceeds_overall' FROM (SELECT DISTINCT month FROM b) m
WHERE EXISTS (SELECT 1 FROM overall_budgets o WHERE o.month = m.month)
  AND coalesce((SELECT sum(amount) FROM b WHERE b.month = m.month AND b.sub IS NULL), 0)
      > coalesce((SELECT amount FROM overall_budgets o WHERE o.month = m.month ORDER BY id DESC LIMIT 1), 0)
UNION ALL
SELECT DISTINCT month, category, 'duplicate' FROM b GROUP BY month, category, sub HAVING count(*) > 1
UNION ALL
SELECT month, category, 'no_main' FROM b GROUP BY month, category
HAVING count(*) FILTER (WHERE sub IS NOT NULL) > 0 AND count(*) FILTER (WHERE sub IS NULL) = 0
UNION ALL
SELECT month, category, 'sub_exceeds_main' FROM b GROUP BY month, category
HAVING count(*) FILTER (WHERE sub IS NULL) > 0
   AND sum(amount) FILTER (WHERE sub IS NOT NULL) > arg_max(amount, id) FILTER (WHERE sub IS NULL)
"""
