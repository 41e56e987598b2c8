"""Applying category and overall budget requests in order.

A request's verdict depends on every earlier accepted request of the same month (a
rejected request uses none of the cap: with a cap of 100, requests of 60, 50 and 30 are
accepted, rejected, accepted), so requests cannot be judged against a snapshot.  Every rule
reads one month's rows only, so each month is replayed by itself, in ``seq`` order, by a small
pandas helper that keeps running totals.

Months meet only where an update moves a row.  The month that judges the update must know whether
the row still exists, and the month that the row leaves must know whether it was let go.  Both are
read from the verdicts of the round before, and months whose input changed are replayed, until no
input changes.  A verdict depends on earlier requests only, so each round settles at least one
more of them and the end is the outcome of judging one request after the other.

New rows get ids after the replay: the largest stored id of their table plus their position
among accepted creates in ``seq`` order.  Requests can name only stored ids.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.operators.budgets import month_of, window_months
from ledgerline.operators.common import with_positions
from ledgerline.schemas import BUDGETS, OVERALL_BUDGETS
from ledgerline.session import checkpoint_root

NO_MONTH = "\x00none"
VALUES = ["month", "category", "subcategory", "amount", "description"]
OUT_SCHEMA = ("home string, seq bigint, target string, op string, verdict string, kind string, id bigint, "
              "month string, category string, subcategory string, amount decimal(18,2), description string")


def _val(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


class MonthBooks:
    """One month's budget and overall rows with the totals that the rules read.

    Row keys sort like ids: (0, id) for stored rows and (1, seq) for rows created in the replay.
    """

    def __init__(self, month: str | None, as_of: str):
        self.month, self.current, window = month, month_of(as_of), window_months(as_of)
        self.editable = month is not None and bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}", month)) and window[0] <= month <= window[1]
        self.rows = {"budget": {}, "overall": {}}
        self.names, self.mains, self.subs, self.mains_sum = Counter(), defaultdict(dict), Counter(), Decimal(0)

    @staticmethod
    def name(row: dict) -> tuple:
        """Category and subcategory; None stands for every blank subcategory, which is a main budget."""
        return row["category"], row["subcategory"] if (row["subcategory"] or "").strip() else None

    def put(self, target: str, key: tuple, row: dict) -> None:
        self.take(target, key)
        self.rows[target][key] = row
        if target == "budget":
            self._count(key, row, 1)

    def take(self, target: str, key: tuple) -> dict | None:
        """Remove a row; None if the month doesn't hold it."""
        row = self.rows[target].pop(key, None)
        if row and target == "budget":
            self._count(key, row, -1)
        return row

    def _count(self, key: tuple, row: dict, sign: int) -> None:
        category, sub = self.name(row)
        self.names[category, sub] += sign
        if sub is not None:
            self.subs[category] += sign * row["amount"]
            return
        self.mains_sum += sign * row["amount"]
        if sign > 0:
            self.mains[category][key] = row["amount"]
        else:
            del self.mains[category][key]

    def budget_verdict(self, row: dict) -> str:
        """The first rule that a new budget row breaks, or ok."""
        amount, (category, sub) = row["amount"], self.name(row)
        if self.month is None or category is None or amount is None:
            return "invalid"
        if not self.rows["overall"]:
            return "no_overall"
        if self.names[category, sub] > 0:
            return "duplicate"
        mains, subs = self.mains[category], self.subs[category]
        if sub is not None:
            if not mains:
                return "no_main"
            if subs + amount > mains[max(mains)]:
                return "sub_exceeds_main"
        elif subs > 0 and amount < subs:
            return "main_below_subs"
        cap = self.rows["overall"][max(self.rows["overall"])]["amount"] or Decimal(0)
        return "exceeds_overall" if self.mains_sum + (amount if sub is None else 0) > cap else "ok"

    def overall_verdict(self, row: dict, create: bool) -> str:
        if row["amount"] is None:
            return "invalid"
        if not self.editable:
            return "out_of_window"
        if create and self.rows["overall"]:
            return "month_exists"
        return "overall_below_mains" if self.mains_sum > 0 and row["amount"] < self.mains_sum else "ok"

    def apply(self, q) -> str | None:
        """Judge a request and apply it if it passes; a row that leaves for another month gets no verdict."""
        key = (1, int(q.seq)) if q.op == "create" else (0, None if _val(q.id) is None else int(q.id))
        if q.op == "leave":
            self.take(q.target, key)
            return None
        held = self.rows[q.target].get(key)
        if q.op == "delete":
            if not (held or q.found):
                return "not_found"
            if held and self.month == self.current and (q.target == "overall" or self.name(held)[1] is None):
                return "current_month"
            self.take(q.target, key)
            return "ok"
        if q.op not in ("create", "update"):
            return "invalid"
        row = {c: _val(getattr(q, c)) for c in VALUES}
        if q.target == "budget":
            self.take(q.target, key)
            verdict = self.budget_verdict(row)
        else:
            verdict = self.overall_verdict(row, q.op == "create")
        if verdict == "ok" and q.op == "update" and not (held or q.found):
            verdict = "not_found"
        if verdict == "ok":
            self.put(q.target, key, row)
        elif held:
            self.put(q.target, key, held)
        return verdict


def replay_month(home: str, events: pd.DataFrame, rows: pd.DataFrame, as_of: str) -> pd.DataFrame:
    """Replay one month's events in seq order; returns a record per verdict and per row that is left."""
    books = MonthBooks(None if home == NO_MONTH else home, as_of)
    for r in rows.itertuples(index=False):
        books.put(r.kind, (0, int(r.id)), {c: _val(getattr(r, c)) for c in VALUES})
    out = []
    for q in events.sort_values("seq").itertuples(index=False):
        if verdict := books.apply(q):
            out.append((home, int(q.seq), q.target, q.op, verdict, *[None] * 7))
    for kind, table in books.rows.items():
        for (new, number), r in table.items():
            out.append((home, number if new else None, None, None, None, kind, None if new else number, *(r[c] for c in VALUES)))
    return pd.DataFrame(out, columns=[c.split()[0] for c in OUT_SCHEMA.split(", ")])


def month_events(requests: DataFrame, verdicts: DataFrame | None) -> DataFrame:
    """Each request at the month that judges it, and each move also at the month that the row leaves.

    ``requests`` carry the stored month of the row they name (``stored_month``, NULL for an unknown
    id).  Where that row is by then follows from the last earlier request for it that ``verdicts``
    accepts.
    """
    named = requests.withColumn("ok", F.lit(False)) if verdicts is None else requests.join(
        verdicts.select("seq", (F.col("verdict") == "ok").alias("ok")), "seq")
    before = Window.partitionBy("target", "id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("ok"), F.struct("op", F.coalesce("month", F.lit(NO_MONTH)).alias("month"))), ignorenulls=True).over(before)
    named = named.filter("id is not null").withColumn("last", last).withColumn(
        "at", F.when(F.col("last").isNull(), F.col("stored_month")).when(F.col("last.op") == "update", F.col("last.month"))).drop("last")
    new = requests.filter("id is null").withColumns({"ok": F.lit(False), "at": F.lit(None).cast("string")})
    home = F.coalesce(F.when(F.col("op") == "delete", F.col("at")).otherwise(F.col("month")), F.lit(NO_MONTH))
    judged = named.unionByName(new).withColumns({"home": home, "found": F.col("at").isNotNull()})
    left = judged.filter((F.col("op") == "update") & F.col("ok") & (F.col("at") != F.col("home"))).withColumns(
        {"home": F.col("at"), "op": F.lit("leave")})
    return judged.unionByName(left).select("home", "seq", "target", "op", "id", "found", *VALUES)


def apply_budget_changes(budgets: DataFrame, overall: DataFrame, requests: DataFrame, as_of: str):
    """Replay budget and overall requests in seq order.  Returns ``(budgets_after, overall_after, verdicts)``."""
    checkpoint_root(requests.sparkSession)
    missing = F.lit(None).cast("string")
    rows = (budgets.select(F.lit("budget").alias("kind"), "id", "month", "category", "subcategory", "amount", missing.alias("description"))
            .unionByName(overall.select(F.lit("overall").alias("kind"), "id", "month", missing.alias("category"),
                                        missing.alias("subcategory"), "amount", "description")))
    rows = rows.withColumn("home", F.coalesce("month", F.lit(NO_MONTH)))
    stored = rows.groupBy(F.col("kind").alias("target"), "id").agg(F.min("home").alias("stored_month"))
    asked = requests.filter(F.col("target").isin("budget", "overall")).select("seq", "target", "op", "id", *VALUES)
    asked = asked.join(stored, ["target", "id"], "left").checkpoint()

    def run(key, events: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return replay_month(key[0], events, held, as_of)

    def replayed(events: DataFrame, held: DataFrame) -> DataFrame:
        return events.groupBy("home").cogroup(held.groupBy("home")).applyInPandas(run, OUT_SCHEMA)

    def inputs(events: DataFrame) -> DataFrame:
        return events.groupBy("home").agg(F.sum(F.xxhash64(*events.columns).cast("decimal(38,0)")).alias("input"))

    events = month_events(asked, None).checkpoint()
    result = replayed(events, rows).checkpoint()
    while True:
        later = month_events(asked, result.filter("verdict is not null")).checkpoint()
        changed = inputs(later).exceptAll(inputs(events)).unionByName(inputs(events).exceptAll(inputs(later))).select("home").distinct().checkpoint()
        if changed.isEmpty():
            break
        again = replayed(later.join(changed, "home", "left_semi"), rows.join(changed, "home", "left_semi"))
        result, events = result.join(changed, "home", "left_anti").unionByName(again).checkpoint(), later
    verdicts = result.filter("verdict is not null").select("seq", "target", "op", "verdict")
    final = result.filter("kind is not null")

    def with_new_ids(kind: str, stored: DataFrame) -> DataFrame:
        rows_k = final.filter(F.col("kind") == kind)
        top = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
        fresh = with_positions(rows_k.filter(F.col("id").isNull()), ["seq"], "_pos").crossJoin(top)
        fresh = fresh.withColumn("id", (F.col("_top") + F.col("_pos")).cast("long")).drop("_pos", "_top")
        return rows_k.filter(F.col("id").isNotNull()).unionByName(fresh)

    return (with_new_ids("budget", budgets).select(*BUDGETS.names),
            with_new_ids("overall", overall).select(*OVERALL_BUDGETS.names), verdicts)
