"""Cash entries: posting mirrors to the ledgers, retracting them, listings and dropdown options.

An entry is an *import* when it has no staff name, else a *form* entry.  Payroll entries
are mirrored to payroll_history, every other entry to checking_account_main.  The routing
rule differs by origin: an import is payroll when its category, stripped and lower-cased, is
'payroll' or 'payroll/labor'; a form entry only when its category is exactly 'Payroll'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.functions.money import parse_amount
from ledgerline.functions.text import fold_key
from ledgerline.operators.common import with_positions, zero_sum
from ledgerline.operators.sqltext import strip_sql
from ledgerline.schemas import MONEY

IMPORT_PAYROLL_CATEGORIES = ["payroll", "payroll/labor"]
FORM_PAYROLL_CATEGORY = "Payroll"
MIRROR_ROLE = "Employee"
DELETE_WINDOW_HOURS = 72
COPIES = 10_000  # equal rows written back at a time
SALT_BUCKETS = 16

CHECKING_KEY = ["date", "category", "description", "type", "amount"]
PAYROLL_KEY = ["pay_date", "employee_name", "total_business_cost"]


def is_import() -> Column:
    return F.col("staff_name").isNull()


def posts_to_payroll() -> Column:
    """Routing rule by origin (see module docstring)."""
    return F.coalesce(
        F.when(is_import(), fold_key("category").isin(IMPORT_PAYROLL_CATEGORIES))
        .otherwise(F.col("category") == FORM_PAYROLL_CATEGORY),
        F.lit(False))


def ledger_type() -> Column:
    """Ledger type of an entry: Credit for income, else Debit."""
    return F.when(F.col("entry_type") == "income", F.lit("Credit")).otherwise(F.lit("Debit"))


def mirror_transaction_id(id_col="id") -> Column:
    """'TX-' and 16 upper-case hex digits of the entry id: distinct per entry and stable on retry."""
    return F.concat(F.lit("TX-"), F.upper(F.lpad(F.hex(F.col(id_col).cast("long")), 16, "0")))


def post_to_payroll(entries: DataFrame) -> DataFrame:
    """Payroll mirror rows of payroll entries: name = description, pay date = date, cost = amount."""
    return entries.filter(posts_to_payroll()).select(
        "id", F.col("description").alias("employee_name"), F.lit(MIRROR_ROLE).alias("role"),
        F.col("date").alias("pay_date"), F.col("balance").cast(MONEY).alias("total_business_cost"))


def checking_mirrors(entries: DataFrame) -> DataFrame:
    """Checking mirror rows of non-payroll entries (before the import duplicate check)."""
    return entries.filter(~posts_to_payroll()).select(
        "id", "date", mirror_transaction_id().alias("transaction_id"), "description", "category",
        ledger_type().alias("type"), F.col("balance").cast(MONEY).alias("amount"),
        F.lit(0).cast(MONEY).alias("balance"), is_import().alias("_import"))


def keys_present(ledger: DataFrame, probe: DataFrame, keys: list) -> DataFrame:
    """Distinct keys of ``probe`` that ``ledger`` holds (SQL equality: NULL parts never match).

    The ledger is first semi-joined to the probe's distinct keys.  The probe (a batch of
    entries) is small next to a ledger, so the planner can broadcast it and the ledger is
    scanned once without being shuffled; only the few matching keys are de-duplicated.
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    wanted = probe.select(*keys).filter(cond).dropDuplicates()
    return ledger.select(*keys).join(wanted, keys, "left_semi").dropDuplicates()


def post_to_checking(entries: DataFrame, main: DataFrame) -> DataFrame:
    """Checking mirrors, skipping imports whose equal row the account already holds (SQL equality)."""
    m = checking_mirrors(entries)
    imp = m.filter(F.col("_import"))
    imports = imp.join(keys_present(main, imp, CHECKING_KEY), CHECKING_KEY, "left_anti")
    forms = m.filter(~F.col("_import"))
    return imports.unionByName(forms).drop("_import").select(
        "id", "date", "transaction_id", "description", "category", "type", "amount", "balance")


def dedupe_checking_mirror(entries: DataFrame, main: DataFrame) -> DataFrame:
    """Imported non-payroll entries whose checking mirror is skipped because main holds an equal row."""
    m = checking_mirrors(entries).filter(F.col("_import"))
    return m.join(keys_present(main, m, CHECKING_KEY), CHECKING_KEY, "left_semi").select(*["id", "date", "category", "description", "type", "amount"])


def delete_eligibility(entries: DataFrame, role: str, as_of: str) -> DataFrame:
    """Whether ``role`` may delete each entry at ``as_of``.

    A 'sale' user may not delete an entry created more than 72 hours before ``as_of``;
    exactly 72 hours, a NULL creation time and a future one are allowed.  Other roles may
    delete everything.
    """
    return entries.select("id", deletable(role, as_of).alias("allowed"))


def deletable(role: str, as_of: str) -> Column:
    if role != "sale":
        return F.lit(True)
    limit = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {DELETE_WINDOW_HOURS} HOURS")
    return F.coalesce(F.col("created_at") >= limit, F.lit(True))


def remove_first(ledger: DataFrame, quotas: DataFrame, key: list, first=None, buckets: int = SALT_BUCKETS):
    """Remove ``removed`` rows per key from ``ledger``; rows where ``first`` is true go first.

    ``quotas`` holds one row per key with a ``removed`` count.  Rows are told apart by their values
    alone: equal rows are counted and the count is lowered.  So it doesn't matter how the ledger was
    dealt or whether a task runs twice, and many copies of one row cost no more than one.  The
    different rows of a key are spread over buckets by hash; the quota is split across buckets in
    their order (a window over at most 2 x ``buckets`` rows per key) and then inside each bucket.
    Returns the ledger without the removed rows.
    """
    first = F.lit(True) if first is None else first
    quotas = quotas.filter(F.col("removed") > 0)
    rest = ledger.join(quotas.select(*key), key, "left_anti").select(*ledger.columns)
    cand = (ledger.join(quotas, key).groupBy(*ledger.columns, "removed").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_tier", F.when(first, F.lit(0)).otherwise(F.lit(1)))
            .withColumn("_hash", F.xxhash64(*ledger.columns))
            .withColumn("_b", F.pmod("_hash", F.lit(buckets))))
    w = Window.partitionBy(*key).orderBy("_tier", "_b").rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.lit(0), F.col("_r") - F.coalesce(F.sum("_rows").over(w), F.lit(0)))
    per_bucket = cand.groupBy(*key, "_tier", "_b").agg(F.sum("_n").alias("_rows"), F.first("removed").alias("_r")).select(
        *key, "_tier", "_b", left.alias("_quota"))
    inside = Window.partitionBy(*key, "_tier", "_b").orderBy("_hash", *ledger.columns).rowsBetween(Window.unboundedPreceding, -1)
    gone = F.greatest(F.lit(0), F.col("_quota") - F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    kept = cand.join(per_bucket, [*key, "_tier", "_b"]).withColumn("_kept", F.col("_n") - gone).filter("_kept > 0")
    full, size = F.explode(F.sequence(F.lit(0), F.expr(f"(_kept - 1) div {COPIES}"))), F.lit(COPIES)
    parts = kept.withColumn("_part", full).withColumn("_size", F.least(size, F.col("_kept") - F.col("_part") * size))
    return rest.unionByName(parts.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_size"))).select(*ledger.columns))


def mirror_keys(entries: DataFrame) -> DataFrame:
    """Each entry's mirror target and key: (target, date, category, description, type, amount)."""
    pay = posts_to_payroll()
    return entries.select(
        "id",
        F.when(pay, F.lit("payroll")).otherwise(F.lit("checking")).alias("target"),
        "date",
        F.when(~pay, F.col("category")).alias("category"),
        "description",
        F.when(~pay, ledger_type()).alias("type"),
        F.col("balance").cast(MONEY).alias("amount"))


MIRROR_KEY = ["date", "category", "description", "type", "amount"]


def _ledger_key_counts(payroll: DataFrame, main: DataFrame, keys: DataFrame) -> DataFrame:
    """Ledger rows per mirror key, for the keys in ``keys`` only (NULL parts never match)."""
    pay_keys = keys.filter(F.col("target") == "payroll").select("date", "description", "amount").distinct()
    pay = (payroll.select(F.col("pay_date").alias("date"), F.col("employee_name").alias("description"),
                          F.col("total_business_cost").alias("amount"))
           .join(pay_keys, ["date", "description", "amount"], "left_semi")
           .groupBy("date", "description", "amount").agg(F.count(F.lit(1)).alias("ledger"))
           .select(F.lit("payroll").alias("target"), "date", F.lit(None).cast("string").alias("category"),
                   "description", F.lit(None).cast("string").alias("type"), "amount", "ledger"))
    chk_keys = keys.filter(F.col("target") == "checking").select(*MIRROR_KEY).distinct()
    chk = (main.select(*MIRROR_KEY).join(chk_keys, MIRROR_KEY, "left_semi")
           .groupBy(*MIRROR_KEY).agg(F.count(F.lit(1)).alias("ledger"))
           .select(F.lit("checking").alias("target"), *MIRROR_KEY, "ledger"))
    return pay.unionByName(chk)


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list, how: str) -> DataFrame:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    out = left.join(right, cond, how)
    for c in cols:
        out = out.drop(right[c])
    return out


def retract_mirrors(deleted: DataFrame, payroll: DataFrame, main: DataFrame, materialize: bool = False):
    """For each deleted entry remove at most one matching mirror.

    Returns ``(report, payroll_after, main_after)``.  The report has one row per target and
    distinct key among the deleted entries: requested (deleted entries with the key),
    present (ledger rows with it) and removed = least(requested, present).  Checking rows with
    a TX- transaction id are removed before others; all other rows stay, duplicates included.
    """
    keys = mirror_keys(deleted)
    requested = keys.groupBy("target", *MIRROR_KEY).agg(F.count(F.lit(1)).alias("requested"))
    present = _ledger_key_counts(payroll, main, keys)
    report = _null_safe_join(requested, present, ["target", *MIRROR_KEY], "left")
    report = report.select("target", *MIRROR_KEY, "requested",
                           F.coalesce("ledger", F.lit(0)).cast("long").alias("present"))
    report = report.withColumn("removed", F.least("requested", "present"))
    if materialize:
        report = report.checkpoint()
    quotas = report.filter(F.col("removed") > 0)
    pay_q = quotas.filter(F.col("target") == "payroll").select(
        F.col("date").alias("pay_date"), F.col("description").alias("employee_name"),
        F.col("amount").alias("total_business_cost"), "removed")
    chk_q = quotas.filter(F.col("target") == "checking").select(*MIRROR_KEY, "removed")
    payroll_after = remove_first(payroll, pay_q, PAYROLL_KEY)
    main_after = remove_first(main, chk_q, MIRROR_KEY, F.coalesce(F.col("transaction_id").startswith("TX-"), F.lit(False)))
    return report, payroll_after, main_after


def delete_outcomes(entries: DataFrame, requests: DataFrame, role: str, as_of: str) -> DataFrame:
    """Outcome per requested id: not_found, denied (role rule) or deleted."""
    req = requests.select(F.col("id").cast("long").alias("id")).distinct()
    found = req.join(entries.select("id", deletable(role, as_of).alias("_ok")), "id", "left")
    return found.select("id", F.when(F.col("_ok").isNull(), F.lit("not_found"))
                        .when(F.col("_ok"), F.lit("deleted")).otherwise(F.lit("denied")).alias("outcome"))


def delete_entries(entries: DataFrame, payroll: DataFrame, main: DataFrame, requests: DataFrame,
                   role: str, as_of: str, materialize: bool = False):
    """Delete requested entries under the role rule, retracting one mirror per deleted entry.

    Returns ``(outcomes, entries_after, payroll_after, main_after)``.  With ``materialize``
    the outcomes and the retraction counts are checkpointed once (to the shared checkpoint
    folder), so the three rewritten tables do not each recompute them.
    """
    outcomes = delete_outcomes(entries, requests, role, as_of)
    if materialize:
        outcomes = outcomes.checkpoint()
    gone = outcomes.filter(F.col("outcome") == "deleted").select("id")
    deleted = entries.join(gone, "id", "left_semi")
    _, payroll_after, main_after = retract_mirrors(deleted, payroll, main, materialize)
    return outcomes, entries.join(gone, "id", "left_anti"), payroll_after, main_after


def clear_details(entries: DataFrame) -> DataFrame:
    """Every entry with ``details`` set to NULL."""
    return entries.withColumn("details", F.lit(None).cast("string")).select(*entries.columns)


def visible(entries: DataFrame, role: str) -> DataFrame:
    """Non-admin roles do not see entries whose category is exactly 'Payroll'."""
    return entries if role == "admin" else entries.filter(~F.col("category").eqNullSafe(FORM_PAYROLL_CATEGORY))


def period_filter(entries: DataFrame, year: int | None, month: int | None) -> DataFrame:
    """Year and month are each optional; a month alone matches that month in every year.

    With a year the filter is a date range, which reaches the Parquet scan.
    """
    if year is not None:
        if month is not None:
            start = f"{year:04d}-{month:02d}-01"
            end = F.last_day(F.lit(start).cast("date"))
        else:
            start, end = f"{year:04d}-01-01", F.lit(f"{year:04d}-12-31").cast("date")
        return entries.filter(F.col("date").between(F.lit(start).cast("date"), end))
    if month is not None:
        return entries.filter(F.month("date") == month)
    return entries


def list_entries(entries: DataFrame, year=None, month=None, role: str = "sale") -> DataFrame:
    """Filtered entries, NULL amounts shown as 0, newest first (then id descending)."""
    rows = visible(period_filter(entries, year, month), role)
    return rows.withColumn("balance", F.coalesce(F.col("balance"), F.lit(0)).cast(MONEY)).orderBy(
        F.col("date").desc(), F.col("id").desc()).select(*entries.columns)


def _totals() -> list:
    amount = F.coalesce(F.col("balance"), F.lit(0))
    return [zero_sum(F.when(F.col("entry_type") == "income", amount)).alias("income"),
            zero_sum(F.when(F.col("entry_type") == "expense", amount)).alias("expense")]


def entry_totals(entries: DataFrame, year=None, month=None, role: str = "sale") -> DataFrame:
    """Signed income and expense totals after the period and role filters; one row."""
    return visible(period_filter(entries, year, month), role).agg(*_totals())


def entry_totals_by_month(entries: DataFrame, role: str = "sale") -> DataFrame:
    """Income, expense and entry count for every year and month that has visible entries."""
    return (visible(entries, role)
            .groupBy(F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"))
            .agg(*_totals(), F.count(F.lit(1)).alias("entries")))


def available_years(entries: DataFrame) -> DataFrame:
    """Distinct entry years, newest first (no filters, no role)."""
    return (entries.select(F.year("date").cast("int").alias("year")).filter(F.col("year").isNotNull())
            .distinct().orderBy(F.col("year").desc()))


def category_catalog(main: DataFrame) -> DataFrame:
    """Sorted distinct descriptions per exact category of the operating account.

    Pairs are de-duplicated first (a shuffle on category and description, so a category
    holding most rows is still spread over many tasks); only distinct descriptions are then
    gathered per category.  Sorting is by code point (UTF-8 byte order).
    """
    pairs = (main.select("category", "description")
             .filter((F.col("category") != "") & (F.col("description") != ""))
             .dropDuplicates())
    return pairs.groupBy("category").agg(F.sort_array(F.collect_list("description")).alias("descriptions"))


def entry_options(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Categories offered per entry type and descriptions offered per category.

    Offered categories: the type's taxonomy categories that the books have used, or all of
    them when none has been used.  Descriptions: the used ones that are allowed (in sorted
    order), then the allowed ones not yet used (by position, then text); a category with no
    allowed descriptions offers the used ones; an empty list becomes ['Other'].
    """
    allowed = (taxonomy.dropDuplicates(["entry_type", "category", "description"])
               .groupBy("entry_type", "category")
               .agg(F.sort_array(F.collect_list(F.struct("position", "description"))).alias("_a")))
    allowed = allowed.select("entry_type", "category",
                             F.array_distinct(F.transform("_a", lambda s: s["description"])).alias("allowed"))
    j = allowed.join(catalog.withColumnRenamed("descriptions", "seen"), "category", "left")
    any_seen = F.max(F.col("seen").isNotNull().cast("int")).over(Window.partitionBy("entry_type"))
    j = j.withColumn("_any", any_seen).filter(F.col("seen").isNotNull() | (F.col("_any") == 0))
    seen = F.coalesce(F.col("seen"), F.array().cast("array<string>"))
    merged = F.when(F.size("allowed") == 0, seen).otherwise(
        F.concat(F.filter(seen, lambda d: F.array_contains(F.col("allowed"), d)),
                 F.filter("allowed", lambda d: ~F.array_contains(seen, d))))
    out = j.select("entry_type", "category", merged.alias("descriptions"))
    return out.withColumn("descriptions", F.when(F.size("descriptions") > 0, F.col("descriptions"))
                          .otherwise(F.array(F.lit("Other"))))


def normalize_manual_entries(forms: DataFrame, strict: bool = False) -> DataFrame:
    """Clean typed-in form rows: empty details become NULL and the amount text is parsed.

    ``strict`` applies the browser's acceptance rule: a date, a non-empty description and an
    amount above 0.  Equal submissions are all kept.
    """
    out = forms.select(
        *[c for c in ["id", "seq"] if c in forms.columns],
        "date", "entry_type", "category", "description",
        F.when(F.col("details") != "", F.col("details")).alias("details"),
        "staff_name", parse_amount("amount").alias("amount"))
    if strict:
        out = out.filter(F.col("date").isNotNull() & (F.col("description") != "") & (F.col("amount") > 0))
    return out


def add_manual_entries(entries: DataFrame, forms: DataFrame, as_of: str, order_col: str = "seq"):
    """Append form submissions as new entries and build their mirrors.

    New ids continue after the largest existing id in submission (``order_col``) order;
    ``created_at`` is ``as_of``.  Returns ``(new_entries, payroll_mirrors, checking_mirrors)``.
    Positions are assigned without moving the batch into one task (see ``with_positions``).
    """
    clean = normalize_manual_entries(forms)
    top = entries.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    numbered = with_positions(clean, [order_col], "_pos").crossJoin(top)
    new = numbered.select(
        (F.col("_top") + F.col("_pos")).cast("long").alias("id"), "date", "entry_type", "category", "description",
        "details", "staff_name", F.col("amount").cast(MONEY).alias("balance"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"))
    form_payroll = F.col("category").eqNullSafe(FORM_PAYROLL_CATEGORY)
    pay = new.filter(form_payroll).select(
        F.lit(None).cast("long").alias("employee_id"), F.col("description").alias("employee_name"),
        F.lit(MIRROR_ROLE).alias("role"), F.col("date").alias("pay_date"), F.col("balance").alias("total_business_cost"))
    chk = new.filter(~form_payroll).select(
        "date", mirror_transaction_id().alias("transaction_id"), "description", "category",
        ledger_type().alias("type"), F.col("balance").alias("amount"), F.lit(0).cast(MONEY).alias("balance"))
    return new, pay, chk


def mirror_reconciliation(entries: DataFrame, payroll: DataFrame, main: DataFrame) -> DataFrame:
    """Mirror keys where entries outnumber ledger rows: target, key, entries, ledger, missing."""
    keys = mirror_keys(entries)
    counts = keys.groupBy("target", *MIRROR_KEY).agg(F.count(F.lit(1)).alias("entries"))
    present = _ledger_key_counts(payroll, main, keys)
    out = _null_safe_join(counts, present, ["target", *MIRROR_KEY], "left")
    out = out.select("target", *MIRROR_KEY, "entries", F.coalesce("ledger", F.lit(0)).cast("long").alias("ledger"))
    return out.filter(F.col("entries") > F.col("ledger")).withColumn("missing", F.col("entries") - F.col("ledger"))


def _routed_sql() -> str:
    fold = f"lower({strip_sql('category')})"
    return f"""
    SELECT *, staff_name IS NULL AS imp,
           coalesce(CASE WHEN staff_name IS NULL THEN {fold} IN ('payroll', 'payroll/labor')
                         ELSE category = 'Payroll' END, false) AS pay,
           CASE WHEN entry_type = 'income' THEN 'Credit' ELSE 'Debit' END AS ltype
    FROM entries
    """


_MAIN_HAS_ROW = """EXISTS (SELECT 1 FROM checking_account_main c WHERE c.date = e.date AND c.category = e.category
                      AND c.description = e.description AND c.type = e.ltype AND c.amount = e.balance)"""

POST_TO_PAYROLL_SQL = f"""
SELECT id, description AS employee_name, 'Employee' AS role, date AS pay_date, balance AS total_business_cost
FROM ({_routed_sql()}) e WHERE pay
"""

POST_TO_CHECKING_SQL = f"""
SELECT id, date, 'TX-' || upper(lpad(hex(id), 16, '0')) AS transaction_id, description, category,
       ltype AS type, balance AS amount, CAST(0 AS DECIMAL(18, 2)) AS balance
FROM ({_routed_sql()}) e
WHERE NOT pay AND (NOT imp OR NOT {_MAIN_HAS_ROW})
"""

DEDUPE_CHECKING_MIRROR_SQL = f"""
SELECT id, date, category, description, ltype AS type, balance AS amount
FROM ({_routed_sql()}) e
WHERE NOT pay AND imp AND {_MAIN_HAS_ROW}
"""

DELETE_ELIGIBILITY_SQL = """
SELECT id, coalesce(created_at >= TIMESTAMP '2025-01-05 00:00:00' - INTERVAL 72 HOUR, true) AS allowed FROM entries
"""

CLEAR_ENTRY_DETAILS_SQL = """
SELECT id, date, entry_type, category, description, CAST(NULL AS VARCHAR) AS details, staff_name, balance, created_at
FROM entries
"""

LIST_ENTRIES_SQL = """
SELECT id, date, entry_type, category, description, details, staff_name, coalesce(balance, 0) AS balance, created_at
FROM entries WHERE month(date) = 3 AND category <> 'Payroll'
ORDER BY date DESC, id DESC
"""

ENTRY_TOTALS_SQL = """
SELECT coalesce(sum(coalesce(balance, 0)) FILTER (WHERE entry_type = 'income'), 0) AS income,
       coalesce(sum(coalesce(balance, 0)) FILTER (WHERE entry_type = 'expense'), 0) AS expense
FROM entries WHERE year(date) = 2023 AND category <> 'Payroll'
"""

ENTRY_TOTALS_BY_MONTH_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       coalesce(sum(coalesce(balance, 0)) FILTER (WHERE entry_type = 'income'), 0) AS income,
       coalesce(sum(coalesce(balance, 0)) FILTER (WHERE entry_type = 'expense'), 0) AS expense,
       count(*) AS entries
FROM entries WHERE category <> 'Payroll' GROUP BY 1, 2
"""

AVAILABLE_YEARS_SQL = """
SELECT DISTINCT CAST(year(date) AS INTEGER) AS year FROM entries WHERE date IS NOT NULL ORDER BY year DESC
"""

CATEGORY_CATALOG_SQL = """
SELECT category, list_sort(list_distinct(list(description))) AS descriptions
FROM checking_account_main WHERE category <> '' AND description <> '' GROUP BY category
"""

ENTRY_OPTIONS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT category, description AS d FROM checking_account_main WHERE category <> '' AND description <> ''
), allowed AS (
  SELECT entry_type, category, description, min(position) AS position FROM category_taxonomy GROUP BY ALL
), types AS (
  SELECT entry_type, category, EXISTS (SELECT 1 FROM seen s WHERE s.category = a.category) AS used
  FROM (SELECT DISTINCT entry_type, category FROM allowed) a
), offered AS (
  SELECT entry_type, category FROM types t
  WHERE used OR NOT EXISTS (SELECT 1 FROM types u WHERE u.entry_type = t.entry_type AND u.used)
), parts AS (
  SELECT o.entry_type, o.category, 0 AS grp, 0 AS pos, s.d
  FROM offered o JOIN seen s ON s.category = o.category
  WHERE EXISTS (SELECT 1 FROM allowed a WHERE a.entry_type = o.entry_type AND a.category = o.category AND a.description = s.d)
  UNION ALL
  SELECT o.entry_type, o.category, 1, a.position, a.description
  FROM offered o JOIN allowed a ON a.entry_type = o.entry_type AND a.category = o.category
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.category = o.category AND s.d = a.description)
)
SELECT o.entry_type, o.category,
       coalesce((SELECT list(p.d ORDER BY p.grp, p.pos, p.d) FROM parts p
                 WHERE p.entry_type = o.entry_type AND p.category = o.category), ['Other']) AS descriptions
FROM offered o
"""

MIRROR_RECONCILIATION_SQL = f"""
WITH k AS (
  SELECT CASE WHEN pay THEN 'payroll' ELSE 'checking' END AS target, date,
         CASE WHEN NOT pay THEN category END AS category, description,
         CASE WHEN NOT pay THEN ltype END AS type, balance AS amount
  FROM ({_routed_sql()}) e
), c AS (
  SELECT target, date, category, description, type, amount, count(*) AS entries FROM k GROUP BY ALL
), l AS (
  SELECT c.*,
         CASE WHEN target = 'payroll' THEN
           (SELECT count(*) FROM payroll_history p WHERE p.pay_date = c.date AND p.employee_name = c.description
              AND p.total_business_cost = c.amount)
         ELSE
           (SELECT count(*) FROM checking_account_main m WHERE m.date = c.date AND m.category = c.category
              AND m.description = c.description AND m.type = c.type AND m.amount = c.amount)
         END AS ledger
  FROM c
)
SELECT target, date, category, description, type, amount, entries, ledger, entries - ledger AS missing
FROM l WHERE entries > ledger
"""


def late_entries(entries: DataFrame, days: int = 30) -> DataFrame:
    """Entries recorded more than ``days`` days after their date: id, date, created_at, days_late, origin.

    A late entry changes reports for periods already looked at, so these are the rows to
    review first.  Entries without a creation time are not judged.
    """
    lag = F.datediff(F.to_date("created_at"), F.col("date"))
    return (entries.filter(F.col("created_at").isNotNull() & F.col("date").isNotNull() & (lag > days))
            .select("id", "date", "created_at", lag.alias("days_late"),
                    F.when(is_import(), F.lit("import")).otherwise(F.lit("form")).alias("origin")))


LATE_ENTRIES_SQL = """
SELECT id, date, created_at, datediff('day', date, CAST(created_at AS DATE)) AS days_late,
       CASE WHEN staff_name IS NULL THEN 'import' ELSE 'form' END AS origin
FROM entries
WHERE created_at IS NOT NULL AND date IS NOT NULL AND datediff('day', date, CAST(created_at AS DATE)) > 30
"""


def entry_detail_options(taxonomy: DataFrame) -> DataFrame:
    """Allowed detail texts per entry type, category and description (empty list when there are none).

    Copies of a taxonomy row count once; details keep their listed order without repeats.
    """
    rows = taxonomy.dropDuplicates(["entry_type", "category", "description"])
    return rows.select("entry_type", "category", "description",
                       F.array_distinct(F.coalesce(F.col("details"), F.array().cast("array<string>"))).alias("details"))


ENTRY_DETAIL_OPTIONS_SQL = """
SELECT entry_type, category, description, list_distinct_ordered AS details FROM (
  SELECT entry_type, category, description,
         coalesce(list_filter(list_transform(range(1, len(details) + 1), lambda i:
                    CASE WHEN list_position(details, details[i]) = i THEN details[i] END), lambda x: x IS NOT NULL),
                  []) AS list_distinct_ordered,
         row_number() OVER (PARTITION BY entry_type, category, description) AS k
  FROM category_taxonomy
) t WHERE k = 1
"""
