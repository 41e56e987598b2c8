"""Data-quality checks over the stored books."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.text import fold_key, strip_ws
from ledgerline.operators.sqltext import strip_sql

# Tables keyed by id, and the columns each must fill.
KEYED_TABLES = ["employee_profiles", "entries", "budgets", "overall_budgets", "company_budgets"]
REQUIRED = {
    "entries": ["id", "date", "entry_type", "category"],
    "budgets": ["id", "month", "category", "amount"],
    "company_budgets": ["id", "month", "amount"],
    "overall_budgets": ["id"],
    "employee_profiles": ["id"],
}


def integrity_violations(tables: dict[str, DataFrame], payroll: DataFrame) -> DataFrame:
    """Duplicate keys, NULLs in required columns and paychecks naming no employee.

    ``tables`` maps each keyed table name to its DataFrame.  One row per table, rule and
    item with a positive row count.  Every check is a grouped count, so each table is read
    once per rule family and nothing is collected.
    """
    parts = []
    for name in KEYED_TABLES:
        df = tables[name]
        parts.append(df.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
                     .filter(F.col("rows") > 1)
                     .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                             F.col("id").cast("string").alias("item"), "rows"))
        cols = REQUIRED[name]
        nulls = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(nulls.selectExpr(f"stack({len(cols)}, {stack}) AS (item, rows)")
                     .filter(F.col("rows") > 0)
                     .select(F.lit(name).alias("table_name"), F.lit("missing_required").alias("rule"), "item",
                             F.col("rows").cast("long").alias("rows")))
    profiles = tables["employee_profiles"].select(F.col("id").alias("employee_id")).filter(F.col("employee_id").isNotNull()).distinct()
    unknown = (payroll.filter(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(F.count(F.lit(1)).alias("rows"))
               .join(profiles, "employee_id", "left_anti")
               .select(F.lit("payroll_history").alias("table_name"), F.lit("unknown_employee").alias("rule"),
                       F.col("employee_id").cast("string").alias("item"), "rows"))
    parts.append(unknown)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_collisions(categories: DataFrame) -> DataFrame:
    """Spellings of one category that differ only in case or surrounding white space.

    ``categories`` has one ``category`` column (all sources unioned, repeats kept).  Raw
    texts are counted first, so the second grouping sees one row per distinct spelling.
    """
    raw = categories.filter(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    return (raw.groupBy(fold_key("category").alias("folded"))
            .agg(F.sort_array(F.collect_list("category")).alias("variants"), F.sum("n").cast("long").alias("rows"))
            .filter(F.size("variants") >= 2))


def approx_category_catalog_size(main: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct descriptions per category with a HyperLogLog++ sketch (relative error ~``rsd``).

    Each task keeps one small sketch per category and only sketches are shuffled, so the
    cost does not grow with the number of distinct descriptions.
    """
    rows = main.filter((F.col("category") != "") & (F.col("description") != ""))
    return rows.groupBy("category").agg(F.approx_count_distinct("description", rsd).cast("double").alias("distinct_descriptions"))


def top_vendors(card: DataFrame, min_share: float = 0.0095) -> DataFrame:
    """Card vendors (stripped, lower-cased) whose share of absolute card spend is at least ``min_share``.

    One grouped sum per vendor key (combined map-side, so the popular vendors are cheap), added
    up for the total; the shares are exact, which is within any tolerance asked of an
    estimate.  The default cut lies between the 0.9% a vendor must not reach and the 1% a
    vendor must reach to be listed.
    """
    rows = card.filter(F.col("amount").isNotNull() & F.col("vendor").isNotNull())
    per = rows.groupBy(F.lower(strip_ws("vendor")).alias("vendor")).agg(F.sum(F.abs("amount")).alias("spend"))
    total = per.agg(F.sum("spend").alias("total"))
    return (per.crossJoin(total)
            .select("vendor", (F.col("spend").cast("double") / F.col("total").cast("double")).alias("share"))
            .filter(F.col("share") >= min_share))


def _dup_sql(t: str) -> str:
    return (f"SELECT '{t}' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS item, count(*) AS rows "
            f"FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1")


def _null_sql(t: str, c: str) -> str:
    return (f"SELECT '{t}', 'missing_required', '{c}', count(*) FROM {t} WHERE {c} IS NULL HAVING count(*) > 0")


INTEGRITY_VIOLATIONS_SQL = " UNION ALL ".join(
    [_dup_sql(t) for t in KEYED_TABLES]
    + [_null_sql(t, c) for t, cols in REQUIRED.items() for c in cols]
    + ["SELECT 'payroll_history', 'unknown_employee', CAST(employee_id AS VARCHAR), count(*) FROM payroll_history p "
       "WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee_profiles e WHERE e.id = p.employee_id) "
       "GROUP BY employee_id"])

CATEGORY_COLLISIONS_SQL = f"""
WITH c AS (
  SELECT category FROM checking_account_main UNION ALL SELECT category FROM checking_account_secondary
  UNION ALL SELECT category FROM credit_card_account UNION ALL SELECT category FROM entries
  UNION ALL SELECT category FROM budgets
)
SELECT lower({strip_sql('category')}) AS folded, list_sort(list_distinct(list(category))) AS variants, count(*) AS rows
FROM c WHERE category IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT category) >= 2
"""


def vendor_spend_by_month(card: DataFrame) -> DataFrame:
    """Absolute card spend and transaction count per vendor key (stripped, lower-cased) and month.

    Repayments are left out (category 'Payment' in any case or padding), so the table shows
    what was bought from whom.  One grouped aggregate, combined map-side per task.
    """
    rows = card.filter(F.col("date").isNotNull() & F.col("vendor").isNotNull() & F.col("amount").isNotNull()
                       & (F.coalesce(fold_key("category"), F.lit("")) != "payment"))
    return rows.groupBy(F.lower(strip_ws("vendor")).alias("vendor"), F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(F.abs("amount")).cast("decimal(28,2)").alias("spend"))


def internal_movements(main: DataFrame, secondary: DataFrame, card: DataFrame) -> DataFrame:
    """Per month, what left the operating account as transfers and card payments against what arrived.

    Absolute amounts are compared, since debits are stored with either sign; undated rows are
    left out.  One grouped aggregate over one scan of each account.
    """
    category = F.upper(F.trim("category"))
    card_payment = "CREDIT CARD PAYMENT"

    def side(df: DataFrame, kind, name: str) -> DataFrame:
        return df.filter(F.col("date").isNotNull()).select(
            kind.alias("kind"), F.date_format("date", "yyyy-MM").alias("month"), F.abs("amount").alias(name)).filter("kind is not null")

    transfer = F.when(category == "TRANSFER", "transfer")
    rows = (side(main, transfer.when(category == card_payment, "card_payment"), "sent")
            .unionByName(side(secondary, transfer, "received"), allowMissingColumns=True)
            .unionByName(side(card, F.when(category.isin("PAYMENT", card_payment), "card_payment"), "received"), allowMissingColumns=True))
    sums = rows.groupBy("kind", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("sent", "received")])
    return sums.withColumn("difference", (F.col("sent") - F.col("received")).cast("decimal(29,2)"))


INTERNAL_MOVEMENTS_SQL = """
SELECT kind, strftime(date, '%Y-%m') AS month, coalesce(sum(sent), 0) AS sent, coalesce(sum(received), 0) AS received,
       coalesce(sum(sent), 0) - coalesce(sum(received), 0) AS difference
FROM (
  SELECT 'transfer' AS kind, date, abs(amount) AS sent, NULL AS received FROM checking_account_main
  WHERE upper(trim(category, ' ')) = 'TRANSFER'
  UNION ALL SELECT 'transfer', date, NULL, abs(amount) FROM checking_account_secondary
  WHERE upper(trim(category, ' ')) = 'TRANSFER'
  UNION ALL SELECT 'card_payment', date, abs(amount), NULL FROM checking_account_main
  WHERE upper(trim(category, ' ')) = 'CREDIT CARD PAYMENT'
  UNION ALL SELECT 'card_payment', date, NULL, abs(amount) FROM credit_card_account
  WHERE upper(trim(category, ' ')) IN ('PAYMENT', 'CREDIT CARD PAYMENT')
) m WHERE date IS NOT NULL GROUP BY 1, 2
"""

VENDOR_SPEND_BY_MONTH_SQL = f"""
SELECT lower({strip_sql('vendor')}) AS vendor, strftime(date, '%Y-%m') AS month, count(*) AS transactions,
       sum(abs(amount)) AS spend
FROM credit_card_account
WHERE date IS NOT NULL AND vendor IS NOT NULL AND amount IS NOT NULL
  AND coalesce(lower({strip_sql('category')}), '') <> 'payment'
GROUP BY 1, 2
"""
