"""Payroll views: paychecks with their employee profile, and lifetime totals per employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.functions.text import fold_key
from ledgerline.operators.sqltext import strip_sql
from ledgerline.schemas import MONEY_SUM

LEDGER_MONEY = ["gross_pay", "net_pay", "total_business_cost", "tips", "federal_tax", "provincial_tax",
                "cpp", "employer_cpp", "ei", "employer_ei"]


def payroll_ledger(payroll: DataFrame, employees: DataFrame) -> DataFrame:
    """Inner join of paychecks to profiles on employee id; name and role come from the profile.

    Paychecks without an id or without a profile drop.  The profile table is a dimension
    (one row per employee), so the planner broadcasts it when its size allows.
    """
    p = payroll.alias("p")
    e = employees.alias("e")
    return p.join(e, F.col("p.employee_id") == F.col("e.id"), "inner").select(
        F.col("p.employee_id").alias("employee_id"), F.col("p.pay_date").alias("pay_date"),
        F.col("e.name").alias("name"), F.col("e.role").alias("role"),
        *[F.col(f"p.{c}").alias(c) for c in LEDGER_MONEY],
    )


def payroll_lifetime_totals(payroll: DataFrame) -> DataFrame:
    """Per stored employee name and role: paychecks, gross, business cash cost and tips.

    The cash cost of a paycheck is gross + employer CPP + employer EI + tips + travel; a NULL
    in any term leaves that paycheck out of the cash total (sums skip NULLs).
    """
    cash = (F.col("gross_pay") + F.col("employer_cpp") + F.col("employer_ei") + F.col("tips")
            + F.col("travel_reimbursement"))
    return payroll.groupBy(F.col("employee_name").alias("name"), "role").agg(
        F.count(F.lit(1)).alias("paychecks"),
        F.sum("gross_pay").cast(MONEY_SUM).alias("total_gross"),
        F.sum(cash).cast(MONEY_SUM).alias("total_cash"),
        F.sum("tips").cast(MONEY_SUM).alias("total_tips"),
    )


PAYROLL_LEDGER_SQL = """
SELECT p.employee_id, p.pay_date, e.name, e.role, p.gross_pay, p.net_pay, p.total_business_cost, p.tips,
       p.federal_tax, p.provincial_tax, p.cpp, p.employer_cpp, p.ei, p.employer_ei
FROM payroll_history p JOIN employee_profiles e ON p.employee_id = e.id
"""

PAYROLL_LIFETIME_TOTALS_SQL = """
SELECT employee_name AS name, role, count(*) AS paychecks, sum(gross_pay) AS total_gross,
       sum(gross_pay + employer_cpp + employer_ei + tips + travel_reimbursement) AS total_cash,
       sum(tips) AS total_tips
FROM payroll_history GROUP BY employee_name, role
"""


def payroll_cost_by_month(payroll: DataFrame) -> DataFrame:
    """Per pay month: paychecks, gross pay, net pay, employer contributions and total business cost.

    Undated paychecks are left out; sums skip NULLs.  One grouped aggregate per month.
    """
    return (payroll.filter(F.col("pay_date").isNotNull())
            .groupBy(F.date_format("pay_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("paychecks"),
                 F.sum("gross_pay").cast(MONEY_SUM).alias("gross"),
                 F.sum("net_pay").cast(MONEY_SUM).alias("net"),
                 F.sum(F.coalesce("employer_cpp", F.lit(0)) + F.coalesce("employer_ei", F.lit(0))).cast(MONEY_SUM)
                 .alias("employer_contributions"),
                 F.sum("total_business_cost").cast(MONEY_SUM).alias("business_cost")))


PAYROLL_COST_BY_MONTH_SQL = """
SELECT strftime(pay_date, '%Y-%m') AS month, count(*) AS paychecks, sum(gross_pay) AS gross, sum(net_pay) AS net,
       sum(coalesce(employer_cpp, 0) + coalesce(employer_ei, 0)) AS employer_contributions,
       sum(total_business_cost) AS business_cost
FROM payroll_history WHERE pay_date IS NOT NULL GROUP BY 1
"""


def payroll_remittances(payroll: DataFrame) -> DataFrame:
    """Per pay year: withheld taxes and contributions to remit (employee and employer shares).

    federal and provincial tax, CPP and EI withheld from employees, the employer's CPP and
    EI, and their total.  Undated paychecks are left out; NULL amounts count as 0.
    """
    def total(c):
        return F.sum(F.coalesce(F.col(c), F.lit(0))).cast(MONEY_SUM)

    out = (payroll.filter(F.col("pay_date").isNotNull())
           .groupBy(F.year("pay_date").cast("int").alias("year"))
           .agg(total("federal_tax").alias("federal_tax"), total("provincial_tax").alias("provincial_tax"),
                total("cpp").alias("cpp"), total("ei").alias("ei"),
                total("employer_cpp").alias("employer_cpp"), total("employer_ei").alias("employer_ei")))
    parts = ["federal_tax", "provincial_tax", "cpp", "ei", "employer_cpp", "employer_ei"]
    return out.withColumn("remittance", sum((F.col(c) for c in parts), F.lit(0)).cast(MONEY_SUM))


def _with_profile(rows: DataFrame, employees: DataFrame) -> DataFrame:
    """Add to ``rows(employee_id, _name)`` whether the id has a profile and the ids of the profiles with the name."""
    known = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("_known")).distinct()
    named = (employees.select(fold_key("name").alias("_name"), "id").filter(F.col("_name") != "")
             .groupBy("_name").agg(F.min("id").alias("_first"), F.max("id").alias("_last")))
    return rows.join(known, "employee_id", "left").join(named, "_name", "left")


def _paycheck_name() -> F.Column:
    return F.coalesce(fold_key("employee_name"), F.lit(""))


def paycheck_links(payroll: DataFrame, employees: DataFrame) -> DataFrame:
    """Per name on paychecks without a valid employee id: whose they are, how many and their cost.

    Names compare stripped and lower-cased.  A name is linked when one profile has it, ambiguous
    when several do, else unknown.  Paychecks are added up per id and name before any join.
    """
    sums = payroll.groupBy("employee_id", _paycheck_name().alias("_name")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_business_cost").alias("cost"))
    single = F.col("_first") == F.col("_last")
    return (_with_profile(sums, employees).filter(F.col("_known").isNull())
            .groupBy(F.col("_name").alias("name"),
                     F.when(single, "linked").when(F.col("_first").isNotNull(), "ambiguous").otherwise("unknown").alias("outcome"),
                     F.when(single, F.col("_first")).alias("employee_id"))
            .agg(F.sum("n").alias("paychecks"), F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY_SUM).alias("cost")))


def with_linked_employees(payroll: DataFrame, employees: DataFrame) -> DataFrame:
    """All paychecks, with the employee id filled in where ``paycheck_links`` finds the name linked."""
    link = F.col("_known").isNull() & (F.col("_first") == F.col("_last"))
    found = _with_profile(payroll.withColumn("_name", _paycheck_name()), employees)
    return found.withColumn("employee_id", F.when(link, F.col("_first")).otherwise(F.col("employee_id"))).select(payroll.columns)


PAYCHECK_LINKS_SQL = f"""
WITH e AS (
  SELECT lower({strip_sql('name')}) AS name, min(id) AS first, max(id) AS last FROM employee_profiles GROUP BY 1
),
p AS (
  SELECT coalesce(lower({strip_sql('employee_name')}), '') AS name, count(*) AS paychecks,
         coalesce(sum(total_business_cost), 0) AS cost
  FROM payroll_history p WHERE NOT EXISTS (SELECT 1 FROM employee_profiles e WHERE e.id = p.employee_id) GROUP BY 1
)
SELECT p.name, CASE WHEN first = last THEN 'linked' WHEN first < last THEN 'ambiguous' ELSE 'unknown' END AS outcome,
       CASE WHEN first = last THEN first END AS employee_id, paychecks, cost
FROM p LEFT JOIN e ON p.name = e.name AND e.name <> ''
"""

PAYROLL_REMITTANCES_SQL = """
SELECT CAST(year(pay_date) AS INTEGER) AS year,
       sum(coalesce(federal_tax, 0)) AS federal_tax, sum(coalesce(provincial_tax, 0)) AS provincial_tax,
       sum(coalesce(cpp, 0)) AS cpp, sum(coalesce(ei, 0)) AS ei,
       sum(coalesce(employer_cpp, 0)) AS employer_cpp, sum(coalesce(employer_ei, 0)) AS employer_ei,
       sum(coalesce(federal_tax, 0)) + sum(coalesce(provincial_tax, 0)) + sum(coalesce(cpp, 0)) + sum(coalesce(ei, 0))
         + sum(coalesce(employer_cpp, 0)) + sum(coalesce(employer_ei, 0)) AS remittance
FROM payroll_history WHERE pay_date IS NOT NULL GROUP BY 1
"""
