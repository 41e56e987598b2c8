"""Schemas of the stored tables.  Money is decimal(18,2); months are 'yyyy-MM' text."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
MONEY_DIFF = T.DecimalType(29, 2)


def _fields(*spec):
    return T.StructType([T.StructField(name, typ, nullable) for name, typ, nullable in spec])


def _account(text_column: str) -> T.StructType:
    return _fields(
        ("date", T.DateType(), True),
        ("transaction_id", T.StringType(), True),
        (text_column, T.StringType(), True),
        ("category", T.StringType(), True),
        ("type", T.StringType(), True),
        ("amount", MONEY, True),
        ("balance", MONEY, True),
    )


CHECKING = _account("description")
CARD = _account("vendor")

EMPLOYEES = _fields(
    ("id", T.LongType(), True),
    ("name", T.StringType(), True),
    ("role", T.StringType(), True),
    ("hourly_rate", MONEY, True),
    ("is_active", T.BooleanType(), True),
    ("is_seasonal", T.BooleanType(), True),
)

PAYROLL_MONEY_COLUMNS = [
    "gross_pay", "federal_tax", "provincial_tax", "cpp", "ei", "other_deductions", "net_pay",
    "employer_cpp", "employer_ei", "tips", "travel_reimbursement", "total_business_cost",
]

PAYROLL = _fields(
    ("employee_id", T.LongType(), True),
    ("employee_name", T.StringType(), True),
    ("role", T.StringType(), True),
    ("pay_date", T.DateType(), True),
    *[(c, MONEY, True) for c in PAYROLL_MONEY_COLUMNS],
)

ENTRIES = _fields(
    ("id", T.LongType(), True),
    ("date", T.DateType(), True),
    ("entry_type", T.StringType(), True),
    ("category", T.StringType(), True),
    ("description", T.StringType(), True),
    ("details", T.StringType(), True),
    ("staff_name", T.StringType(), True),
    ("balance", MONEY, True),
    ("created_at", T.TimestampNTZType(), True),
)

IMPORT_LINES = _fields(
    ("file_name", T.StringType(), True),
    ("line_no", T.LongType(), True),
    ("header", T.ArrayType(T.StringType()), True),
    ("cells", T.ArrayType(T.StringType()), True),
    ("received_at", T.TimestampNTZType(), True),
)

BUDGETS = _fields(
    ("id", T.LongType(), True),
    ("month", T.StringType(), True),
    ("category", T.StringType(), True),
    ("subcategory", T.StringType(), True),
    ("amount", MONEY, True),
)

OVERALL_BUDGETS = _fields(
    ("id", T.LongType(), True),
    ("month", T.StringType(), True),
    ("amount", MONEY, True),
    ("description", T.StringType(), True),
)

COMPANY_BUDGETS = _fields(
    ("id", T.LongType(), True),
    ("month", T.StringType(), True),
    ("amount", MONEY, True),
)

TAXONOMY = _fields(
    ("entry_type", T.StringType(), True),
    ("category", T.StringType(), True),
    ("description", T.StringType(), True),
    ("position", T.IntegerType(), True),
    ("details", T.ArrayType(T.StringType()), True),
)

BUDGET_REQUESTS = _fields(
    ("seq", T.LongType(), True),
    ("target", T.StringType(), True),
    ("op", T.StringType(), True),
    ("id", T.LongType(), True),
    ("month", T.StringType(), True),
    ("category", T.StringType(), True),
    ("subcategory", T.StringType(), True),
    ("amount", MONEY, True),
    ("description", T.StringType(), True),
)

TABLES = {
    "checking_account_main": CHECKING,
    "checking_account_secondary": CHECKING,
    "credit_card_account": CARD,
    "employee_profiles": EMPLOYEES,
    "payroll_history": PAYROLL,
    "entries": ENTRIES,
    "import_lines": IMPORT_LINES,
    "budgets": BUDGETS,
    "overall_budgets": OVERALL_BUDGETS,
    "company_budgets": COMPANY_BUDGETS,
    "category_taxonomy": TAXONOMY,
    "budget_requests": BUDGET_REQUESTS,
}
