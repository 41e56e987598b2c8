"""Default parameters of the packaged jobs.

The books cover 2021-01-01 to 2024-12-31; reports default to that whole period and the
budget views to the dates below.  Every job accepts its own values instead.
"""

REPORT_START = "2021-01-01"
REPORT_END = "2024-12-31"
BUDGET_MONTH = "2024-03"
BUDGET_MONTH_START = "2024-03-01"
BUDGET_MONTH_END = "2024-03-31"
BUDGET_AS_OF = "2024-11-15"
DASHBOARD_AS_OF = "2024-12-31"
FORECAST_TARGET = "2024-12-31"
DELETE_AS_OF = "2025-01-05 00:00:00"
ENTRY_AS_OF = "2025-01-06 00:00:00"
FIRST_MONTH = "2021-01"
LAST_MONTH = "2024-12"
DRAFT_MONTH = "2025-01"
DRAFT_FIRST_MONTH = "2024-01"
LEARN_BEFORE = "2024-01-01"
