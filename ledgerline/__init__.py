"""ledgerline: cash-flow, payroll and budget analytics for a small business, on Spark.

The package is organised by role:

* ``sources``   -- reading and writing the stored tables, entry files and dumps
* ``functions`` -- column expressions shared by many operators (text, money, dates)
* ``operators`` -- DataFrame -> DataFrame building blocks (reports, budgets, entries...)
* ``plans``     -- jobs that read a folder of tables and run operators with standard parameters
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
