"""Jobs over a books folder: each reads the tables it needs and runs operators.

Every job takes ``(spark, root, ...)`` where ``root`` is the folder holding one Parquet
dataset per table; keyword arguments carry the report parameters.
"""
