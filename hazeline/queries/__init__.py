"""Entry points for all jobs and reports. Each takes a SparkSession and an input table directory.

Jobs that produce output write to a unique path in the shared directory and return the written data.
Queries expressible in SQL have a DuckDB equivalent in ``sql``, named after the function.
"""
