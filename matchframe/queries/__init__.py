"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job create a
new output directory in the shared workspace and return the job's output.

Where a query can be expressed in SQL, an accompanying ``*_SQL`` constant holds the equivalent
DuckDB statement over views named after the tables. The tests compare each query's result with
this reference SQL.
"""
