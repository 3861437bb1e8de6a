"""Jobs over a folder of tables.

Each module holds one function per named query, taking ``(spark, tables_dir)``
and reading ``<tables_dir>/<table>.parquet``; where a query's result is exactly
defined, a plain-SQL statement of it sits beside the function.  ``jobs`` holds
the batch jobs behind the command line.
"""
