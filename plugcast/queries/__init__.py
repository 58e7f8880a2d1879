"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They apply the library to the December 2025 run (see ``common``) and also serve as usage examples.
Queries that write output use a new directory under ``spark.checkpoint.dir``. Each module has a
companion ``<module>_sql`` with DuckDB equivalents of the queries that plain SQL can express.
"""
