"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data folder is treated as read-only. Queries write any output to a new folder under ``spark.checkpoint.dir``; call
the jobs in ``stayscore.plans`` and ``stayscore.streaming`` to choose the output path. Each ``*_sql`` module holds
DuckDB SQL reference implementations of its sibling module's queries, and the tests compare the results.
"""
