"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables defined in `seqlake.schemas`. Queries that run a full job use
a temporary lake that lasts until the application exits; call the job in `seqlake.plans` to persist
its output. Each module has a companion ``_sql`` module with the equivalent DuckDB SQL.
"""
