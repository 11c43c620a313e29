"""Predefined jobs that run on a directory of captured tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Each job module has a companion ``*_sql``
module with equivalent DuckDB queries, which the tests use as reference implementations.
"""
