"""Builders for scalar SQL expressions.

The functions take and return Spark SQL expression strings, so results can be nested and passed to
``selectExpr``, ``where``, ``F.expr`` or ``spark.sql``. The expressions use only Spark built-ins.
"""
