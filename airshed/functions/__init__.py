"""Scalar expressions.

Each function takes and returns Spark SQL strings, so it works with ``selectExpr``, ``where`` and
``spark.sql``. All use built-in expressions, and none depends on the session's time zone or
ANSI mode. Arguments must be developer-written expressions, never values from the data.
"""
