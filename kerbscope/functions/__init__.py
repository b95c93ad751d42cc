"""Scalar functions that use only built-in Spark SQL expressions.

Each takes column names or Spark SQL expressions and returns an expression string for use with
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. None of them depends on the session
time zone or ANSI mode.
"""
