"""Scalar expressions for the data model, composed from built-in Spark SQL functions.

Each function takes column names or SQL expressions and returns a SQL string, so the same
definition works in both DataFrame code (``F.expr``, ``selectExpr``) and catalog views.
"""
