"""Builders for scalar Spark SQL expression strings.

Each function takes SQL expressions, usually column names, and returns a SQL expression. The result can be used in
``selectExpr``, ``where``, ``F.expr`` and persistent view definitions, and always runs in the JVM.
"""
