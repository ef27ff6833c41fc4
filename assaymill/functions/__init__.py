"""Parsing and cleaning rules for manually entered values, as Spark SQL expressions using built-in functions.

Each function takes and returns SQL expression strings; the simplest argument is a column name. The result works
in ``selectExpr``, ``where``, ``F.expr``, SQL lambdas and ad hoc queries. It also needs only one JVM call,
whereas a tree of ``Column`` objects takes a dozen calls per node.
"""
