"""Scalar and aggregate expression builders.

Except for the array maths in `centroids`, each function takes Spark SQL expressions, usually
plain column names, and returns a Spark SQL expression for `selectExpr`, `where` or `F.expr`.
Building expressions as SQL strings limits a wide projection to one JVM call per column.
"""
