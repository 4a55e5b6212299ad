"""Scalar and aggregate expressions composed from Spark's built-in functions.

Most builders take and return Spark SQL strings for use in ``selectExpr`` and ``expr``. The prepared
panel has about a hundred columns, and SQL strings reach the JVM in one Py4J call, whereas the
equivalent ``Column`` expression tree needs thousands.
"""
