"""Spark SQL expression builders.

Each builder takes a SQL string, usually a column name, and returns a SQL string for ``selectExpr``,
``where`` or ``functions.expr``. Using strings lets a hash diff over twenty columns reach the JVM
in one call instead of several hundred.
"""
