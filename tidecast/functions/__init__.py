"""Scalar expression builders that take and return Spark SQL strings.

The feature table has over a hundred columns. A SQL string needs one JVM call per expression, whereas the
``Column`` API needs several per operator, so strings build wide plans in milliseconds instead of seconds.
Use the results with ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
"""
