"""Row-level expressions built as Spark SQL strings.

Strings are used instead of ``Column`` objects because these expressions are deeply nested and every ``Column``
operation is a JVM call: building the typed reader that way takes seconds, while parsing the SQL takes
milliseconds. Use them with ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
"""
