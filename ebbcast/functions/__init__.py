"""Expression builders and column naming rules. None trigger a Spark job, and all expressions run in the JVM.

Functions ending in ``_sql`` return a Spark SQL expression string for ``selectExpr``, ``where`` or ``F.expr``.
"""
