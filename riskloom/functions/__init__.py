"""Scalar functions that take and return Spark SQL expression strings.

Use the result in ``selectExpr``, ``where`` or ``functions.expr``. A string is sent to the JVM in one
call, whereas a ``Column`` tree costs several calls per node, which adds up on wide tables.
"""
