"""Row-level expressions.

These helpers take and return SQL expression strings for use in `selectExpr`, `where` or `F.expr`.
They compose like function calls, also work in plain SQL, and allow a wide projection to be built
in a single JVM call rather than one per operator.
"""
