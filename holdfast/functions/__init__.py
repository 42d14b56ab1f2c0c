"""Row-level expressions, as SQL strings for `selectExpr`, `where` and `expr`."""
