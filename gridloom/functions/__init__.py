"""Column expressions for bands, vectors, grid references, coordinates and geometry.

Arguments are column names or SQL expression strings. Each helper passes Spark a single SQL string, which
is far cheaper than building an expression over 64 bands through individual Column API calls.
"""
