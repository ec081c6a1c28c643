"""Column expressions built from Spark functions and evaluated as part of a query."""
