"""Column expressions. Each function takes column names (or SQL text) and uses Spark built-ins only."""
