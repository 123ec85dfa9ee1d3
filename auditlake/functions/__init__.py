"""Column expressions for the register's business rules, using only built-in Spark functions (no UDFs)."""
