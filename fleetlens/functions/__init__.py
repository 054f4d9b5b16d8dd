"""Column expressions. All are built from Spark built-ins and ignore the session time zone."""
