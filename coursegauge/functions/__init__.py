"""Column expressions: each takes columns and returns a column that runs inside the JVM."""
