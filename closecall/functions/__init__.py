"""Column expressions. Each takes and returns columns, and runs inside the JVM."""
