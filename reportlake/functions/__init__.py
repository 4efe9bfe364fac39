"""Column expressions for parsing report values. All of them run inside the JVM."""
