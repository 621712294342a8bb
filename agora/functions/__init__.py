"""Column expressions used by the operators; all of them run in the JVM."""
