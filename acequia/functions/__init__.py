"""Column expressions. All except header normalization run inside the JVM."""
