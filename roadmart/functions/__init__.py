"""Column expressions: each function maps Columns to a Column and stays JVM-side."""
