"""Column-expression building blocks; everything here stays inside Spark's code generation."""
