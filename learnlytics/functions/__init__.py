"""Column expressions shared by the jobs; all are built from Spark's built-in functions."""
