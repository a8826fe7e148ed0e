"""Column expressions shared by the jobs.  Each returns a built-in Spark
expression, so it runs inside whole-stage code generation."""
