"""Column builders that compile to built-in expressions and trigger no Spark jobs."""
