"""Built-in jobs over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Jobs that write results take an `output` directory, by default a new one under spark.checkpoint.dir.
Where a result can be expressed in plain SQL, a DuckDB reference query is defined next to the function,
and the tests check the function's output against it.
"""
