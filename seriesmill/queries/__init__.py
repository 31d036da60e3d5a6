"""Jobs and analyses exposed as functions that take (spark, data_dir) and return a DataFrame.

`data_dir` contains the input tables defined in `sources.tables`. Queries that run a job write to a new directory
under `spark.checkpoint.dir` and read the result back from there; inputs are never modified. Each module has a
matching `_sql` module with independent DuckDB reference queries, used by the tests.
"""
