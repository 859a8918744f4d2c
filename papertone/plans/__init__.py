"""Predefined queries over a data directory.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Keywords, dates and sizes are optional
arguments. Queries that write data accept an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules define equivalent DuckDB queries that the tests use as a reference.
"""
