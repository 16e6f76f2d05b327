"""Queries, grouped by subject area.

A query is a function that takes `(spark, data_dir)` and returns a DataFrame. It only passes the
input tables in `data_dir` to a DataFrame transform, which can be reused with any other input.
Queries that write data take an `output` directory, which defaults to a new working directory.
"""
