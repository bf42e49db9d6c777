"""Predefined queries. Each takes a SparkSession and the input directory, and returns a DataFrame.

Queries write only to new directories in the shared scratch space, so they never modify the inputs
or a production table. To persist the output, call the underlying job directly.

The ``*_sql`` modules provide independent DuckDB reference queries that the tests compare against.
"""
