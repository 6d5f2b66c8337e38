"""Predefined queries over a directory containing the twelve standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job use a new
working directory under ``spark.checkpoint.dir`` and return the output written there.

The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
