"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take an ``output_dir``, which defaults to a new directory under the cluster's
checkpoint directory. The ``*_sql`` modules provide DuckDB SQL reference queries for the tests.
"""
