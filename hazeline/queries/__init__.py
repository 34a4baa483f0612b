"""Predefined queries. Each takes a Spark session and a directory of the network's tables, and returns a DataFrame.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir`` and read the result
back from there. Most queries have a matching ``<NAME>_SQL`` constant: a reference implementation in plain
DuckDB SQL, not optimized for scale, that the tests compare against.
"""
